"""Category sets and column expressions."""
