"""Reusable DataFrame operators: relational steps, statistics, graphs and spatial search."""
