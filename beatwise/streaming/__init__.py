"""Structured Streaming jobs that keep results current as incident and outcome files arrive."""
