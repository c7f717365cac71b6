"""Structured Streaming jobs that keep aggregates current while rows arrive."""
