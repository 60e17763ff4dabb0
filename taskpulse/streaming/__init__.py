"""Structured Streaming jobs that keep per-task tables current from arriving data."""
