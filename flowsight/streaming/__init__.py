"""Structured Streaming jobs: windowed attack counts and incremental risk scoring."""
