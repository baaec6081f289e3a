"""Structured Streaming jobs: incremental cleaning, counts and request answering."""
