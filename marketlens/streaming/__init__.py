"""Structured Streaming jobs: drops, current bars, score counts and validation."""
