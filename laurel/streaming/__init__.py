"""Structured Streaming jobs: catalogue maintenance and running entity counts."""
