"""Structured Streaming jobs: continuous landing and a maintained summary."""
