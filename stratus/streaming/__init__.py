"""Structured Streaming jobs: continuous load, polling, running outcome counts."""
