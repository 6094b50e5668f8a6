"""Structured Streaming jobs: replayable sources, keyed state and sinks."""
