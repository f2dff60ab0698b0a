"""Structured Streaming jobs: de-duplication, scoring, windowed counts and their sinks."""
