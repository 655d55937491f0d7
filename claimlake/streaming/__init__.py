"""Structured Streaming jobs: extracts processed continuously as files land."""
