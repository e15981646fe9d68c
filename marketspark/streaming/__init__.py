"""Structured Streaming jobs that incrementally maintain result tables."""
