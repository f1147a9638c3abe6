"""Structured Streaming: frame-statistics dumps and arriving frames."""
