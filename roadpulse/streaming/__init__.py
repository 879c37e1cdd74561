"""Structured Streaming jobs over the event, feedback and export streams."""
