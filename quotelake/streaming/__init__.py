"""Structured Streaming jobs over the tick and bar topics and the landing folder."""
