"""Structured Streaming jobs that keep the bar store and its derived tables current."""
