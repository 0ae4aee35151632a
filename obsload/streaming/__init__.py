"""Structured Streaming jobs over landed analyses and feed responses."""
