"""Structured Streaming form of the incremental coin-bar load."""
