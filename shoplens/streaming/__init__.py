"""Incremental jobs on Structured Streaming over landed files."""
