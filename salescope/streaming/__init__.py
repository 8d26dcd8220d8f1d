"""Incremental loads and Structured Streaming jobs over the order feed."""
