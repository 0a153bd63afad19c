"""Structured Streaming jobs over the book feed."""
