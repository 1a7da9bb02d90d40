"""Structured Streaming jobs over the result-delivery feed."""
