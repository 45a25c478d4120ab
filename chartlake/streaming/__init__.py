"""Structured Streaming jobs over the delivered chart feed."""
