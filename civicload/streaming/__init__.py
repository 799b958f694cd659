"""Structured Streaming versions of the complaint load and the response feed."""
