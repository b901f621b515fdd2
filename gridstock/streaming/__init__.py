"""Structured Streaming jobs over the capacity feed's responses as they land."""
