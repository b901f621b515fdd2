"""Readers for the stored tables, the capacity feed's responses and lookup web pages."""
