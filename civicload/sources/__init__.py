"""Readers for landed files and tables, and writers for published tables."""
