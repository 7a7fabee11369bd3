"""Structured Streaming jobs over landing folders of reading files and delivered files."""
