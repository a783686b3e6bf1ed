"""Structured Streaming jobs over landing folders of raw table files (see ``jobs``)."""
