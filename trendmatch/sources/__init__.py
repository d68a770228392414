"""Readers: stored tables, the raw catalog feed, raw trend files and model replies."""
