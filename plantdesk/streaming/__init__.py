"""Structured Streaming jobs. Each takes a ``StreamRunner``, which controls how it is run."""
