"""Decoding, aggregating and monitoring plant sensor readings."""
