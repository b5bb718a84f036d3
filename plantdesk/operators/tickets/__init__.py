"""Decoding, routing, checking and summarising support tickets."""
