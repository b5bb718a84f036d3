"""Spark jobs for a manufacturer's support tickets, plant sensors and orders."""

__version__ = "0.1.0"
