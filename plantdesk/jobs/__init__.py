"""Batch jobs that apply operators to their inputs and write tables for downstream consumers."""
