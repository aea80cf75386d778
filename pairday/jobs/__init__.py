"""Batch jobs that take DataFrames and write tables."""
