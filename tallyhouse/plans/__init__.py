"""Batch jobs. Each takes DataFrames and, if it writes output, a destination path."""
