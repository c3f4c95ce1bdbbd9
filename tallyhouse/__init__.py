"""Spark jobs that turn polled client status snapshots into daily counter reports."""
