"""Readers for tables, buckets of small files, landed responses and the counter catalog."""
