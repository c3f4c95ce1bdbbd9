"""Structured Streaming jobs that keep published tables up to date.

Data can arrive weeks late and must not be dropped, so no job sets a watermark. Inherently small
state (one row per client or per hour) is kept in Spark's state store. State that grows with history
is stored in the tables themselves, and each micro-batch reads only the affected partitions.
"""
