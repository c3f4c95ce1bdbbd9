"""Time-series analytics on counters and clients that go beyond the daily report."""
