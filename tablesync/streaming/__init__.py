"""Structured Streaming jobs that keep tables up to date.

Results are independent of arrival order and batch boundaries, and late data is never dropped, so no
job sets an event-time watermark. Per-write and per-request state grows with the feed and is stored
in tables; Spark's state store holds at most one small row per attempt or day.
"""
