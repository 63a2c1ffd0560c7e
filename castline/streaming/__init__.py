"""Structured Streaming jobs over the message and subscription feeds.

The feeds have at-least-once delivery and unbounded lateness, and every row must be counted exactly once. Without a
watermark, executor state would grow indefinitely, so jobs keep their state in narrow partitioned tables instead.
Where dropping late data is acceptable, `max_lateness` stops batches from rewriting old hourly partitions. Rerunning a
job with the same `target` resumes where it stopped.
"""
