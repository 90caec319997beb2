"""Structured Streaming versions of the jobs.

No stream uses a watermark, because any historical date can be revised and data can arrive
arbitrarily late. Every write is idempotent: replaying a micro-batch after a failure leaves the
tables unchanged.
"""
