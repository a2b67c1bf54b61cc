"""Structured Streaming jobs that post, aggregate and monitor rows as their files arrive.

No job sets a watermark, because late data must never be dropped.
"""
