"""Structured Streaming jobs for incoming records and pages.

Rows can arrive days late and usually must still be processed, so only the jobs in ``expiry`` and
``deadlines`` use watermarks and evict old state.
"""
