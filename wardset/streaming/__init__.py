"""Structured Streaming jobs that incrementally update tables and labels as new rows arrive.

Hospital records can arrive days late and must not be dropped, so no job sets a watermark. Each
job converges to the same table as its batch counterpart, regardless of arrival order.
"""
