"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a ``folder`` for its tables and checkpoint, and returns the
running query. Restarting a job on the same folder resumes it without data loss or duplicates.
"""
