"""Structured Streaming versions of the jobs, reading from Parquet file sources.

Each module has a ``start_...`` function that returns the running query, and a ``stream_...``
function that processes the backlog and returns the stored result. Late data is never dropped, and
replaying a micro-batch after a restart is idempotent.
"""
