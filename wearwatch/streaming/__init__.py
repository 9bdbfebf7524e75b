"""Structured Streaming jobs that read a folder of feed messages or telemetry files.

Each function returns a ``StreamJob``, whose checkpoint and tables share one output folder. Writes are
keyed by micro-batch ID, so a restart neither loses nor duplicates rows.
"""
