"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes streaming DataFrames and returns a writer with no trigger set, so it can run continuously or
on a schedule. Every micro-batch is idempotent, so a restart neither loses nor duplicates rows.
"""
