"""Structured Streaming jobs: windowed counts, late-row capture, bounded deduplication,
running totals and keyed upserts into latest-state and history tables.

Sinks write one partition per micro-batch with overwrite, so a batch that is
re-run after a failure replaces exactly its own output. Progress lives in
each query's checkpoint folder, so a stopped job resumes where it left off.
"""
