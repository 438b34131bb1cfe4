"""Structured Streaming versions of the ingest and catalogue jobs.

Streams read landed tables as file sources, so new files are picked up as
they arrive, and write through ``foreachBatch`` into versioned Parquet
folders keyed by micro-batch id.  A replayed batch (after a failure) writes a
new attempt of the same batch id and readers keep the newest attempt, so
every batch counts exactly once; the checkpoint folder records which files
each batch consumed, so a restarted stream neither loses nor repeats input.
"""
