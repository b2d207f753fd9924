"""Structured Streaming jobs: stream ingest, keyed upserts and windowed counts.

Every job reads a file stream, keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` into a sink whose
write for micro-batch ``N`` is idempotent: a restart that replays batch
``N`` rewrites the same rows instead of adding them twice.
"""
