"""Structured Streaming jobs: sensor-line ingest, daily means, alerts and the leaderboard.

Each stream reads a folder of arriving Parquet files with a fixed schema and
writes with ``foreachBatch``.  Every batch is idempotent: lines already written are
dropped, and derived tables are recomputed for the keys a batch touched and
appended as new versions, so a batch replayed after a stop only adds a later copy
of the same values.  Nothing is overwritten or deleted.  The checkpoint folder records progress, so a restarted stream
resumes with the next unprocessed file.
"""
