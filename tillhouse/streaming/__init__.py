"""Structured Streaming jobs.

Each job monitors a folder for new Parquet files from a single log. Every micro-batch commits one
new version of the job's target along with its batch id, so outputs are published atomically and
exactly once, even when Spark replays a batch after a restart.

No job sets a watermark, because late records must be processed and a watermark would drop them.
"""
