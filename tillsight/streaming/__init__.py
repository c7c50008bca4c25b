"""Structured Streaming jobs that update tables incrementally as Parquet files arrive.

Each job is a class that can process an input directory continuously or catch up on a schedule.
The ``stream_*`` functions backfill a job from the table of all data received so far.
"""
