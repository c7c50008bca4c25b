"""Batch jobs: read the input tables, apply operators, write the results.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Functions named ``store_*`` are steps shared by individual jobs and the full batch.
"""
