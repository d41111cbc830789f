"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame. Jobs
that write output take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
