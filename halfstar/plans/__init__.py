"""Batch jobs.

Every job takes a SparkSession and an input directory and returns its result as a DataFrame. Most
also take ``out_dir``, where they write their output and persist the splits and the fitted model for
other jobs to reuse. Without it, a job computes everything from scratch and writes to a new
directory under ``spark.checkpoint.dir``.
"""
