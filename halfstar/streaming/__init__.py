"""Structured Streaming jobs.

Every job takes a SparkSession, an input directory and ``out_dir``. By default it processes the
data that arrived since its last run with that ``out_dir``, stops, and returns the current result
table. If ``every`` is set, e.g. to ``"1 minute"``, it keeps running with that trigger interval.
Results are independent of arrival order, batch size and restarts.
"""
