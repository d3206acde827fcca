"""Runnable jobs: each takes `(spark, data_dir, ...)`, reads the raw tables and returns a report.

Jobs that write output take an `output_dir`, which defaults to a new subdirectory of the
session's shared directory.

Each job with an exact result has a matching `..._SQL` constant: a DuckDB reference query that
produces the same result for the job's default arguments. Tests validate the jobs against these.
"""
