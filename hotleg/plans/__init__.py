"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job
module has a matching ``*_sql`` module of DuckDB reference queries, which the tests use to
verify the job results.
"""
