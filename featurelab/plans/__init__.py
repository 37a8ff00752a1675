"""Runnable jobs, composed from the operators.

A job is a function of ``(spark, data_dir)`` that returns its main result as a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each package's ``sql`` module provides the DuckDB reference queries that
the tests compare results against.
"""
