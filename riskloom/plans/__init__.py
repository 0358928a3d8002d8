"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output accept ``output_dir``, which defaults to a new directory on shared storage. The
``*_sql`` modules define equivalent DuckDB reference queries that the tests compare the jobs against.
"""
