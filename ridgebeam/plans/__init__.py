"""Batch jobs: each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
