"""Batch jobs. Each takes a SparkSession and a source (a data directory or ``InputConfig``) and returns a DataFrame.

Jobs that write results accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
