"""Batch jobs.

Each job is a function that takes a SparkSession and an input directory and returns a DataFrame.
Jobs that write data also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
