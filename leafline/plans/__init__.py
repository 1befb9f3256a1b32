"""Named queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
