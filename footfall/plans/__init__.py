"""Predefined pipelines over a data directory. Each plan takes `(spark, data_dir)` and returns a DataFrame.

Plans that write output use a new directory under `spark.checkpoint.dir` and return the data read back from it.
"""
