"""Predefined pipelines that run over a directory of feeds.

Each plan is a function that takes `(spark, data_dir)` and returns a DataFrame; any other arguments
have defaults. Plans that write output use a new directory under `spark.checkpoint.dir` and return
the data read back from it. Where a plan can be expressed in SQL, an accompanying constant holds
the DuckDB reference query, and the tests compare the two results.
"""
