"""Built-in queries over a deployment's stored tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have
defaults. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
