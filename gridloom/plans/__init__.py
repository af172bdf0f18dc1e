"""Spark jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write data take an `output` path, which defaults to a new directory under `spark.checkpoint.dir`.

Jobs whose result can be expressed in plain SQL have a `.sql` file of the same name alongside; see `gridloom.plain_sql`.
"""
