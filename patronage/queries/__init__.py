"""Predefined reports and jobs over a folder of the retailer's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write any output to a new folder under
``spark.checkpoint.dir``. Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the function
holds a DuckDB reference query, written for clarity rather than scale. The tests compare the two results.
"""
