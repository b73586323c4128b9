"""Named queries over a directory of Parquet tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
The ``*_sql`` modules define the same results in DuckDB SQL, as an independent reference for tests.
"""
