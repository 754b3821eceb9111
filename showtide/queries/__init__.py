"""Self-contained queries over a directory of Parquet tables.

Each query takes a SparkSession and the data directory, runs in a temporary workspace and returns a DataFrame.
Queries that can be expressed in SQL have a reference definition in `sql/`.
"""
