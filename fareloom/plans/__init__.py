"""Built-in jobs. Each takes a SparkSession and a source folder, and returns a DataFrame.

The folder contains one Parquet dataset per source table. Jobs that persist data write to a new
scratch warehouse and return the result read back from it. Most jobs have a companion ``.sql`` file
with a reference query in DuckDB SQL; the tests check that both produce the same result.
"""
