"""Whole jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

Where a job's result can be stated in plain SQL, the module carries that SQL as
a constant next to the job (written for DuckDB over the same Parquet tables,
registered as views under their table names); the tests compare the two.
"""
