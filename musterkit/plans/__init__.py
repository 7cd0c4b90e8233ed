"""Batch jobs over the passenger tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new directory on shared storage. A
module's ``_sql`` counterpart holds DuckDB reference queries that give the tests its exact expected
results.
"""
