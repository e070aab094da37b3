"""Named queries. Each is a function that takes a SparkSession and a directory and returns a DataFrame.

Queries that take a ``source`` run on either a stored warehouse or the raw tables; those that take a
``tables_dir`` require the raw tables. Additional arguments default to the published values.

Each query has a ``.sql`` file of the same name next to it, which the tests use as a reference implementation.
"""
