"""Built-in queries. Each takes a session and a directory of Parquet tables and returns a DataFrame.

Queries that can be expressed in SQL have a DuckDB reference implementation in a ``<QUERY>_SQL``
constant. The SQL favours readability over performance, and the tests validate the query against it.
"""
