"""Built-in jobs and reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference implementation.
The reference SQL favors readability over scalability, and the tests check that both return the same result.
"""
