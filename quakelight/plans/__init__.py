"""Named read-only queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Each ``*_sql`` module holds DuckDB SQL reference implementations of the corresponding queries, written for clarity
rather than performance. The two implementations share no code, and the tests assert that they return the same rows.
"""
