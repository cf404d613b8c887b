"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write tables also take `out_dir`, the warehouse directory. If it is omitted, they write to a
scratch directory that exists for the lifetime of the application. Most queries have an equivalent in plain
DuckDB SQL over the input tables. It serves as a simpler reference implementation, and the tests compare
the two results.
"""
