"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent reference queries in DuckDB SQL. The jobs do
not use those queries; the tests compare job output against them.
"""
