"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each module has a companion ``*_sql`` module with independent reference queries in DuckDB SQL.
The tests compare every job's output with that of its reference query.
"""
