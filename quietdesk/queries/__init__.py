"""Predefined queries over a snapshot of a help desk's tables.

Each query takes a SparkSession and the snapshot directory and returns a DataFrame. The snapshot is never
modified: any writes go to a scratch directory. Each module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
