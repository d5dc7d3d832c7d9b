"""Predefined queries that run each job and report against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a scratch lake.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
