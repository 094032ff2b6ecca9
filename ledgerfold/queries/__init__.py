"""Predefined queries over a ledger folder: each takes ``(spark, folder)`` and returns a DataFrame.

Queries that persist output write to a new folder under ``spark.checkpoint.dir``; call the jobs
directly to choose the output path. The ``*_sql`` modules contain equivalent DuckDB SQL, which
the tests use as a reference.
"""
