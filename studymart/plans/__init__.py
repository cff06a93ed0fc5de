"""Pipelines that run on a snapshot: a directory with one ``NAME.parquet`` per exported table.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is
read-only; pipelines that write output use a new location under ``spark.checkpoint.dir``.

Reports and models also accept a warehouse location, in which case they read its fact tables.

Each ``*_sql`` module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
