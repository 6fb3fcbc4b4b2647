"""Named queries: functions that take ``(spark, data_dir)`` and read a folder of Parquet tables.

Queries that run a job write to a new target in the shared scratch folder and return the job's
stored output. Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, and the
tests compare their results.
"""
