"""Batch jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write tables also
take ``output_dir``; if omitted, they write to temporary storage that lasts for the life of the Spark application.

Each ``*_sql`` module provides DuckDB SQL reference implementations, which the tests compare with the Spark jobs.
"""
