"""Built-in queries that take ``(spark, data_dir)`` and run on a folder of Parquet tables.

The input folder is never modified. Queries that write data use their own scratch warehouse under
the session's checkpoint directory. Each ``*_sql`` module provides DuckDB SQL reference queries for
the corresponding module, and the tests compare the results of the two.
"""
