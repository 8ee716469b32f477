"""Named queries over a folder of stored tables, and file-to-file jobs.

Each query function takes ``(spark, root)``, where ``root`` is a folder holding the
input tables as ``<name>.parquet``, and returns a lazy DataFrame. Next to many
queries sits a DuckDB SQL statement (``*_SQL``) stating the same result
independently, over the same tables registered as views under their names; the
tests compare the two.
"""
