"""Named views: one session's, or shared by every session of the application."""

from __future__ import annotations

from pyspark.sql import DataFrame


def session_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view of this session and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def global_view(df: DataFrame, name: str) -> DataFrame:
    """Share ``df`` with every session of the application as ``global_temp.<name>``.

    The view lives as long as the application. It is read back with SQL, as any
    other session would read it.
    """
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return df.sparkSession.sql(f"SELECT * FROM {db}.`{name}`")
