"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    It is not computed again for each use, a lost executor does not lose it,
    and its size is known: Spark broadcasts it only while it is small, and
    can split the busy keys of a join with it when it is not.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
