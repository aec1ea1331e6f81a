"""Dealing rows to numbered shards so that few of them move when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

_JUMPS = 128  # more than any key needs: each jump about doubles the shard number


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards`` - 1, by jump consistent hashing.

    The key's own random numbers say at which shard counts it moves, and it
    then always moves to the newest shard.  So with one more shard only a
    fair share of the keys moves, all of them into it.
    """

    def jump(state: Column, number: Column) -> Column:
        random = F.shiftrightunsigned(F.xxhash64(key, number), 33)
        onward = F.floor((state["next"] + 1) * F.lit(float(2**31)) / (random + 1))
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("shard"), onward.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    jumps = F.sequence(F.lit(1), F.lit(min(shards, _JUMPS)))
    return F.aggregate(
        jumps, start, jump,
        lambda end: F.when(end["next"] >= shards, end["shard"].cast("int")).otherwise(
            F.raise_error(F.lit("a key needs more jumps than expected"))
        ),
    )


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``df`` with ``shard``, ``grown_shard`` and ``slot``; columns of these names are replaced.

    ``grown_shard`` is the row's shard if there were one more.  ``slot``
    numbers the rows of a shard from 0 without gaps, in the order in which
    they are read.  Rows with equal keys share a shard; so do all rows
    without a key.  Select the needed columns first, as all of them are
    written once.

    Rows are counted for each shard and each part of the input, so a busy
    key or shard is numbered by many tasks.
    """
    keyed = df.drop("shard", "grown_shard", "slot")
    placed = stored(
        keyed.select(
            F.struct("*").alias("row"),
            jump_shard(F.col(key), shards).alias("shard"),
            jump_shard(F.col(key), shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "sharded",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place"))
    return (
        placed.withColumn("inside", inside)
        .join(offsets, ["shard", "part"])
        .select("row.*", "shard", "grown_shard", (F.col("offset") + F.col("inside") - 1).alias("slot"))
    )


def write_shards(df: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``df`` to a new Parquet table at ``path`` with a folder ``shard=N`` for each shard."""
    placed = df.drop("shard").withColumn("shard", jump_shard(F.col(key), shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
