"""Reading the landed input tables and the curated incident table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_SCHEMA


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw export as CSV files: header line, all 46 fields as text.

    ``"`` is both quote and escape; there is no schema inference.  Lines with
    more or fewer fields are left out.  Every line is split in full, so the
    rows do not depend on the columns that a job selects.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "DROPMALFORMED")
        .option("enforceSchema", True)
        .option("columnPruning", False)
        .csv(path)
    )


def write_curated(df: DataFrame, path: str) -> None:
    """Replace the curated table at ``path``, partitioned by state and year.

    Rows of a state and year are brought together, then Spark splits what is
    too large for one task and merges what is small, by measured bytes: a
    busy state gets as many files as its size needs.
    """
    (
        df.select(*CURATED_COLUMNS)
        .hint("rebalance", F.col("state"), F.col("year"))
        .write.mode("overwrite")
        .partitionBy("state", "year")
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str, columns: Iterable[str] | None = None,
                 states: Iterable[str] | None = None, years: Iterable[int] | None = None) -> DataFrame:
    """Scan the curated table with partition and column pruning.

    The explicit schema keeps partition values typed as written (a state
    code is never re-inferred as a number).
    """
    df = spark.read.schema(CURATED_SCHEMA).parquet(path)
    if states is not None:
        df = df.where(F.col("state").isin(list(states)))
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    cols = list(columns) if columns is not None else CURATED_COLUMNS
    return df.select(*cols)
