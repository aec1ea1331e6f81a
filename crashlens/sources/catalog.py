"""Catalog tables over the raw export and the curated table, and report files.

The catalog entries are external: dropping them never touches the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schemas import CURATED_SCHEMA, RAW_COLUMNS


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_tables(spark: SparkSession, db: str, raw_path: str, curated_path: str, raw_format: str = "csv",
                    raw_table: str = "accidents_raw", curated_table: str = "accidents") -> DataFrame:
    """(Re)create the all-text raw table and the partitioned curated table,
    discover the curated partitions and return them (partition, state, year).

    The curated table reads empty until its partitions are discovered.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    raw_cols = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    options = "OPTIONS (header 'true', quote '\"', escape '\"')" if raw_format == "csv" else ""
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{raw_table}`")
    spark.sql(f"CREATE TABLE `{db}`.`{raw_table}` ({raw_cols}) USING {raw_format} {options} LOCATION '{raw_path}'")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{curated_table}`")
    spark.sql(
        f"CREATE TABLE `{db}`.`{curated_table}` ({_ddl_columns(CURATED_SCHEMA)}) USING parquet "
        f"PARTITIONED BY (state, year) LOCATION '{curated_path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE `{db}`.`{curated_table}`")
    return list_partitions(spark, f"`{db}`.`{curated_table}`")


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The (state, year) partitions that the catalog knows of ``table``, as ``state=XX/year=YYYY``."""
    found = F.regexp_extract("partition", "^state=([^/]*)/year=(.*)$", 1), F.regexp_extract(
        "partition", "^state=([^/]*)/year=(.*)$", 2)
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        "partition", found[0].alias("state"), found[1].cast("int").alias("year"))


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Ad-hoc SQL over the given DataFrames, registered as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# ---------------------------------------------------------------- report files

def export_report(lines: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write report rows as headerless tab-separated text.

    ``lines`` holds one ``line`` column (see :func:`report_lines`).  Without
    ``overwrite`` an existing target is left alone and the write fails.
    """
    lines.select("line").write.mode("overwrite" if overwrite else "errorifexists").text(path)


def report_lines(df: DataFrame, ratio_cols=()) -> DataFrame:
    """Join the columns with tabs, NULL as empty text; ratio columns are printed with 4 decimals."""
    parts = [F.when(F.col(c).isNotNull(), F.format_string("%.4f", F.col(c))) if c in ratio_cols else F.col(c).cast("string") for c in df.columns]
    return df.select(F.concat_ws("\t", *(F.coalesce(p, F.lit("")) for p in parts)).alias("line"))


def import_report(spark: SparkSession, path: str, names: list[str], types: dict | None = None) -> DataFrame:
    """Read a tab-separated report back, skipping empty lines."""
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    parts = F.split("value", "\t")
    cols = []
    for i, n in enumerate(names):
        c = F.get(parts, i)
        if types and n in types:
            c = c.try_cast(types[n])
        cols.append(c.alias(n))
    return lines.select(*cols)


def split_place(df: DataFrame, col: str = "place") -> DataFrame:
    """Split ``street|city|state`` from the right: a street may contain ``|``."""
    pat = r"^(.*)\|([^|]*)\|([^|]*)$"
    return df.withColumns({
        "street": F.regexp_extract(col, pat, 1),
        "city": F.regexp_extract(col, pat, 2),
        "state": F.regexp_extract(col, pat, 3),
    }).drop(col)


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a result table."""
    return spark.read.parquet(f"{path}/versions/{_current(spark, path)[1]}")


def replace_view(df: DataFrame, path: str, run_id: str, at: str) -> None:
    """Replace a result table with a snapshot stamped with the run and time."""
    _write_version(_stamped(df, run_id, at), path)


def upsert_view(df: DataFrame, path: str, keys: Sequence[str], run_id: str, at: str) -> None:
    """Merge rows into a result table by key, stamped with the run and time (see :func:`merge_rows`)."""
    rows = _stamped(df, run_id, at)
    if _current(df.sparkSession, path)[0]:
        rows = merge_rows(read_view(df.sparkSession, path), rows, keys)
    _write_version(rows, path)


def _current(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and name of the table's newest complete version; 0 and None without any."""
    try:
        written = spark.read.schema("number long, version string").parquet(f"{path}/current")
        row = written.agg(F.max(F.struct("number", "version")).alias("newest")).first()["newest"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return tuple(row) if row else (0, None)


def _write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new version of the table, then name it the current one.

    Readers see the version before until the last step, which adds one row
    to the list of versions.  So a write that fails changes nothing.
    """
    version = uuid.uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    number = _current(df.sparkSession, path)[0] + 1
    name = df.sparkSession.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"))
    name.write.mode("append").parquet(f"{path}/current")


def merge_rows(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with ``rows`` merged in by key.

    Matched rows take the columns that ``rows`` has, nulls included, and keep
    their others; unmatched rows of both sides stay.  Null keys match each
    other.  Keys are unique on each side.
    """
    old, new = table.select(F.struct("*").alias("old")), rows.select(F.struct("*").alias("new"))
    match = reduce(lambda a, b: a & b, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys))

    def merged(name: str):
        if name not in rows.columns:
            return F.col(f"old.{name}")
        if name not in table.columns:
            return F.col(f"new.{name}")
        return F.when(F.col("new").isNotNull(), F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))

    names = dict.fromkeys(table.columns + rows.columns)
    return old.join(new, match, "full").select(*(merged(name).alias(name) for name in names))


def _stamped(df: DataFrame, run_id: str, at: str) -> DataFrame:
    return df.withColumns({"run_id": F.lit(run_id), "written_at": F.lit(at).cast("timestamp")})
