"""Field-report documents: typed loading, searches, explicit-null counts,
grouping by a nested field and the change feed.

Documents are JSON texts whose fields vary; they are read with an explicit
nested schema (absent, null or wrongly typed fields become NULL) or as
``VARIANT`` where the shape itself matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.schemas import REPORT_BODY_SCHEMA

TYPED_COLUMNS = ["report_id", "severity", "vehicles_involved", "distance_mi", "repair_cost_usd", "is_night",
                 "reported_at", "location", "road", "wind_chill_f", "notes"]

# Text fields of nested objects.
NESTED_TEXTS = {"location": ["type"], "road": ["street", "city", "state"]}


def _json_kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _text(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null where a number, an object or nothing is there."""
    return F.when(_json_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def typed_reports(docs: DataFrame, body: str = "body") -> DataFrame:
    """One typed, nested row per document (copies stay separate rows).

    A document with a repeated field has no ``VARIANT`` form; its fields are
    taken as they are, and the last of the repeated ones counts.
    """
    v = F.try_parse_json(body)
    j = docs.select("*", F.from_json(body, REPORT_BODY_SCHEMA).alias("_b"), v.alias("_v"))
    text_fields = {"report_id": "$.report_id", "notes": "$.notes", "repair_cost_usd": "$.repair_cost_usd",
                   "reported_at": "$.reported_at"}
    cols = {}
    for name in TYPED_COLUMNS:
        c = F.col(f"_b.{name}")
        for inner in NESTED_TEXTS.get(name, ()):
            c = c.withField(inner, _text(F.col("_v"), f"$.{name}.{inner}"))
        if name == "road":
            features = F.try_variant_get(F.col("_v"), "$.road.features", "array<variant>")
            c = c.withField("features", F.transform(features, lambda x: _text(x, "$")))
        if name in text_fields:
            # Only JSON strings count; a number or object there is the wrong type.
            c = _text(F.col("_v"), text_fields[name])
        c = F.when(F.col("_v").isNull(), F.col(f"_b.{name}")).otherwise(c)
        if name == "repair_cost_usd":
            c = c.try_cast("decimal(18,2)")
        if name == "reported_at":
            c = c.try_cast("timestamp")
        cols[name] = c.alias(name)
    keep = [c for c in docs.columns if c != body]
    return j.select(*keep, *[cols[n] for n in TYPED_COLUMNS])


def find_reports(typed: DataFrame, where: Column, fields: Sequence[Column], order: Sequence[Column],
                 limit: int | None = None) -> DataFrame:
    """Filter, project (nested fields allowed), sort and limit."""
    out = typed.where(F.coalesce(where, F.lit(False))).select(*fields).orderBy(*order)
    return out.limit(limit) if limit is not None else out


def with_any_feature(typed: DataFrame, values: Sequence[str]) -> DataFrame:
    """Documents whose road features contain at least one of ``values`` (exact match)."""
    wanted = F.array(*[F.lit(v) for v in values])
    return typed.where(F.coalesce(F.arrays_overlap(F.col("road.features"), wanted), F.lit(False)))


def null_presence(docs: DataFrame, field: str, body: str = "body") -> DataFrame:
    """Documents per status of a top-level field: ``null`` (present as JSON
    null), ``absent`` or ``value``; unparseable bodies count nowhere."""
    v = F.try_parse_json(body)
    got = F.try_variant_get(v, f"$.{field}", "variant")
    status = (
        F.when(v.isNull(), F.lit(None))
        .when(got.isNull(), F.lit("absent"))
        .when(F.is_variant_null(got), F.lit("null"))
        .otherwise(F.lit("value"))
    )
    return docs.select(status.alias("status")).where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("docs")
    )


def reports_by_state(typed: DataFrame) -> DataFrame:
    """Documents and mean severity per nested road state, largest first."""
    return (
        typed.groupBy(F.col("road.state").alias("state"))
        .agg(F.count(F.lit(1)).alias("accidents"), F.avg("severity").alias("avg_severity"))
        .orderBy(F.col("accidents").desc(), F.col("state").asc_nulls_last())
    )


def append_reports(target: DataFrame, new: DataFrame) -> DataFrame:
    """Append records whose fields may differ; missing columns become NULL."""
    return target.unionByName(new, allowMissingColumns=True)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def _nested(col_path: str) -> tuple[str, list[str]]:
    parts = col_path.split(".")
    return parts[0], parts[1:]


def _with_value(df: DataFrame, path: str, value: Column) -> DataFrame:
    top, rest = _nested(path)
    if not rest:
        return df.withColumn(top, value)
    base = F.col(top) if top in df.columns else F.struct()
    return df.withColumn(top, base.withField(".".join(rest), value))


def update_where(df: DataFrame, cond: Column, set_values: dict | None = None, inc: dict | None = None,
                 push: dict | None = None) -> DataFrame:
    """Update rows matching ``cond`` (NULL does not match): set fields,
    increment numbers (a missing number counts as 0) and append to arrays;
    dotted paths reach into nested structs."""
    hit = F.coalesce(cond, F.lit(False))
    out = df
    for path, value in (set_values or {}).items():
        v = value if isinstance(value, Column) else F.lit(value)
        out = _with_value(out, path, F.when(hit, v).otherwise(F.col(path)) if _has(out, path) else F.when(hit, v))
    for path, amount in (inc or {}).items():
        cur = F.col(path) if _has(out, path) else F.lit(None)
        out = _with_value(out, path, F.when(hit, F.coalesce(cur, F.lit(0)) + F.lit(amount)).otherwise(cur))
    for path, value in (push or {}).items():
        cur = F.col(path) if _has(out, path) else F.lit(None).cast("array<string>")
        v = value if isinstance(value, Column) else F.lit(value)
        appended = F.when(cur.isNull(), F.array(v)).otherwise(F.array_append(cur, v))
        out = _with_value(out, path, F.when(hit, appended).otherwise(cur))
    return out


def _has(df: DataFrame, path: str) -> bool:
    try:
        df.select(F.col(path))
        return True
    except Exception:
        return False


def merge_reports(target: DataFrame, source: DataFrame, keys: Sequence[str], on_match: str = "keep") -> DataFrame:
    """Merge by key: ``keep`` inserts source rows whose key is absent and
    leaves matched rows; ``replace`` also swaps matched rows for the source's."""
    if on_match not in ("keep", "replace"):
        raise ValueError("on_match must be 'keep' or 'replace'")
    if on_match == "keep":
        new = source.join(target.select(*keys), list(keys), "left_anti")
        return target.unionByName(new, allowMissingColumns=True)
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def deleted_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows removed by a delete, as one count."""
    both = before.select(F.lit(1).alias("d")).unionByName(after.select(F.lit(-1).alias("d")))
    return both.agg(F.sum("d").cast("bigint").alias("deleted"))
