"""Applying the report change feed to the report collection.

Which document a report ends with is decided by aggregates per report, with
no ordered scan: after the last delete, the first insert (or, without any
delete, the loaded document if there is one, else the first insert) gives
birth to the document; the last replace after that birth is its base; only
the field updates (set, inc, push) after the base still matter.

Field updates compose associatively into a *patch* (one entry per touched
path), so a report with a very long change history is folded in two
bounded steps: updates are first composed per report and change-id range
(``chunk`` ids at most per group), then the few range patches of a report
are applied in order to its base document.  Documents are JSON texts; the
patching runs in Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The patch helpers travel to the Python workers with the UDFs, so the
# package need not be installed on the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSERT_OPS = ("insert", "set_on_insert")
FIELD_OPS = ("set", "inc", "push")


# ---------------------------------------------------------------- patches (plain Python helpers)

def _is_prefix(a: tuple, b: tuple) -> bool:
    return len(a) <= len(b) and b[: len(a)] == a


def _get(obj, path):
    for k in path:
        if not isinstance(obj, dict) or k not in obj:
            return None, False
        obj = obj[k]
    return obj, True


def _set_in(obj: dict, path: tuple, value) -> bool:
    for k in path[:-1]:
        nxt = obj.get(k)
        if nxt is None:
            nxt = obj[k] = {}
        if not isinstance(nxt, dict):
            return False
        obj = nxt
    obj[path[-1]] = value
    return True


def _number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _apply_one(doc: dict, kind: str, path: tuple, value) -> None:
    """Apply one update to a document in place; an update that cannot apply
    (incrementing text, appending to a non-array) leaves it unchanged."""
    if kind == "set":
        _set_in(doc, path, value)
    elif kind == "inc":
        cur, present = _get(doc, path)
        if not present or cur is None:
            _set_in(doc, path, value)
        elif _number(cur) and _number(value):
            _set_in(doc, path, cur + value)
    elif kind == "push":
        cur, present = _get(doc, path)
        if not present or cur is None:
            _set_in(doc, path, list(value))
        elif isinstance(cur, list):
            _set_in(doc, path, cur + list(value))


def _compose(patch: list, kind: str, path: tuple, value) -> list:
    """Append one update (push values are lists) to a patch, keeping one
    entry per path and no entry below another."""
    out = []
    for k, p, v in patch:
        if kind == "set" and _is_prefix(path, p):
            continue
        out.append([k, p, v])
    for e in out:
        k, p, v = e
        if p == path:
            if kind == "set":
                break
            if kind == "inc":
                if k == "set" and (v is None or _number(v)) and _number(value):
                    e[2] = value if v is None else v + value
                elif k == "inc" and _number(value):
                    e[2] = v + value
                return out
            if kind == "push":
                if k == "set" and (v is None or isinstance(v, list)):
                    e[2] = list(value) if v is None else v + list(value)
                elif k == "push":
                    e[2] = v + list(value)
                return out
        if p != path and _is_prefix(p, path):
            if k == "set" and (v is None or isinstance(v, dict)):
                # A field below one set to null starts a new object, as it does below a stored null.
                inner = json.loads(json.dumps(v or {}))
                _apply_one(inner, kind, path[len(p):], value)
                e[2] = inner
            return out
        if p != path and _is_prefix(path, p) and kind != "set":
            return out
    out.append([kind, path, value])
    return out


def _op_entries(op: str, body: dict):
    for key, value in body.items():
        path = tuple(key.split("."))
        if op == "push":
            yield "push", path, [value]
        else:
            yield op, path, value


def compose_updates(ops: list) -> str:
    """Patch (JSON) of ordered ``(op, body_json)`` field updates."""
    patch: list = []
    for op, body in ops:
        try:
            parsed = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(parsed, dict):
            continue
        for kind, path, value in _op_entries(op, parsed):
            patch = _compose(patch, kind, path, value)
    return json.dumps([[k, list(p), v] for k, p, v in patch])


def merge_patches(patches: list) -> list:
    out: list = []
    for text in patches:
        for k, p, v in json.loads(text):
            out = _compose(out, k, tuple(p), v)
    return out


def apply_patches(doc_json: str, patches: list) -> str:
    """The document after the ordered patches."""
    doc = json.loads(doc_json)
    for k, p, v in merge_patches(patches):
        _apply_one(doc, k, tuple(p), v)
    return json.dumps(doc)


# ---------------------------------------------------------------- Spark side

@F.pandas_udf(T.StringType())
def _compose_udf(ops: pd.Series) -> pd.Series:
    return ops.map(lambda rows: compose_updates([(r["op"], r["body"]) for r in rows]))


def start_document(report_id: str, body: str, add_id: bool) -> dict:
    """The base document; inserts and replacements get the report id added."""
    doc = json.loads(body)
    if not isinstance(doc, dict):
        doc = {}
    return {"report_id": report_id, **doc} if add_id else doc


@F.pandas_udf(T.StringType())
def _apply_udf(rids: pd.Series, bodies: pd.Series, add_ids: pd.Series, patches: pd.Series) -> pd.Series:
    out = []
    for rid, body, add_id, p in zip(rids, bodies, add_ids, patches):
        doc = json.dumps(start_document(rid, body, bool(add_id)))
        out.append(apply_patches(doc, [] if p is None else [x["patch"] for x in p]))
    return pd.Series(out)


def initial_documents(docs: DataFrame) -> DataFrame:
    """One document per report id (exact text): the latest load, then the largest doc id."""
    v = F.try_parse_json("body")
    rid = F.when(F.schema_of_variant(F.try_variant_get(v, "$.report_id", "variant")) == "STRING",
                 F.try_variant_get(v, "$.report_id", "string"))
    keyed = docs.select(rid.alias("report_id"), "loaded_at", "doc_id", "body").where(F.col("report_id").isNotNull())
    best = keyed.groupBy("report_id").agg(F.max(F.struct("loaded_at", "doc_id", "body")).alias("b"))
    return best.select("report_id", F.col("b.body").alias("init_body"))


def _with_report(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Changes with the facts of their report (one row each).

    The facts are first copied to every ``chunk`` of the report's change ids,
    so the changes of a busy report are joined in as many tasks as it has
    chunks.
    """
    copies = changes.select("report_id", "chunk").distinct().join(facts, "report_id")
    return changes.join(copies, ["report_id", "chunk"])


def apply_changes(docs: DataFrame, changes: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Final reports after the change feed: report_id and the document (JSON).

    Documents without any change keep their text as it is.
    """
    c = changes.select("change_id", "op", "report_id", "body",
                       F.floor(F.col("change_id") / F.lit(chunk)).alias("chunk"))
    init = initial_documents(docs)
    last_del = c.groupBy("report_id").agg(F.max(F.when(F.col("op") == "delete", F.col("change_id"))).alias("last_del"))
    inserts = (
        _with_report(c.where(F.col("op").isin(*INSERT_OPS)), last_del)
        .where(F.col("change_id") > F.coalesce(F.col("last_del"), F.lit(-1)))
        .groupBy("report_id").agg(F.min(F.struct("change_id", "body")).alias("ins"))
    )
    births = last_del.join(inserts, "report_id", "left").join(init, "report_id", "left")
    from_init = F.col("last_del").isNull() & F.col("init_body").isNotNull()
    state = births.select(
        "report_id",
        F.when(from_init, F.lit(-1)).otherwise(F.col("ins.change_id")).alias("birth_id"),
        F.when(from_init, F.col("init_body")).otherwise(F.col("ins.body")).alias("birth_doc"),
        (~from_init).alias("birth_add_id"),
    ).where(F.col("birth_id").isNotNull())
    bases = (
        _with_report(c.where(F.col("op") == "replace"), state.select("report_id", "birth_id"))
        .where(F.col("change_id") > F.col("birth_id"))
        .groupBy("report_id").agg(F.max(F.struct("change_id", "body")).alias("rep"))
    )
    docs_at_base = state.join(bases, "report_id", "left").select(
        "report_id",
        F.coalesce(F.col("rep.change_id"), F.col("birth_id")).alias("base_id"),
        F.coalesce(F.col("rep.body"), F.col("birth_doc")).alias("doc"),
        (F.col("rep").isNotNull() | F.col("birth_add_id")).alias("add_id"),
    )
    updates = _with_report(c.where(F.col("op").isin(*FIELD_OPS)), docs_at_base.select("report_id", "base_id"))
    per_chunk = updates.where(F.col("change_id") > F.col("base_id")).groupBy("report_id", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("change_id", "op", "body"))).alias("ops")
    ).select("report_id", "chunk", _compose_udf("ops").alias("patch"))
    patches = per_chunk.groupBy("report_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "patch"))).alias("patches")
    )
    changed = docs_at_base.join(patches, "report_id", "left").select(
        "report_id", _apply_udf("report_id", "doc", "add_id", "patches").alias("body")
    )
    unchanged = init.join(last_del, "report_id", "left_anti").select("report_id", F.col("init_body").alias("body"))
    return changed.union(unchanged)


def deleted_reports(docs: DataFrame, changes: DataFrame, final: DataFrame) -> DataFrame:
    """Number of reports that were loaded or inserted and are gone at the end."""
    inserted = changes.where(F.col("op").isin(*INSERT_OPS)).select("report_id")
    known = initial_documents(docs).select("report_id").union(inserted).distinct()
    return known.join(final, "report_id", "left_anti").agg(F.count(F.lit(1)).alias("deleted"))


def report_columns(final: DataFrame) -> DataFrame:
    """report_id, severity, vehicles_involved, road_features and the body."""
    v = F.try_parse_json("body")

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    return final.select(
        "report_id",
        F.when(kind("$.severity").isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               F.try_variant_get(v, "$.severity", "int")).alias("severity"),
        F.when(kind("$.vehicles_involved").isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               F.try_variant_get(v, "$.vehicles_involved", "bigint")).alias("vehicles_involved"),
        F.try_variant_get(v, "$.road.features", "array<string>").alias("road_features"),
        "body",
    )
