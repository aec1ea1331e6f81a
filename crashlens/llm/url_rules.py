"""Judging URLs by allow and block rules on host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import ascii_lower

HASH_PREFIX = 8  # hex digits of the digest that rules are joined on


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty without one."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` as a ``page`` struct with host, path, the deciding rule and the verdict.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and all subdomains if the URL's path starts with the
    rule's.  The longest fitting rule decides; among equally long ones the
    one with more host labels, then a block.  Without a fitting rule the
    verdict is ``default`` and the rule is null.

    Every URL is expanded into the host-suffix and path-prefix pairs whose
    shape (host labels, path length) some rule has.  Pairs meet rules on a
    short digest prefix and are confirmed by the full digest.  Equal URLs
    are judged once, so a busy site costs one row in that join.  The shapes
    are the only thing read on the driver: at most one number pair for each
    combination of label count and path length in the rules.

    A null URL and one without ``://`` have an empty host and path and fit
    no rule.  Rules with a null or empty host are ignored; a null path is
    empty.  Repeated rules count once; repeated pages each get their row.
    """
    listed = (
        rules.where(F.col("host") != "")
        .select("verdict", ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
        .distinct()
        .select(
            F.col("verdict").alias("rule_verdict"),
            F.concat("host", "path").alias("rule"),
            _digest(F.col("host"), F.col("path")).alias("rule_digest"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.char_length("path").alias("length"),
        )
        .withColumn("prefix", F.substring("rule_digest", 1, HASH_PREFIX))
    )
    shapes = [(r.labels, r.length) for r in listed.select("labels", "length").distinct().collect()]
    split = pages.select(
        F.struct("*").alias("page"),
        F.coalesce(url_host(F.col(url)), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col(url)), F.lit("")).alias("path"),
    )
    if not shapes:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.split("host", r"\.")
    all_shapes = F.array(*(F.struct(F.lit(n).alias("labels"), F.lit(k).alias("length")) for n, k in shapes))
    fitting = F.filter(
        all_shapes, lambda s: (s["labels"] <= F.size(labels)) & (s["length"] <= F.char_length("path"))
    )
    pairs = (
        split.where(F.col("host") != "")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(fitting).alias("shape"))
        .select(
            "host",
            "path",
            _digest(
                F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("shape.labels")),
                F.substr("path", F.lit(1), F.col("shape.length")),
            ).alias("digest"),
        )
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))
    )
    decided = (
        pairs.join(listed, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(F.char_length("rule").alias("size"), "labels", F.col("rule_verdict") == "block", "rule",
                         "rule_verdict")
            ).alias("best")
        )
    )
    return split.join(decided, ["host", "path"], "left").select(
        "page",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
