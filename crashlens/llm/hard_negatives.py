"""Hard negatives for contrastive training: rows of other labels that score close to a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm import vectors
from crashlens.llm.storage import stored

BLOCK = 8192  # rows compared with as many anchors by one task
_SLICE = 128  # anchors scored at a time
_WIDE_FIELDS = 8  # rows packed into one of Python's integers
_LEAST = -(2**63)


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every row, several rows to a multiplication.

    Entries are made non-negative by adding a constant.  The entries of
    several rows then share one wide integer, each in a field that holds the
    largest possible sum, so one product with an anchor's entry serves them
    all.  Doubles carry these integers up to 53 bits, Python's integers
    wider ones.  Scores beyond a long become the largest or smallest one.
    """
    length = anchors.shape[1]
    anchor_bias, row_bias = -min(int(anchors.min(initial=0)), 0), -min(int(rows.min(initial=0)), 0)
    bound = length * (int(anchors.max(initial=0)) + anchor_bias) * (int(rows.max(initial=0)) + row_bias)
    width = max(bound.bit_length(), 1)
    narrow = width <= 53
    fields = 53 // width if narrow else _WIDE_FIELDS
    whole, carrier = (np.int64, np.float64) if narrow else (object, object)
    raised = np.zeros((-(-len(rows) // fields) * fields, length), whole)
    raised[: len(rows)] = rows.astype(whole) + row_bias
    raised = raised.reshape(-1, fields, length)
    packed = sum(raised[:, f] << width * f for f in range(fields)).astype(carrier)
    anchors = anchors.astype(whole) + anchor_bias
    products = (anchors.astype(carrier) @ packed.T).astype(whole)
    scores = np.empty((len(anchors), len(packed), fields), whole)
    for f in range(fields):
        scores[:, :, f] = products >> width * f & (1 << width) - 1
    scores = scores.reshape(len(anchors), -1)[:, : len(rows)]
    scores = scores - row_bias * anchors.sum(1)[:, None] - anchor_bias * rows.astype(whole).sum(1)
    return scores if narrow else np.clip(scores, _LEAST + 1, -_LEAST - 1).astype(np.int64)


def _highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, row and score of the ``count`` highest allowed scores of each anchor, earlier rows first on ties."""
    left, every = np.where(allowed, scores, _LEAST), np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        best = left.argmax(1)
        score = left[every, best]
        there = score > _LEAST
        yield every[there], best[there], score[there]
        left[every, best] = _LEAST


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the anchors with their scores against all rows, and whether the labels are the same."""
    length = len(anchors["vector"][0])
    ours, theirs = (vectors.matrix(t["vector"].combine_chunks(), length) for t in (anchors, rows))
    labels = rows["label"].to_numpy()
    for at in range(0, len(anchors), _SLICE):
        part = slice(at, at + _SLICE)
        same = anchors["label"].to_numpy()[part, None] == labels
        yield part, packed_scores(ours[part], theirs), same


def _by_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], compare, schema: str) -> DataFrame:
    """``compare`` on every block of anchors with every block of rows, each pair of blocks in a group of its own."""
    anchor_blocks, row_blocks = (max(1, -(-n // BLOCK)) for n in sizes)

    def blocked(df: DataFrame, name: str, own: int, other_name: str, other: int) -> DataFrame:
        others = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name)
        return df.select("*", F.pmod("place", F.lit(own)).cast("int").alias(name), others)

    left = blocked(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = blocked(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    key = ["anchor_block", "row_block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, schema)


def _nearest_alike(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], count: int, kind: str) -> DataFrame:
    """The ``count`` best rows of the same label for each anchor: ``vec_id``, ``positive_id``, ``positive_score``."""
    names = ["vec_id", "positive_id", "positive_score"]

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        if len(anchors) and len(rows):
            anchor_ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            for part, scores, same in _scored(anchors, rows):
                for a, r, score in _highest(scores, same & (anchor_ids[part, None] != row_ids), count):
                    found.append((a + part.start, r, score))
        a, r, score = map(np.concatenate, zip(*found)) if found else (np.array([], np.int64),) * 3
        return pa.table([anchors["vec_id"].take(a), rows["vec_id"].take(r), pa.array(score, pa.int64())], names)

    found = _by_blocks(anchors, rows, sizes, compare, f"vec_id {kind}, positive_id {kind}, positive_score long")
    return _first(found, ["vec_id"], "positive", count).drop("rank")


def _first(found: DataFrame, key: list[str], name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), vec_id: str = "vec_id", label: str = "label",
                        vector: str = "vector") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vector`` holds longs; a row's score with an anchor is their inner
    product, and smaller ids come first among equal scores.  The rows for
    which ``is_anchor`` holds are anchors.  Each gets the ``positives`` best
    other rows of its label, and for each of these the ``negatives`` best
    rows of other labels whose score lies between the two ``percent`` of the
    positive's.  Fewer are returned where there are no more.

    Every anchor is compared with all rows, block by block; a task keeps
    only the best rows of its block.  So memory is bounded, and a label or
    vector that most rows share costs no more than any other.

    Rows without an id, a label or a usable vector of the common length take
    no part.  Of rows with one id, the smallest by label and vector counts.
    """
    kind = df.schema[vec_id].dataType.simpleString()
    chosen = df.select(
        F.col(vec_id).alias("vec_id"),
        F.struct(F.col(label).alias("label"), F.col(vector).cast("array<long>").alias("vector"),
                 is_anchor.alias("is_anchor")).alias("row"),
    ).where(F.col("vec_id").isNotNull() & F.col("row.label").isNotNull() & vectors.usable(F.col("row.vector")))
    rows = stored(
        chosen.groupBy("vec_id").agg(F.min("row").alias("row"))
        .select("vec_id", "row.*", F.monotonically_increasing_id().alias("place")),
        "vectors",
    )
    rows = rows.where(F.size("vector") == vectors.common_length(rows, "vector"))
    anchors = stored(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")
    sizes = (anchors.count(), rows.count())
    nearest = stored(_nearest_alike(anchors, rows, sizes, positives, kind), "positives")
    offered = anchors.join(
        nearest.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")),
        "vec_id",
    )
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("vec_id"), []
        partners = anchors["positives"].combine_chunks()
        starts, partners = partners.offsets.to_numpy(), partners.values
        starts, ends = starts[:-1], starts[1:]
        goals = [int(x) for x in partners.field("positive_score").to_numpy()]
        low = np.array([-(-percent[0] * g // 100) for g in goals], np.int64)
        high = np.array([percent[1] * g // 100 for g in goals], np.int64)
        for part, scores, same in _scored(anchors, rows) if len(anchors) and len(rows) else ():
            for number in range(positives):
                at = np.minimum(starts[part] + number, ends[part] - 1)
                fits = ~same & (scores >= low[at, None]) & (scores <= high[at, None])
                fits &= (starts[part] + number < ends[part])[:, None]
                for a, r, score in _highest(scores, fits, negatives):
                    found.append((a + part.start, at[a], r, score))
        a, p, r, score = map(np.concatenate, zip(*found)) if found else (np.array([], np.int64),) * 4
        return pa.table(
            [anchors["vec_id"].take(a), partners.field("positive_id").take(p), rows["vec_id"].take(r),
             partners.field("positive_score").take(p), pa.array(score, pa.int64())], names
        )

    found = _by_blocks(
        offered, rows, sizes, compare,
        f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
