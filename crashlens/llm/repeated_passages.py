"""Removing byte strings that occur more than once in the whole collection."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from functools import cmp_to_key, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rolling import prefix_hashes, substring_hashes
from crashlens.llm.storage import stored
from crashlens.llm.text import row_key

CROWD = 256  # passages around one anchor that are still sorted together
PIECES = (16, 1)  # windows in the pieces that busy anchors are settled by, first and then
_DIGEST_BYTES = 16
_KEY = ["row_id", "row_hash"]
_KEY_TYPE = "row_id string, row_hash long"


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Cryptographic digests of substrings, which only equal bytes share."""
    found = [blake2b(data[i:j], digest_size=_DIGEST_BYTES).digest() for i, j in zip(starts.tolist(), ends.tolist())]
    return pa.array(found, pa.binary())


def _anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` bytes that share an anchor.

    A window's anchor is its substring of half the length with the smallest
    hash, the first on ties.  It depends on the window's bytes alone, so
    equal windows have equal anchors at equal places.  Returns first and last
    window start, anchor position and hash of the anchor.
    """
    part = length // 2
    prefixes = prefix_hashes(data)
    at = np.arange(len(data) - part + 1)
    hashes = substring_hashes(prefixes, at, at + part)
    lowest, width, windows = at, 1, length - part + 1
    while width < windows:
        step = min(width, windows - width)
        a, b = lowest[:-step], lowest[step:]
        lowest = np.where(hashes[b] < hashes[a], b, a)
        width += step
    changes = np.flatnonzero(np.diff(lowest)) + 1
    first = np.concatenate(([0], changes))
    last = np.concatenate((changes, [len(lowest)])) - 1
    anchor = lowest[first]
    return first, last, anchor, hashes[anchor]


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    names = [*_KEY, "first", "last", "anchor", "gram", "content"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(2)):
                data = (text.as_py() or "").encode()
                if len(data) >= length:
                    first, last, anchor, gram = _anchored_runs(np.frombuffer(data, np.uint8), length)
                    same = pa.array(np.zeros(len(first), np.int32))
                    numbers = (pa.array(x.astype(np.int32)) for x in (first, last, anchor))
                    key = (batch.column(c).slice(row, 1).take(same) for c in (0, 1))
                    content = _digests(data, first, last + length)
                    yield pa.RecordBatch.from_arrays([*key, *numbers, pa.array(gram.view(np.int64)), content], names)

    return docs.select(*_KEY, "text").mapInArrow(
        runs, f"{_KEY_TYPE}, first int, last int, anchor int, gram long, content binary"
    )


class _Side:
    """The bytes on one side of an anchor in several passages, sorted like suffixes.

    Two of them are compared by a binary search for their longest common
    beginning, which equal prefix hashes tell and the bytes confirm.
    """

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.hashes = [prefix_hashes(np.frombuffer(t, np.uint8)).tolist() for t in texts]
        order = sorted(range(len(texts)), key=cmp_to_key(self._compare))
        self.place = np.argsort(order)
        self.next_common = np.array([self.common(a, b) for a, b in zip(order, order[1:])], np.int64)

    def common(self, a: int, b: int) -> int:
        """Length of the longest common beginning of texts ``a`` and ``b``."""
        left, right = self.hashes[a], self.hashes[b]
        low, high = 0, min(len(left), len(right)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if left[middle] == right[middle]:
                low = middle
            else:
                high = middle - 1
        if self.texts[a][:low] != self.texts[b][:low]:
            low = next(i for i, (x, y) in enumerate(zip(self.texts[a], self.texts[b])) if x != y)
        return low

    def _compare(self, a: int, b: int) -> int:
        n = self.common(a, b)
        x, y = self.texts[a][n : n + 1], self.texts[b][n : n + 1]
        return (x > y) - (x < y)

    def common_with_all(self, a: int) -> np.ndarray:
        """``common(a, b)`` for every b: the smallest value between their places in the order."""
        at = self.place[a]
        after = np.minimum.accumulate(self.next_common[at:])
        before = np.minimum.accumulate(self.next_common[:at][::-1])[::-1]
        return np.concatenate((before, [-1], after))[self.place]


def _repeats_in(passages: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """Index, start and end of the repeated bytes around the anchor of each passage without a copy."""
    right = _Side([p["bytes"][p["anchor"] - p["first"] :] for p in passages])
    left = _Side([p["bytes"][: p["anchor"] - p["first"]][::-1] for p in passages])
    for i, passage in enumerate(passages):
        if passage["copies"] == 1:
            before, after = left.common_with_all(i), right.common_with_all(i)
            repeated = before + after >= length
            if repeated.any():
                yield i, passage["anchor"] - before[repeated].max(), passage["anchor"] + after[repeated].max()


def _sorted_repeats(passages: DataFrame, length: int) -> DataFrame:
    """Repeated spans among the passages of each anchor, found by sorting them."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.column(0):
                members = group.as_py()
                for i, start, end in _repeats_in(members, length):
                    found.append((members[i]["row_id"], members[i]["row_hash"], int(start), int(end)))
            columns = list(zip(*found)) or [[]] * 4
            types = (pa.string(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], [*_KEY, "start", "end"]
            )

    groups = passages.groupBy("gram").agg(
        F.collect_list(F.struct(*_KEY, "first", "anchor", "copies", "bytes")).alias("members")
    )
    return groups.select("members").mapInArrow(spans, f"{_KEY_TYPE}, start int, end int")


def _split_runs(passages: DataFrame, width: int, length: int) -> DataFrame:
    """The runs cut into pieces of up to ``width`` windows at equal distances from the anchor.

    ``core`` is the digest of the bytes that all windows of a full piece share,
    ``whole`` that of all its bytes.
    """
    columns = ["gram", "copies", *_KEY, "first", "last", "anchor", "bytes", "piece", "core", "whole"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run in batch.to_pylist():
                first, last, anchor, data = run["first"], run["last"], run["anchor"], run["bytes"]
                piece = np.arange((first - anchor) // width, (last - anchor) // width + 1)
                low, high = anchor + piece * width - first, anchor + (piece + 1) * width - 1 - first
                starts, ends = np.maximum(low, 0), np.minimum(high, last - first) + length
                core = _digests(data, high, low + length)
                whole = _digests(data, starts, ends)
                key = (run["gram"], run["copies"], run["row_id"], run["row_hash"])
                columns_of = (x.tolist() for x in (piece, starts, ends))
                for p, i, j, c, w in zip(*columns_of, core.to_pylist(), whole.to_pylist()):
                    rows.append((*key, first + i, first + j - length, anchor, data[i:j], p, c, w))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(),
                     pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)], columns
            )

    return passages.select(*columns[:-3]).mapInArrow(
        pieces, f"gram long, copies long, {_KEY_TYPE}, first int, last int, anchor int, bytes binary, piece long, "
                "core binary, whole binary"
    )


def _counted_repeats(passages: DataFrame, length: int) -> DataFrame:
    """The same for anchors with any number of passages, by counting pieces of runs with equal digests.

    A piece found twice is repeated as a whole.  Pieces that share their core
    but differ at the ends are split again, down to single windows; one of
    each kind goes on.  A core found once rules out all windows around it.
    """
    spans = []
    for width in PIECES:
        pieces = stored(_split_runs(passages, width, length), "pieces")
        kind = ["gram", "piece", "core"]
        kinds = stored(
            pieces.groupBy(*kind, "whole").agg(
                F.count("*").alias("n"), F.min(F.struct(*_KEY, "first", "last", "anchor", "copies")).alias("run")
            ),
            "piece-kinds",
        )
        spans.append(
            pieces.where(F.col("copies") == 1)
            .join(kinds.where(F.col("n") > 1).select(*kind, "whole"), [*kind, "whole"])
            .select(*_KEY, F.col("first").alias("start"), (F.col("last") + length).alias("end"))
        )
        if width == PIECES[-1]:
            break
        varied = kinds.groupBy(*kind).agg(F.count("*").alias("kinds")).where(F.col("kinds") > 1)
        one_each = kinds.join(stored(varied, "varied-pieces"), kind).select(
            *kind, "whole", "run.row_id", "run.row_hash", "run.first", F.greatest("run.copies", "n").alias("total")
        )
        passages = pieces.join(one_each, [*kind, "whole", *_KEY, "first"]).withColumn("copies", F.col("total"))
    return reduce(DataFrame.union, spans)


def remove_repeated_passages(docs: DataFrame, length: int = 400, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the ``kept`` bytes and the ``kept_text`` of every document.

    A byte goes if a string of ``length`` bytes covers it that also starts
    anywhere else, in the same document or another.  Overlaps count, and all
    strings are judged on the input.  ``n_spans`` counts the separate gaps.
    ``kept_text`` leaves out characters of which only a part is kept.

    Windows are grouped into runs by anchors that depend on their bytes
    alone, so only runs with a common anchor can hold equal windows.  Runs
    that are equal as a whole are found by cryptographic digests.  Of the others with
    a common anchor one passage each is fetched and sorted by the bytes after
    and before the anchor; neighbours in that order show how far each passage
    repeats.  Anchors with more than ``CROWD`` different passages are settled
    by counting equal pieces, which no busy passage can overload.

    A null text is empty.  Repeated rows repeat each other, so they lose
    everything a window covers.  Texts shorter than ``length`` stay whole.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), *row_key(F.col(doc_id), F.col(text)), F.col(text).alias("text"))
    runs = stored(_find_runs(texts, length), "runs")
    anchors = runs.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("gram")
    shared = stored(runs.join(stored(anchors, "anchors"), "gram"), "shared-runs")
    passages = stored(
        shared.groupBy("gram", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct(*_KEY, "first", "last", "anchor")).alias("run")
        ),
        "passages",
    )
    whole = shared.join(passages.where(F.col("copies") > 1).select("gram", "content"), ["gram", "content"]).select(
        *_KEY, F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    variety = passages.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    data = F.encode("text", "UTF-8")
    unsettled = stored(
        passages.join(stored(variety, "variety"), "gram")
        .select("gram", "n", "copies", "run.*")
        .join(texts, _KEY)
        .select("gram", "n", "copies", *_KEY, "first", "last", "anchor",
                F.substring(data, F.col("first") + 1, F.col("last") - F.col("first") + length).alias("bytes"))
        .dropDuplicates(["gram", *_KEY, "first"]),
        "unsettled",
    )
    spans = (
        whole.union(_sorted_repeats(unsettled.where(F.col("n") <= CROWD), length))
        .union(_counted_repeats(unsettled.where(F.col("n") > CROWD), length))
        .groupBy(*_KEY)
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    return _cut(texts.join(spans, _KEY, "left").select("doc_id", "text", "spans"))


def _cut(docs: DataFrame) -> DataFrame:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                kept, done, gaps = [], 0, 0
                for span in spans.as_py() or []:
                    if span["start"] > done or not gaps:
                        kept.append(data[done : span["start"]])
                        gaps += 1
                    done = max(done, span["end"])
                kept = b"".join([*kept, data[done:]])
                rows.append((len(data), len(data) - len(kept), gaps, kept, kept.decode(errors="ignore")))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types))], names
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_text string")
