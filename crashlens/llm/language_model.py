"""An interpolated modified Kneser-Ney bigram model, counted in Spark and read by memory map.

Counts live in sorted arrays of 64-bit hashes, one file per hash range, in
the session's shared work folder.  Workers map the files into memory, so a
model may be larger than any worker's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rolling import mixed, prefix_hashes, substring_hashes, unmixed
from crashlens.session import local_path, work_path

_SHARD_BYTES = 16 << 20  # training text for each hash range; sets how much one task merges
_CHUNK_BYTES = 2 << 20  # text that a worker turns into numbers at once
_ID_RANGE = 1 << 20  # word ids whose statistics one file holds
_MAPPED_FILES = 8192  # files that a worker maps at the same time; systems allow some 65,000
_END = np.uint64(0)  # hash of the token that ends every text
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PACKED = "part long, keys binary, counts binary"


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column, lower-cased, in groups of about ``_CHUNK_BYTES``."""
    group, size = [], 0
    for value in column:
        group.append((value.as_py() or "").encode().lower())
        size += len(group[-1])
        if size >= _CHUNK_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate(([True], _SPACE[raw], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    return starts, substring_hashes(prefix_hashes(raw), starts, ends)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text followed by the end token, and the texts' token counts."""
    starts, hashes = _word_hashes(b" ".join(texts))
    limits = np.cumsum([len(t) + 1 for t in texts])
    ends = np.searchsorted(starts, limits)
    return np.insert(hashes, ends, _END), np.diff(ends, prepend=0) + 1


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _packed(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_PACKED``: sorted keys with their counts, cut where ``parts`` changes."""
    cuts = np.flatnonzero(np.diff(parts)) + 1
    bounds = list(zip([0, *cuts], [*cuts, len(keys)])) if len(keys) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array([int(parts[a]) for a, _ in bounds], pa.int64()),
            pa.array([keys[a:b].tobytes() for a, b in bounds], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary()),
        ],
        ["part", "keys", "counts"],
    )


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    return keys, np.frombuffer(b"".join(table["counts"].to_pylist()), kind)


def _save(folder: str, name: str, part: int, array: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it as a whole."""
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/.{name}-{part}-{uuid.uuid4().hex}.npy"
    np.save(draft, array)
    os.replace(draft, f"{folder}/{name}-{part}.npy")


@lru_cache(_MAPPED_FILES)
def _mapped(folder: str, name: str, part: int) -> np.ndarray:
    path = f"{folder}/{name}-{part}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The hash range of each key; ranges are equally wide and in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _look_up(folder: str, name: str, parts: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Range and place of every key in the stored arrays, and its count, 0 where it is absent."""
    distinct, back = np.unique(keys, return_inverse=True)
    part = _part_of(distinct, parts).astype(np.int64)
    place, count = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    bounds = np.searchsorted(part, np.arange(parts + 1))
    for p in np.unique(part).tolist():
        a, b = bounds[p], bounds[p + 1]
        stored_keys = _mapped(folder, f"{name}-keys", p)
        if len(stored_keys):
            at = np.minimum(np.searchsorted(stored_keys, distinct[a:b]), len(stored_keys) - 1)
            place[a:b] = at
            count[a:b] = np.where(stored_keys[at] == distinct[a:b], _mapped(folder, f"{name}-counts", p)[at], 0)
    return part[back], place[back], count[back]


@dataclass(frozen=True)
class Model:
    """Where a trained model lies, and its few global figures."""

    folder: str
    parts: int
    offsets: tuple[int, ...]  # first word id of every hash range; the last is the number of words
    n_tokens: int
    n_texts: int
    discounts: tuple[float, ...]  # for bigrams seen once, twice, more often
    word_discounts: tuple[float, ...]  # for words with one, two, more predecessors
    n_bigrams: int
    spare: float  # share of the word distribution left to words never seen

    @property
    def n_words(self) -> int:
        return self.offsets[-1]

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 if unknown) and training count of each token."""
        part, place, count = _look_up(self.folder, "words", self.parts, hashes)
        return np.where(count > 0, np.array(self.offsets)[part] + place, -1), count

    def statistics(self, ids: np.ndarray) -> np.ndarray:
        """For each id: number of predecessors, and of successors seen once, twice, more often."""
        out = np.zeros((len(ids), 4), np.int64)
        for part in np.unique(ids[ids >= 0] // _ID_RANGE).tolist():
            table = _mapped(self.folder, "statistics", part)
            if len(table):
                here = ids // _ID_RANGE == part
                out[here] = table[ids[here] % _ID_RANGE]
        return out


def _discounts(n: list[int]) -> tuple[float, ...]:
    """Discounts from how many items were counted 1, 2, 3 and 4 times.

    Where these are too few for the formula, half the count is taken off.
    """
    out = []
    for k in (1, 2, 3):
        value = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] if n[0] and n[k - 1] else 0.0
        out.append(value if 0 < value < k else k / 2)
    return tuple(out)


def _discounted(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _pairs(ids: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """Hashes of each token's id and the one before; a text begins after the id ``start``."""
    before = np.concatenate(([start], ids[:-1])).astype(np.uint64)
    before[np.cumsum(lengths)[:-1]] = start
    return mixed(before << np.uint64(32) | ids.astype(np.uint64))


def train(texts: DataFrame, text: str = "text") -> Model:
    """A model of all ``texts``.

    Each task counts its tokens and sends sorted arrays per hash range, so a
    frequent word costs no more than a rare one.  Bigrams are pairs of word
    ids, spread by hash.  The driver sees a few numbers for each range.  The
    shared folder must be mounted, as workers read the files by memory map.
    A null text counts as an empty one, which is one end token.
    """
    folder = work_path(texts.sparkSession, "language-model")
    if "://" in folder and not folder.startswith("file:"):
        raise ValueError("spark.checkpoint.dir must be a mounted folder, so that workers can map its files")
    folder = local_path(folder)
    size = texts.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    parts = max(4, -(-(size[0] or 0) // _SHARD_BYTES))
    texts = texts.select(text)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.unique(_tokens(chunk)[0], return_counts=True) for chunk in _chunks(batch.column(0))]
            if seen:
                keys, counts = _merged(*map(np.concatenate, zip(*seen)))
                yield _packed(keys, counts, _part_of(keys, parts))

    def save_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = _merged(*_unpacked(table, np.int64))
        _save(folder, "words-keys", part, keys)
        _save(folder, "words-counts", part, counts)
        return pa.table({"part": [part], "words": [len(keys)], "tokens": [int(counts.sum())]})

    saved = texts.mapInArrow(count_words, _PACKED).groupBy("part").applyInArrow(
        save_words, "part long, words long, tokens long"
    ).collect()
    sizes = np.zeros(parts, np.int64)
    for row in saved:
        sizes[row.part] = row.words
    offsets = tuple(np.concatenate(([0], np.cumsum(sizes))).tolist())
    if offsets[-1] >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")
    model = Model(folder, parts, offsets, sum(r.tokens for r in saved), size[1], (), (), 0, 1.0)
    return _count_bigrams(texts, model)


def _count_bigrams(texts: DataFrame, model: Model) -> Model:
    folder, parts, start = model.folder, model.parts, model.n_words

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for chunk in _chunks(batch.column(0)):
                hashes, lengths = _tokens(chunk)
                keys, counts = np.unique(_pairs(model.word_ids(hashes)[0], lengths, start), return_counts=True)
                seen.append((keys, counts.astype(np.uint32)))
            if seen:
                keys, counts = _merged(*map(np.concatenate, zip(*seen)))
                yield _packed(keys, counts.astype(np.uint32), _part_of(keys, parts))

    def save_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = _unpacked(table, np.uint32)
        keys, counts = _merged(keys, counts.astype(np.int64))
        _save(folder, "bigrams-keys", part, keys)
        _save(folder, "bigrams-counts", part, counts.astype(np.uint32))
        pairs = unmixed(keys)
        before, word = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        # Which of a word's four statistics each bigram adds to, packed beside the word's id.
        ids = np.concatenate((word, before)) << np.uint64(2)
        ids[len(word) :] |= np.minimum(counts, 3).astype(np.uint64)
        facts, times = np.unique(ids, return_counts=True)
        rows = _packed(facts, times.astype(np.uint32), facts >> np.uint64(2) >> np.uint64(20))
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        figures = pa.array([seen] + [None] * (rows.num_rows - 1), pa.list_(pa.int64()))
        return pa.Table.from_batches([rows.append_column("seen", figures)])

    def save_statistics(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        facts, times = _unpacked(table, np.uint32)
        flat = np.bincount((facts & np.uint64((_ID_RANGE << 2) - 1)).astype(np.int64), times, _ID_RANGE * 4)
        numbers = flat.astype(np.int64).reshape(-1, 4)
        _save(folder, "statistics", part, numbers)
        predecessors = numbers[:, 0]
        seen = [int((predecessors == k).sum()) for k in (1, 2, 3, 4)] + [int((predecessors > 2).sum())]
        return pa.table({"seen": pa.array([seen], pa.list_(pa.int64())), "bigrams": [int(predecessors.sum())]})

    spark = texts.sparkSession
    merged = texts.mapInArrow(count_pairs, _PACKED).groupBy("part").applyInArrow(save_pairs, _PACKED + ", seen array<long>")
    path = work_path(spark, "bigram-statistics")
    merged.write.parquet(path)
    merged = spark.read.schema(merged.schema).parquet(path)
    # One short row for each hash range and each range of word ids.
    bigrams = [r.seen for r in merged.where(F.col("seen").isNotNull()).select("seen").collect()]
    words = merged.drop("seen").groupBy("part").applyInArrow(save_statistics, "seen array<long>, bigrams long").collect()
    seen = np.sum([r.seen for r in words], axis=0).tolist() if words else [0] * 5
    n_bigrams = sum(r.bigrams for r in words)
    discounts = _discounts(np.sum(bigrams, axis=0).tolist() if bigrams else [0] * 4)
    word_discounts = _discounts(seen[:4])
    held_back = sum(d * n for d, n in zip(word_discounts, (seen[0], seen[1], seen[4])))
    spare = held_back / n_bigrams if n_bigrams else 1.0
    return Model(folder, parts, model.offsets, model.n_tokens, model.n_texts, discounts, word_discounts,
                 max(1, n_bigrams), spare)


def _log_probabilities(model: Model, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of every token's probability after the token before it."""
    start = model.n_words
    before = np.concatenate(([start], ids[:-1]))
    before[np.cumsum(lengths)[:-1]] = start
    uses = np.concatenate(([0], counts[:-1]))
    uses = np.where(before == start, model.n_texts, uses)
    alone = _discounted(model.statistics(ids)[:, 0], model.word_discounts) / model.n_bigrams
    alone = np.maximum(alone, 0) + model.spare / (model.n_words + 1)
    known = (ids >= 0) & (before >= 0)
    together = np.zeros(len(ids), np.int64)
    keys = mixed(before[known].astype(np.uint64) << np.uint64(32) | ids[known].astype(np.uint64))
    together[known] = _look_up(model.folder, "bigrams", model.parts, keys)[2]
    held_back = model.statistics(before)[:, 1:] @ np.array(model.discounts)
    uses = np.maximum(uses, 1)
    both = np.maximum(_discounted(together, model.discounts), 0) / uses + held_back / uses * alone
    return np.log10(np.where((before >= 0) & (held_back > 0), both, alone))


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the scores of every whole text.

    ``n_tokens`` counts the words and the end; ``n_known`` those seen in
    training.  ``score`` is the log10 probability of the text under the
    model, ``base_score`` under word counts with one added to each.
    Perplexity is 10 ** (-score / n_tokens).  A null text is empty.
    """
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in _chunks(batch.column(1)):
                hashes, lengths = _tokens(chunk)
                ids, counts = model.word_ids(hashes)
                base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
                first = np.cumsum(lengths) - lengths
                sums = (np.add.reduceat(x, first) for x in (
                    (counts > 0).astype(np.int64), base, _log_probabilities(model, ids, counts, lengths)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(chunk)), pa.array(lengths), *map(pa.array, sums)], names
                )
                at += len(chunk)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        score_texts, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept out of training; one without an id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
