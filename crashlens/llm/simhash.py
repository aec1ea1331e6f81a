"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.storage import stored
from crashlens.llm.text import row_id, row_key, text_hash

SEGMENT = 8  # bits in each of the eight segments of a fingerprint
#: Which segments of a chain are equal: its first, and two of the next four.
PATTERNS = [(0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4)]
CROWD = 2000  # fingerprints of one key that are still compared in pairs

_SEED = 42
_AT_ONCE = 1 << 16  # shingles hashed before their bits are counted
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8) * 256


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if more than half of the shingle hashes have it set.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    with fewer words than a shingle is hashed as a whole; one without words
    has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        spans = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], "<u8")
        bytes_seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
        ones += bytes_seen.reshape(8, 256) @ _BITS
    return int(np.packbits((2 * ones > len(starts)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``fingerprint`` of each whole text, as a signed 64-bit number.

    A null text counts as empty; repeated rows give repeated results.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_hash(F.col(text)), F.col(text).alias("text"))
    return rows.mapInArrow(hash_texts, f"doc_id {kind}, text_hash long, fingerprint long")


def _rotated(value, places: int):
    """``value`` (NumPy) with its segments turned left by ``places``."""
    bits = np.uint64(SEGMENT * places)
    return (value << bits) | (value >> (np.uint64(64) - bits)) if places else value


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _segment_mask(*segments: int) -> int:
    return sum(255 << (56 - SEGMENT * s) for s in segments)


def _keys() -> Column:
    """The 40 keys of a fingerprint: start of the chain, pattern and the segments' bits."""
    keys = []
    for start in range(8):
        left = F.shiftleft("fingerprint", SEGMENT * start)
        turned = left.bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - SEGMENT * start)) if start else left
        for n, pattern in enumerate(PATTERNS):
            key = turned.bitwiseAND(F.lit(_signed(_segment_mask(*pattern)))).bitwiseOR(F.lit(start * 8 + n))
            keys.append(key)
    return F.array(*keys)


def _linked(values: np.ndarray, key: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect the fingerprints of one key as their links do: at most one per fingerprint."""
    turned = _rotated(values, (key & 63) >> 3)
    a, b = np.triu_indices(len(values), 1)
    differing = turned[a] ^ turned[b]
    for length in range(1, 9):
        near = np.bitwise_count(differing & np.uint64(_segment_mask(*range(length)))) <= length * max_bits // 8
        a, b, differing = a[near], b[near], differing[near]
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in zip(a.tolist(), b.tolist()):
        i, j = find(i), find(j)
        if i != j:
            root[j] = i
            yield i, j


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` whose connected components are those of all pairs within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints.  A fingerprint is a ring of eight
    segments.  If two differ in at most ``max_bits`` (up to 4) bits, some
    segment starts a chain in which the first n segments together differ in
    at most n/8 of those bits, for every n.  Such a chain has three equal
    segments in one of five patterns, so fingerprints meet on 8 x 5 keys of
    24 bits.  Pairs of a key are pruned by the chain's budgets, segment by
    segment; the last budget is the full Hamming distance.  Pairs that
    satisfy the budgets from another start are found under its keys.

    Of the links of a key only a spanning forest is returned.  A key with
    more than ``CROWD`` fingerprints is not compared in pairs: two of its
    fingerprints are within four bits exactly if some value is within two
    bits of both, so each meets the others at the values around it.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the patterns hold for distances up to 4 bits")
    # The merge hints below keep Spark from broadcasting exploded rows by the size they had before.
    rows = prints.select("fingerprint", F.explode(_keys()).alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    shared = stored(rows.join(sizes.hint("merge"), "key"), "fingerprint-keys")

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for key, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.array(members.as_py(), np.int64)
                edges += [(values[i], values[j]) for i, j in _linked(values.view(np.uint64), key, max_bits)]
            ends = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    pairs = (
        shared.where(F.col("size") <= CROWD)
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .mapInArrow(forests, "a long, b long")
    )
    crowded = shared.where(F.col("size") > CROWD).select("fingerprint").distinct()
    return pairs.union(_links_by_midpoint(crowded, max_bits))


def _links_by_midpoint(members: DataFrame, max_bits: int) -> DataFrame:
    """Edges from each fingerprint to the smallest one that shares a value near both.

    One end may be up to half the bits away and the other the rest.  With an
    odd number of bits the halves differ, so both are marked and met.
    """
    single = [1 << i for i in range(64)]
    flips = [[0], single, [a | b for i, a in enumerate(single) for b in single[:i]]]
    half = max_bits // 2
    short = [f for near in flips[: half + 1] for f in near]
    long = [f for near in flips[: max_bits - half + 1] for f in near]

    def around(masks: list[int]) -> DataFrame:
        values = F.explode(F.lit([_signed(m) for m in masks]))
        return members.select("fingerprint", values.alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
        )

    lowest = around(short).groupBy("value").agg(F.min("fingerprint").alias("b"))
    return around(long).join(lowest.hint("merge"), "value").select(F.col("fingerprint").alias("a"), "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``keeper`` of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; a component's id is the smallest document id that can
    be reached over links.  ``keeper`` is the ``text_hash`` of the one row of
    the component that should stay, which has that id.  Equal fingerprints are compared once.  Texts
    without words have fingerprint 0 and link like any other.  An id is null
    only in a component without any; repeated rows stay.
    """
    hashed = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    edges = link_fingerprints(hashed.select("fingerprint").distinct(), max_bits)
    roots = connected_components(edges).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    rooted = hashed.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    # Stored, so that Spark can split a large group in the join.
    smallest = stored(rooted.groupBy("root").agg(first.alias("first")), "first-documents")
    return rooted.join(smallest, "root").select(
        "doc_id", "text_hash", "fingerprint",
        F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("keeper"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.

    Of rows that repeat it exactly in id and text, one stays.
    """
    groups = near_duplicates(docs, shingle, max_bits, doc_id, text)
    keepers = groups.select(row_id(F.col("component_id")), F.col("keeper").alias("row_hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), *row_key(F.col(doc_id), F.col(text)))
    return (
        rows.join(keepers, ["row_id", "row_hash"], "left_semi").dropDuplicates(["row_id", "row_hash"]).select("doc.*")
    )


def fingerprint_hex(value: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
