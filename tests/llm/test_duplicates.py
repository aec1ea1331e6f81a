"""Exact copies, shared lines, repeated passages and near-duplicates against direct calculations."""

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pytest
import xxhash
from llm.rows import DOCS, documents, ordered
from pyspark.sql import functions as F

from crashlens.llm import exact_copies, repeated_lines, repeated_passages, simhash
from crashlens.llm.components import connected_components

SPACE = " \t\n\x0b\f\r"


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.char_length(c)])
def test_copies_even_when_hashes_collide(spark, content_hash):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in DOCS:
        groups[re.sub(f"[{SPACE}]+", " ", text or "")].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = ids.index(keep)
        want += [(i, keep, len(ids), n == first, digest) for n, i in enumerate(ids)]
    assert ordered(exact_copies.find_copies(documents(spark), content_hash=content_hash)) == sorted(want, key=repr)


def test_shared_lines_stay_in_the_last_document(spark):
    def key(line):
        return _lower(line.strip(SPACE))

    holders = collections.defaultdict(set)
    for doc_id, text, *_ in DOCS:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = []
    for doc_id, text, *_ in DOCS:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(i for i in holders[key(x)] if i is not None)
        ]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = repeated_lines.drop_repeated_lines(documents(spark)).select("doc.doc_id", "kept_text", "n_lines", "n_dropped")
    assert ordered(got) == sorted(want, key=repr)
    assert sum(r[3] for r in want) == 2


@pytest.mark.parametrize("crowd", [256, 1])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    length = 40
    data = [(doc_id, (text or "").encode()) for doc_id, text, *_ in DOCS]
    seen = collections.Counter(d[i : i + length] for _, d in data for i in range(len(d) - length + 1))
    want = []
    for doc_id, d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        want.append((doc_id, len(d), len(gone), spans, bytes(b for i, b in enumerate(d) if i not in gone)))
    rows = repeated_passages.remove_repeated_passages(documents(spark), length).collect()
    got = [(*r[:4], bytes(r[4])) for r in rows]
    assert all(r.kept_text == bytes(r.kept).decode(errors="ignore") for r in rows)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_colliding_hashes_never_hide_a_difference(monkeypatch):
    monkeypatch.setattr(repeated_passages, "prefix_hashes", lambda data: np.zeros(len(data) + 1, np.uint64))
    texts = [b"abcdef", b"abcxef", b"abcdeg", b"", b"b", b"abcdef"]
    side = repeated_passages._Side(texts)
    for a, b in itertools.product(range(len(texts)), repeat=2):
        assert side.common(a, b) == len(os.path.commonprefix([texts[a], texts[b]]))
        if a != b:
            assert side.common_with_all(a)[b] == side.common(a, b)


def test_fingerprint_by_single_bits():
    words = _lower(DOCS[6][1]).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(DOCS[6][1], 4) == want
    assert simhash.fingerprint("Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("crowd", [2000, 1])
def test_links_up_to_four_bits(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    base = 0x1234_5678_9ABC_DEF0
    values = [base, base ^ 0xF, base ^ 0xF ^ (0b1111 << 40), base ^ (0b11111 << 50), base ^ (1 << 62) ^ 1, 77, 0]
    parent = {v: v for v in values}
    for a, b in itertools.product(values, values):
        if (a ^ b).bit_count() <= 4:
            low, high = sorted((parent[a], parent[b]))
            parent = {v: low if p == high else p for v, p in parent.items()}
    edges = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {v: got.get(v, v) for v in values} == parent


def test_one_of_each_similar_group_stays(spark):
    kept = simhash.drop_near_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) + ids.count(4) == 1 and 6 in ids and 7 not in ids and 9 in ids and 10 not in ids


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_copies.find_copies(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
