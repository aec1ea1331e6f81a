"""Whitening, hard negatives and shards against direct calculations on small made-up rows."""

import collections

import numpy as np
import pytest
from llm.rows import documents
from pyspark.sql import functions as F

from crashlens.llm import hard_negatives, polynomials, sharding, vectors, whitening

VECTORS = "vec_id long, label int, vector array<long>, component int, place int"


def _rows(seed=3, count=120, length=6, size=40):
    rng = np.random.default_rng(seed)
    base = rng.integers(-size, size, (count, length)) * np.arange(1, length + 1)
    base[5:25] = base[4]  # a vector that many rows share
    return [(i, int(i % 3), [int(x) for x in v]) for i, v in enumerate(base)]


ODD = [(500, None, [1] * 6), (501, 1, None), (502, 1, [1, None, 1, 1, 1, 1]), (503, 1, []), (504, 1, [7, 7])]


def _table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], VECTORS)


def test_entries_as_whole_numbers(spark):
    rows = [([0.5, -0.26],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>")
    got = df.select(vectors.usable(F.col("v")), vectors.whole_numbers(F.col("v"), 4)).collect()
    assert [r[0] for r in got] == [True] + [False] * 5 and got[0][1] == [2, -2]


@pytest.mark.parametrize("offset", [0, 10**6, 10**12])
def test_whitening_equals_an_eigenvalue_routine(spark, offset):
    rows = [(i, label, [x + offset for x in v]) for i, label, v in _rows()]
    got = whitening.whiten(_table(spark, rows + ODD[1:]), components=4).toPandas()
    x = np.array([v for *_, v in _rows()], float)
    x -= x.mean(0)
    variances, axes = np.linalg.eigh(x.T @ x / len(x))
    n, exact = len(rows), np.array([v for *_, v in rows], object)
    deviations = ((n * exact - exact.sum(0)) ** 2).sum(1)
    assert len(got) == 4 * n and set(got.n) == {n} and set(got.component) == {1, 2, 3, 4}
    assert got.identity_error.max() < 1e-12
    for component, part in got.sort_values("vec_id").groupby("component"):
        want = x @ axes[:, -component] / variances[-component] ** 0.5
        sign = np.sign(want @ part.whitened)
        assert np.allclose(part.whitened, sign * want, atol=1e-9)
        assert part.deviation.tolist() == deviations.tolist()
        assert part.explained.iloc[0] == pytest.approx(variances[-component] / variances.sum())


def test_equal_variances_and_flat_directions(spark):
    corners = [(i, 0, [10 * (i % 2), 10 * (i // 2 % 2), 5]) for i in range(8)]
    got = whitening.whiten(_table(spark, corners)).toPandas()
    assert set(got.component) == {1, 2} and set(got.explained) == {0.5} and got.identity_error.max() < 1e-12
    for rows in ([], corners[:1], [corners[0]] * 3, ODD[1:4]):
        assert whitening.whiten(_table(spark, rows)).count() == 0


def test_deviation_that_no_long_holds(spark):
    rows = [(0, 0, [0, 0]), (1, 0, [2**40, 1]), (2, 0, [0, 1])]
    assert {r.deviation for r in whitening.whiten(_table(spark, rows)).collect()} == {None}


def test_roots_of_polynomials(spark):
    matrix = [[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]]
    coefficients = polynomials.characteristic_polynomial(spark, matrix)
    assert coefficients == [0, -20, 24, -9, 1]
    roots = polynomials.largest_roots(coefficients, 4)
    assert [(n / 2**b, c) for n, b, c in roots] == [(5, 1), (2, 2)]
    pair = np.array(polynomials.null_vectors(matrix, *roots[1]))
    assert np.allclose(pair @ pair.T, np.eye(2)) and np.allclose(pair[:, 2:], 0)


@pytest.mark.parametrize("size", [3, 300, 2**30, 2**61])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size % 97)
    a, b = rng.integers(-size, size, (5, 7)), rng.integers(-size, size, (13, 7))
    want = np.clip(a.astype(object) @ b.T.astype(object), -(2**63) + 1, 2**63 - 1)
    assert (hard_negatives.packed_scores(a, b) == want).all()


@pytest.mark.parametrize("block", [8192, 17])
def test_hard_negatives_by_sorting_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = _rows()
    want = []
    for anchor, label, vector in rows[::4]:
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            want += [(anchor, positive_id, n, i, -positive, -score) for n, (score, i, _) in enumerate(fits[:3], 1)]
    table = _table(spark, rows + rows[:9] + ODD)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 4 == 0)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    for few in ([], ODD, rows[:1], rows[1:2]):
        assert hard_negatives.mine_hard_negatives(_table(spark, few), F.col("vec_id") % 4 == 0).count() == 0


def test_added_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(4000).withColumn("key", F.concat(F.lit("k"), "id"))
    shards = keys.select(*(sharding.jump_shard(F.col("key"), n).alias(str(n)) for n in range(1, 12))).collect()
    for row in shards:
        assert row[0] == 0
        for n, (before, after) in enumerate(zip(row, row[1:]), 1):
            assert after in (before, n)
    for n in range(11):
        counts = collections.Counter(r[n] for r in shards)
        assert set(counts) == set(range(n + 1)) and max(counts.values()) < 1.3 * 4000 / (n + 1)


def test_slots_without_gaps(spark, tmp_path):
    docs = documents(spark)
    got = sharding.assign_shards(docs.withColumn("slot", F.lit("x")), 3).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert len(got) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    assert sharding.assign_shards(documents(spark, []), 3).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r.doc_id or -1, r.shard) for r in written.collect()) == sorted((r.doc_id or -1, r.shard) for r in got)
