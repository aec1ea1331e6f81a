"""Frequent itemsets and severe rules against an enumeration of item subsets."""

import math
from collections import Counter
from itertools import combinations

import pytest

from crashlens.operators import rules as ru
from crashlens.plans import incidents


@pytest.fixture(scope="module")
def baskets(spark, base_dir):
    return ru.condition_baskets(incidents.curated(spark, base_dir)).persist()


def _enumerate(rows):
    counts = Counter()
    for items in rows:
        for size in range(1, len(items) + 1):
            for combo in combinations(sorted(items), size):
                counts[combo] += 1
    return counts


def test_itemsets_match_enumeration(baskets):
    rows = [r["items"] for r in baskets.collect()]
    n = len(rows)
    need = math.ceil(0.005 * n)
    want = {k: v for k, v in _enumerate(rows).items() if v >= need}
    got = {tuple(r["items"]): r["freq"] for r in ru.frequent_itemsets(baskets, 0.005).collect()}
    assert got == want


def test_severe_rules_match_enumeration(baskets):
    rows = [r["items"] for r in baskets.collect()]
    n = len(rows)
    need = math.ceil(0.005 * n)
    freq = {k: v for k, v in _enumerate(rows).items() if v >= need}
    severe_share = freq[("sev=High",)] / n
    rules = []
    for items, f in freq.items():
        if any(i.startswith("sev=") for i in items):
            continue
        both = tuple(sorted(items + ("sev=High",)))
        if both not in freq:
            continue
        conf = freq[both] / f
        if conf >= 0.2:
            rules.append((conf / severe_share, " AND ".join(items) + " => severe", conf, freq[both] / n))
    rules.sort(key=lambda r: (-r[0], r[1]))
    want = [(r[1], round(r[2], 4), round(r[0], 4), round(r[3], 5)) for r in rules[:50]]
    got = [(r["rule"], r["confidence"], r["lift"], r["support"]) for r in ru.severe_rules(baskets).collect()]
    assert [r[0] for r in sorted(got)] == [r[0] for r in sorted(want)]
    for g, w in zip(sorted(got), sorted(want)):
        assert g[1:] == pytest.approx(w[1:], abs=1e-4)
