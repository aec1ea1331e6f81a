"""URL rules, quality rules and source mixing."""

import math
import re

import pytest
from llm.rows import DOCS, PROSE, documents
from pyspark.sql import functions as F

from crashlens.llm import mixture, quality, url_rules


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("allow", "org", "/"), ("block", "Bad.org", "/a"), ("allow", "bad.org", "/ab/"), ("block", "x.org", "/"),
         ("allow", "x.org", "/"), ("block", None, "/"), ("block", "", None)],
        "verdict string, host string, path string",
    )
    want = {
        "http://www.BAD.org/abc": ("www.bad.org", "/abc", "bad.org/a", "block"),
        "http://bad.org/ab/c?q=/": ("bad.org", "/ab/c", "bad.org/ab/", "allow"),
        "http://notbad.org/a": ("notbad.org", "/a", "org/", "allow"),
        "http://x.org/#/a": ("x.org", "/", "x.org/", "block"),
        "http://x.org": ("x.org", "", None, "allow"),
        "no scheme/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "h", 1) for u in [*want, None]], "url string, host string, prefix int")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(want) + 1
    assert {r.page.url: tuple(r[1:]) for r in rows} == want
    assert url_rules.judge_urls(pages, rules.limit(0), default="block").select("verdict").distinct().count() == 1


def test_binomial_tail_is_exact(spark):
    cases = [(0, 500), (3, 1000), (7, 400), (40, 5000), (0, 0)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = [r[0] for r in df.select(quality.binomial_tail(F.col("k"), F.col("n"), 0.0125)).collect()]
    for (k, n), value in zip(cases, got):
        exact = sum(math.comb(n, i) * 0.0125**i * 0.9875 ** (n - i) for i in range(k + 1))
        assert value == pytest.approx(exact if k < n * 0.0125 else 1.0, rel=1e-9)


def test_only_proven_cutoffs_reject(spark):
    clean, junk = PROSE, " ".join(w + "###" for w in PROSE.split())
    rows = [(i, junk if i % 5 == 0 else clean, "few" if i > 3000 else "many", "a") for i in range(3040)]
    docs = documents(spark, rows)
    measured = quality.measure_texts(docs).select("doc.doc_id", F.col("doc.lang").alias("stratum"), *quality.MEASURES,
                                                  "n_words", "n_repeat_words")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    cutoffs = quality.choose_cutoffs(quality.labelled(measured, labels))
    kept = quality.apply_rules(measured, cutoffs).groupBy("stratum", F.col("doc_id") % 5 == 0).agg(
        F.avg(F.col("kept").cast("int")))
    assert {tuple(r) for r in kept.collect()} == {
        ("many", True, 0.0), ("many", False, 1.0), ("few", True, 1.0), ("few", False, 1.0)}


def test_few_labels_prove_cutoffs_that_lose_nothing(spark):
    # Made-up measures: one bad document in five has more symbols than words.
    zeros = dict.fromkeys(quality.MEASURES, 0.0)
    rows = [{**zeros, "stratum": s, "good": int(i % 5 > 0), "symbols_per_word": 0.0 if i % 5 else 1.5}
            for s in ("a", "b", "c", None) for i in range(200)]
    cutoffs = quality.choose_cutoffs(spark.createDataFrame(rows)).collect()
    assert {r.stratum: r.symbols_per_word for r in cutoffs} == dict.fromkeys(("a", "b", "c", None), 1.0)


def test_rules_together_stay_within_the_limit(spark):
    # Made-up measures: each of two rules loses 4 % of the good documents, both lose 8 %.
    zeros = dict.fromkeys(quality.MEASURES, 0.0)
    names = ("symbols_per_word", "capitals_per_char")
    rows = [{**zeros, "stratum": "a", "good": int(i % 5 > 0), names[i % 2]: 0.9 if i % 5 == 0 or i % 30 < 3 else 0.0}
            for i in range(20000)]
    measured = spark.createDataFrame(rows)
    cutoffs = quality.choose_cutoffs(measured).first()
    lost = [r for r in rows if r["good"] and any(cutoffs[n] is not None and r[n] > cutoffs[n] for n in names)]
    assert len(lost) <= 0.05 * sum(r["good"] for r in rows)
    assert any(cutoffs[n] is not None and cutoffs[n] < 0.9 for n in names)


def test_counts_of_words_symbols_and_lines(spark):
    # Made-up texts with repeated lines and windows.
    odd = ["a b c d e f a b c d e\n x\n\nx\n x\n", "# $5 100% <b>|&*\n#\n#", "é ß\x0b日本 語 " * 9, "\n\n \n"]
    texts = [d[1] for d in DOCS] + odd
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    for r in quality.measure_texts(docs).collect():
        text = texts[r.doc.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_odd_texts_are_measured(spark):
    rows = quality.measure_texts(documents(spark)).select("doc.doc_id", "n_words", "n_repeat_words").collect()
    assert len(rows) == len(DOCS)
    assert {r.n_words for r in rows if r.doc_id in (9, 10)} == {0}
    assert next(r for r in rows if r.doc_id == 11).n_repeat_words == 4 * 80


def test_mixture_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), "en", "abcde"[min(i % 11, 4)] if i % 7 else None) for i in range(900)]
    docs = documents(spark, [*rows, rows[5], rows[5]])
    laid, pieces = mixture.mix(docs, weights=(1, 2, 30), block_words=16)
    taken = mixture.words_taken(laid, pieces)
    assert taken.where(F.col("taken") > 3 * F.col("size")).count() == 0
    sources = taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                          F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in sources) == pytest.approx(sum(r["size"] for r in sources))
    assert all(abs(r.taken - r.target) <= 16 * 3 for r in sources)
    assert any(r.target == 3 * r["size"] for r in sources)
    again = mixture.words_taken(*mixture.mix(docs, weights=(1, 2, 30), block_words=16))
    columns = ["doc_id", "source", "taken"]
    assert sorted(map(repr, taken.select(columns).collect())) == sorted(map(repr, again.select(columns).collect()))
    texts = mixture.mixed_documents(docs, weights=(1, 2, 30), block_words=16)
    assert texts.columns == docs.columns
    words = texts.agg(F.sum(F.size(mixture.words(F.col("text"))))).first()[0]
    assert words == sum(r.taken for r in sources)


def test_small_sources_get_their_repeats(spark):
    sizes = {"a": 42, "b": 100, "c": 300, "d": 20000, "e": 0}
    docs = documents(spark, [(i, " ".join(["w"] * n), "en", s) for i, (s, n) in enumerate(sizes.items())])
    taken = {r.source: r.taken for r in mixture.words_taken(*mixture.mix(docs, weights=(1,))).collect()}
    assert {s: taken[s] for s in "abce"} == {"a": 126, "b": 300, "c": 900, "e": 0}


def test_targets_below_a_block_are_met(spark):
    sizes = {"a": 500, "b": 30000}
    docs = documents(spark, [(i, " ".join(["w"] * n), "en", s) for i, (s, n) in enumerate(sizes.items())])
    taken = {r.source: r for r in mixture.words_taken(*mixture.mix(docs, weights=(1, 304))).collect()}
    assert taken["a"].target == 100 and abs(taken["a"].taken - 100) <= 1


@pytest.mark.parametrize("size", [1, 2, 7, 300])
def test_blocks_are_shuffled_without_repeats(spark, size):
    numbers = spark.range(size)
    orders = [[r[0] for r in numbers.select(mixture._shuffled(F.col("id"), F.lit(size), F.lit(key))).collect()]
              for key in (1, 2)]
    assert all(sorted(o) == list(range(size)) for o in orders)
    assert size < 300 or orders[0] != orders[1] and len({b - a for a, b in zip(orders[0], orders[0][1:])}) > 100


def test_blocks_by_shard_follow_the_weights(spark):
    rows = [(i, " ".join(f"{'ab'[i % 2]}{i}x{n}" for n in range(90)), "en", "ab"[i % 2]) for i in range(400)]
    options = {"weights": (1, 3), "block_words": 16, "shard_blocks": 256}
    blocks = mixture.mixed_blocks(documents(spark, rows), **options).collect()
    laid, pieces = mixture.mix(documents(spark, rows), **options)
    assert sum(len(b.text.split()) for b in blocks) == mixture.words_taken(laid, pieces).agg(F.sum("taken")).first()[0]
    assert len({b.slot for b in blocks}) == len(blocks) and all(len(b.text.split()) <= 16 for b in blocks)
    known = {w for _, text, *_ in rows for w in text.split()}
    assert all(w in known and w[0] == b.source for b in blocks for w in b.text.split())
    for shard in {b.shard for b in blocks}:
        share = [b.source == "b" for b in blocks if b.shard == shard]
        assert len(share) > 150 and abs(sum(share) / len(share) - 0.75) < 0.12


def test_odd_and_empty_tables(spark):
    assert mixture.words_taken(*mixture.mix(documents(spark))).count() == len(DOCS)
    assert mixture.words_taken(*mixture.mix(documents(spark, []))).count() == 0
    assert quality.measure_texts(documents(spark, [])).count() == 0
