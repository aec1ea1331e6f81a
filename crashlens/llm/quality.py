"""Quality rules whose cutoffs are proven on labelled documents.

A rule rejects a document when one of its measures exceeds a cutoff.  Cutoffs
are used only if labelled documents prove, with an exact binomial bound, that
together they reject few good documents of the stratum (say, a language).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.text import pinned, stripped, words

WINDOW = 5  # words in a window that counts as repeated
SYMBOLS = "[#*$%&|<>]"

#: Measures that can reject a document, each with the cutoffs to test.
MEASURES = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0],
    "shouts_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0],
    "capitals_per_char": [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
    "repeated_lines": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8],
}


@dataclass(frozen=True)
class Limits:
    """What the method guarantees and which documents fail without it."""

    false_rejections: float = 0.05  # largest share of a stratum's good documents that may be rejected
    error: float = 0.05  # chance that any stratum breaks that limit
    min_words: int = 10
    repeat_percent: int = 20


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a ``doc`` struct with the counts and measures of each text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word windows found twice or more).
    Everything is counted inside the row; nothing is shuffled.  A null text
    counts as empty and has zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.struct("*").alias("doc"), body.alias("body"))
    lines = F.filter(F.split("body", "\n"), lambda line: stripped(line) != "")
    df = pinned(df, word_list=words(F.col("body")), lines=lines)
    df = pinned(df, letters=F.array_join("word_list", ""), hashes=F.transform("word_list", lambda w: F.xxhash64(w)))
    windows = F.when(
        F.size("hashes") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW),
            lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    df = pinned(df, windows=windows)
    # Only texts that repeat a window need its positions, found by sorting.
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    ).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))
    df = pinned(df, ordered=ordered)

    def twin(w: Column, i: Column) -> Column:
        after = F.get("ordered", i + 1)["hash"]
        before = F.when(i > 0, F.get("ordered", i - 1)["hash"])
        return F.coalesce(w["hash"] == after, F.lit(False)) | F.coalesce(w["hash"] == before, F.lit(False))

    repeats = F.array_sort(F.transform(F.filter("ordered", twin), lambda w: w["at"]))
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda acc, at: F.struct(
            at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")
        ),
        lambda acc: acc["total"],
    )

    def found(pattern: str) -> Column:
        return (F.char_length("letters") - F.char_length(F.regexp_replace("letters", pattern, ""))).cast("long")

    df = df.select(
        "doc",
        F.size("word_list").cast("long").alias("n_words"),
        F.char_length("letters").cast("long").alias("word_chars"),
        found(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        found("!").alias("n_shouts"),
        found(r"\p{Lu}").alias("n_capitals"),
    )
    return df.select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _share("n_symbols", "n_words").alias("symbols_per_word"),
        _share("n_shouts", "n_words").alias("shouts_per_word"),
        _share("n_capitals", "word_chars").alias("capitals_per_char"),
        _share("n_dup_lines", "n_lines").alias("repeated_lines"),
    )


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 8, brought back to x; exact to about 1e-12."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    below = F.lit(0.0)
    for k in range(8):
        below = below + F.log(x + k)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - below


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, chance); 1 at or above the mean.

    Terms are summed from the largest down, each from the one before.  They
    vanish within some ten standard deviations, so the sum stays short for
    any number of trials.
    """
    k, n = successes.cast("double"), trials.cast("double")
    top = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
        + k * math.log(chance) + (n - k) * math.log1p(-chance)
    )
    steps = F.least(k, F.ceil(40 * F.sqrt(n * chance)) + 40).cast("int")
    ratio = (1 - chance) / chance
    total = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda acc, i: F.struct(
            (acc["term"] * (k - i) * ratio / (n - k + i + 1)).alias("term"), (acc["sum"] + acc["term"]).alias("sum")
        ),
        lambda acc: acc["sum"],
    )
    return F.when(k >= n * chance, 1.0).otherwise(F.least(F.lit(1.0), F.exp(top) * total))


def choose_cutoffs(measured: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per stratum with a cutoff column for each measure.

    ``measured`` has ``stratum``, ``good`` (0 or 1) and the measures of
    labelled documents.  A rule set has one cutoff or none for each measure.
    For every stratum and rule set, the exact binomial bound tests whether
    its rules together would reject too many good documents.  The allowed
    error is split over all tests (Bonferroni), so all guarantees hold
    together.  Half of it goes to the few sets that are equally strict in
    every measure, so that they need few labels.  Of the proven sets the one
    that best separates bad from good documents is taken, the most lenient
    on ties; null means no cutoff.  A stratum without a proven set that
    rejects a bad document has no row.  Rows without a label are left out.
    """
    good, everyone = F.col("good") == 1, Window.partitionBy("stratum")
    # How many cutoffs of each measure a document exceeds decides which rules reject it.
    exceeded = (
        sum(F.when(F.col(name) > cut, 1).otherwise(0) for cut in cutoffs).alias(name)
        for name, cutoffs in MEASURES.items()
    )
    counts = (
        measured.where(F.col("good").isNotNull())
        .groupBy("stratum", *exceeded)
        .agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
        .withColumn("n_good", F.sum("good").over(everyone))
        .withColumn("n_bad", F.sum("bad").over(everyone))
    )
    strata = counts.select("stratum").distinct().agg(F.count("*").alias("strata"))
    # From here on a measure's column holds the place of its cutoff; the place after the last means none.
    sets = counts
    for name, cutoffs in MEASURES.items():
        sets = sets.withColumn(name, F.explode(F.sequence(F.col(name), F.lit(len(cutoffs)))))
    sets = sets.groupBy("stratum", "n_good", "n_bad", *MEASURES).agg(
        (F.col("n_good") - F.sum("good")).alias("lost"), (F.col("n_bad") - F.sum("bad")).alias("caught")
    )
    even = F.least(*MEASURES) == F.greatest(*MEASURES)
    n_even = min(len(cutoffs) for cutoffs in MEASURES.values())
    n_sets = math.prod(len(cutoffs) + 1 for cutoffs in MEASURES.values())
    proven = (
        sets.where(F.col("caught") > 0)
        .join(F.broadcast(strata))
        .where(
            binomial_tail(F.col("lost"), F.col("n_good"), limits.false_rejections)
            <= limits.error / 2 / F.when(even, n_even).otherwise(n_sets) / F.col("strata")
        )
        .withColumn("gain", F.col("caught") / F.col("n_bad") - F.col("lost") / F.col("n_good"))
        .withColumn("leniency", sum(F.col(name) for name in MEASURES))
    )
    best = proven.groupBy("stratum").agg(F.max(F.struct("gain", "leniency", *MEASURES)).alias("best"))
    chosen = best.select(
        "stratum",
        *(
            F.get(F.array(*(F.lit(float(cut)) for cut in cutoffs)), F.col(f"best.{name}")).alias(name)
            for name, cutoffs in MEASURES.items()
        ),
    )
    return stored(chosen, "cutoffs")


def apply_rules(measured: DataFrame, cutoffs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    Documents with too few words or too many repeated words fail whatever
    their stratum.  A stratum without cutoffs (a language without labels, or
    a null one that has none) loses no further document.
    """
    base = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words")
    )
    over = F.lit(False)
    for name in MEASURES:
        over = over | F.coalesce(F.col(name) > F.col(f"cutoffs.{name}"), F.lit(False))
    chosen = cutoffs.select(F.col("stratum").alias("cutoff_stratum"), F.struct(*MEASURES).alias("cutoffs"))
    return (
        measured.join(chosen, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left")
        .withColumn("base_failed", base)
        .withColumn("kept", ~base & ~over)
        .drop("cutoff_stratum", "cutoffs")
    )


def labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``measured`` rows (with ``doc_id``) that have a label, with ``good`` from ``quality``.

    A document labelled twice counts as good only if every label says so.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("good"))
    return measured.join(marks, "doc_id")
