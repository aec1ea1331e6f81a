"""Mixing sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.text import SPACE_RUN, pinned, row_id, row_key, text_hash, words

_SWAPS = 24  # rounds of the block permutation
_DRAWS = 4096  # draws made by one task row


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its number, ``source_size`` and ``target`` in words.

    Sources take the weights in turn, in code point order, null last.  All
    words are shared out by weight, but no source gets more than
    ``max_repeats`` times its size; what it cannot take goes to the others
    by weight.  That is the level at which the sources filled to their limit
    and the others together take all words, found by running sums over the
    sources in the order in which they fill up.  These windows hold one row
    per source, never per document.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), number % len(weights))
    everyone = Window.partitionBy(F.lit(0))
    filling = everyone.orderBy("limit", "number").rowsBetween(Window.unboundedPreceding, -1)
    full = F.col("source_size") * max_repeats
    return (
        sources.withColumn("number", number)
        .withColumn("weight", weight)
        .withColumn("limit", full / F.col("weight"))
        .withColumn("left_words", F.sum("source_size").over(everyone) - F.coalesce(F.sum(full).over(filling), F.lit(0)))
        .withColumn(
            "left_weight", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
        )
        .withColumn("level", F.col("left_words") / F.col("left_weight"))
        # The first source whose limit is not reached sets the level; later ones give lower levels.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everyone))
        .select(
            "source",
            "number",
            "source_size",
            F.least(full.cast("double"), F.coalesce(F.col("level") * F.col("weight"), full)).alias("target"),
        )
    )


def lay_out(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``: where each document begins in its source's stream of words.

    Documents follow each other in the order of a hash.  Running sums go over
    hash buckets first and inside each bucket then; there are about as many
    buckets as documents in one, so no window grows with a large source.
    """
    buckets = max(1, int(sized.count() ** 0.5))
    df = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy("number", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("number", "bucket").orderBy("text_hash", "doc_id", "size")
    return (
        df.withColumn("place", F.row_number().over(inside))
        .withColumn("inner", F.coalesce(
            F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(offsets, ["number", "bucket"])
        .withColumn("start", F.col("offset") + F.col("inner"))
        .drop("offset", "inner")
    )


def _shuffled(index: Column, size: Column, key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` chooses.

    Every round pairs the numbers up by a random sum and swaps a random half
    of the pairs, so no two numbers ever meet at one place.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        swapped = F.xxhash64(key, turn, F.greatest(at, partner)).bitwiseAND(1) == 1
        return F.when(swapped, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAPS)), index, swap)


def draw_blocks(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The blocks of the mixture: ``number`` (of the source), ``block``, ``turn``, ``words``, ``shard``, ``slot``.

    A source is drawn as often as blocks of its mean size fill its target; of
    the last block it gives only the ``words`` that are still missing, so a
    target below one block is met too.  Each draw lands in
    a random output shard, so the source counts of a shard are multinomial
    with the target shares, while every source's total is exact.  Draw i
    takes the block at place i of the source's own pseudorandom permutation,
    and starts another turn when all blocks are used.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    filling = F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size"))  # null for a source without words
    # A single row: the number of output shards.
    shards = sources.agg(F.greatest(F.lit(1), F.ceil(F.sum("target") / (block_words * shard_blocks))).alias("shards"))
    draws = (
        sources.withColumn("blocks", blocks)
        .withColumn("filling", filling)
        .withColumn("draws", F.ceil("filling"))
        .where(F.col("draws") > 0)
        .join(F.broadcast(shards))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / _DRAWS))).alias("part"))
        .repartition("number", "part")
        .select(
            "*",
            F.explode(
                F.sequence(F.col("part") * _DRAWS, F.least((F.col("part") + 1) * _DRAWS, F.col("draws")) - 1)
            ).alias("draw"),
        )
    )
    mean = F.col("source_size") / F.col("blocks")
    left = F.col("filling") - F.col("draw")  # in blocks of mean size
    missing = F.when(left >= 1, block_words).otherwise(F.round(left * mean)).cast("long")
    random = F.xxhash64(F.lit(seed), "number", "draw")
    return draws.select(
        "number",
        _shuffled(F.col("draw") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "number")).alias("block"),
        F.floor(F.col("draw") / F.col("blocks")).alias("turn"),
        missing.alias("words"),
        F.pmod(random, F.col("shards")).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "number", "draw").alias("slot"),
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, block_words: int = 256,
        shard_blocks: int = 4096, seed: int = 20, doc_id: str = "doc_id", text: str = "text",
        source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their source's figures, and the pieces of them that make up the mixture.

    The first table has a row per document: ``number``, ``bucket`` and
    ``place`` (which tell rows apart), ``doc_id``, ``text_hash``, ``size`` in
    words, ``source``, ``source_size`` and ``target``.  The second has a row
    for each piece of a document in a drawn block: the same three columns,
    ``first`` and ``last`` (word positions, last excluded), the
    ``turn`` in which its source is used, and the output ``shard`` and
    ``slot``, which order the mixture.

    Each source's words come within one block of its target, and no
    word is taken more than ``max_repeats`` times.  Equal inputs give equal mixtures.
    A null text has no words; a null source is a source of its own; repeated
    rows are laid out one after the other.  Texts are read once for sizes.
    """
    sized = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            text_hash(F.col(text)),
            F.size(words(F.col(text))).cast("long").alias("size"),
        ),
        "sizes",
    )
    sources = stored(source_targets(sized, weights, max_repeats), "sources")
    laid = stored(
        lay_out(
            sized.alias("d")
            .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("d.*", "s.number", "s.source_size", "s.target")
        ),
        "layout",
    )
    end = F.col("start") + F.col("size")
    segments = laid.where(F.col("size") > 0).select(
        "number", "bucket", "place", "start", "size",
        F.explode(
            F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
        ).alias("block"),
    )
    # Spark takes the draws for as small as the sources they come from, and would broadcast them.
    draws = draw_blocks(sources, block_words, shard_blocks, seed).hint("merge")
    pieces = segments.join(draws, ["number", "block"]).select(
        "number", "bucket", "place",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first"),
        (F.least(end, F.col("block") * block_words + F.col("words")) - F.col("start")).alias("last"),
        "turn", "shard", "slot",
    ).where(F.col("last") > F.col("first"))
    return laid, pieces


def words_taken(laid: DataFrame, pieces: DataFrame) -> DataFrame:
    """``laid`` with ``taken``: how many words of each document the mixture holds, repeats counted."""
    place = ["number", "bucket", "place"]
    taken = pieces.groupBy(*place).agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return laid.join(taken, place, "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def _with_spaced_words(taken: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``taken`` with the row ``doc`` of each document and its words, each with the white space before it.

    Repeated rows have a place each but meet every copy's text, so one text stands for all.
    """
    texts = docs.select(F.struct("*").alias("doc"), *row_key(F.col(doc_id), F.col(text))).dropDuplicates(
        ["row_id", "row_hash"]
    )
    spaced = F.regexp_extract_all(F.col(f"doc.{text}"), F.lit(f"(?:{SPACE_RUN})?[^\\x20\\x09-\\x0D]+"), F.lit(0))
    return pinned(taken.join(texts, ["row_id", "row_hash"]), spaced=F.when(~F.col("whole"), spaced))


def _words_between(piece: Column) -> Column:
    return F.array_join(
        F.slice("spaced", (piece["first"] + 1).cast("int"), (piece["last"] - piece["first"]).cast("int")), "")


def mixed_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixture as blocks of words for training: ``shard``, ``slot``, ``source`` and ``text``.

    Each row is a drawn block; ``slot`` orders the blocks of an output shard
    at random.  A block's text runs on through its documents, an empty line
    between them.
    """
    laid, pieces = mix(docs, doc_id=doc_id, text=text, **options)
    place = ["number", "bucket", "place"]
    taken = (
        pieces.groupBy(*place).agg(F.collect_list(F.struct("first", "last", "turn", "shard", "slot")).alias("ranges"))
        .join(laid, place)
        .select(*place, "source", row_id(F.col("doc_id")), F.col("text_hash").alias("row_hash"), "ranges",
                F.lit(False).alias("whole"))
    )
    cut = F.transform("ranges", lambda r: F.struct(r["shard"].alias("shard"), r["slot"].alias("slot"),
                                                   r["turn"].alias("turn"), _words_between(r).alias("words")))
    words = _with_spaced_words(taken, docs, doc_id, text).select(*place, "source", F.inline(cut))
    # A block holds a bounded number of words, so this list is short.
    in_order = F.array_sort(F.collect_list(F.struct("bucket", "place", "words")))
    return words.groupBy("number", "shard", "slot", "turn").agg(F.first("source").alias("source"), in_order.alias("parts")).select(
        "shard", "slot", "source", F.array_join(F.transform("parts", lambda p: F.btrim(p["words"])), "\n\n").alias("text")
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixture as rows of ``docs``: each document once for every turn that takes words of it.

    ``text`` holds the words taken in that turn with the white space before
    them; a document taken whole keeps its text as it is.  Documents that no
    drawn block touches are left out, as are those without words.
    """
    laid, pieces = mix(docs, doc_id=doc_id, text=text, **options)
    place = ["number", "bucket", "place"]
    taken = (
        pieces.groupBy(*place, "turn")
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"),
             F.sum(F.col("last") - F.col("first")).alias("taken"))
        .join(laid, place)
        .select(row_id(F.col("doc_id")), F.col("text_hash").alias("row_hash"), "bucket", "place", "turn", "ranges",
                (F.col("taken") == F.col("size")).alias("whole"))
    )
    joined = _with_spaced_words(taken, docs, doc_id, text)
    parts = F.transform("ranges", _words_between)
    return joined.withColumn(
        "doc", F.col("doc").withField(text, F.when(F.col("whole"), F.col(f"doc.{text}")).otherwise(
            F.array_join(parts, "")))
    ).select("doc.*")
