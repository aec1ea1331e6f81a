"""The operators applied to whole landed tables of documents and pages.

Every query takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    byte_bpe,
    exact_copies,
    language_model,
    main_text,
    mixture,
    quality,
    repeated_lines,
    repeated_passages,
    sharding,
    simhash,
    url_rules,
)
from crashlens.llm.storage import stored

#: Rules of the crawl: verdict, host with all its subdomains, start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that decides."""
    fields = ("verdict", "host", "path")
    rows = (F.struct(*(F.lit(v).alias(n) for n, v in zip(fields, rule))) for rule in URL_RULES)
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    judged = url_rules.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the copy that stays, and how many equal texts there are."""
    return exact_copies.find_copies(_table(spark, base_dir, "documents"))


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it; strata are languages."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(
        quality.measure_texts(docs).select("doc.doc_id", F.col("doc.lang").alias("stratum"), "*").drop("doc"),
        "quality-measures",
    )
    cutoffs = quality.choose_cutoffs(quality.labelled(measured, _table(spark, base_dir, "labels")))
    return quality.apply_rules(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mixture with weighted sources."""
    docs = _table(spark, base_dir, "documents")
    return mixture.words_taken(*mixture.mix(docs)).select("doc_id", "size", "source_size", "target", "taken")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without long byte strings that occur more than once."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.col("kept_text").alias("text"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of each document under a model of those not held out."""
    docs = _table(spark, base_dir, "documents")
    held_out = language_model.held_out(F.col("doc_id"))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def token_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document encoded to tokens and decoded again, as digests.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trips(_table(spark, base_dir, "documents"), byte_bpe.read_vocabulary(spark, path))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of each page without menus, adverts, notices, forms and comments."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract(pages, main_text.train(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document among 40, its place there, and its shard among 41."""
    data = F.coalesce("text", F.lit(""))
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(F.encode(data, "UTF-8")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )
