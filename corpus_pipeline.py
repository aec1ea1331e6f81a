"""From raw documents to tokens for training: filter, de-duplicate, mix and encode.

``run`` applies the stages in order.  Each stage works on all documents that
the one before has kept and is written to the shared work folder, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import byte_bpe, mixture, quality, repeated_lines, simhash
from crashlens.session import checkpointed, work_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep; cutoffs are proven on the labelled ones per language."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")

    def measured(texts: DataFrame) -> DataFrame:
        return quality.measure_texts(texts).withColumn("stratum", F.col("doc.lang"))

    known = measured(docs.join(labels, "doc_id", "left_semi").select("doc_id", "lang", "text"))
    figures = checkpointed(known.select("doc.doc_id", "stratum", *quality.MEASURES))
    cutoffs = quality.choose_cutoffs(quality.labelled(figures, labels))
    return quality.apply_rules(measured(docs), cutoffs).where("kept").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    cut = repeated_lines.drop_repeated_lines(docs)
    text = F.when(F.col("n_dropped") == 0, F.col("doc.text")).otherwise(F.col("kept_text"))
    return _with_text(cut.withColumn("doc", F.col("doc").withField("text", text)).select("doc.*"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents, in whole or in part, once or more, that mix the sources to their weights."""
    return _with_text(mixture.mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each document, decoded again to prove them right."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return byte_bpe.encode_texts(docs, byte_bpe.read_vocabulary(spark, path), verify=True)


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_similar),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of the documents in ``base_dir`` after all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
