"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; its result is written and read back before the next stage. Run it with
``run(spark, data_dir)``, where ``data_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``, and ``TOKENIZER_DIR`` the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm import bpe, decontamination, queries, simhash, substring_dedup, toxicity
from chartlake.llm.rows import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = toxicity.score_texts(docs, queries.toxicity_model(spark, data_dir))
    return scored.where(scored["score"] < queries.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document already has."""
    return substring_dedup.remove_earlier_passages(docs, window=20).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, queries.table(spark, data_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode_texts(docs, queries.tokenizer_file("word_bpe_49k.json")).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
