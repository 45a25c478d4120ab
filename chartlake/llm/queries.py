"""Ready-to-run corpus queries of ``(spark, data_dir)`` over documents, labels, pages and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    bpe, decontamination, quality, resampling, simhash, substring_dedup, suffix_dedup, token_counts, token_files, toxicity, url_reputation,
)
from chartlake.session import scratch_path

TOXIC_FROM = 0.7
MOST_TOKENS = 2048
#: The id that ends each document in token files.
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str) -> Column:
    """Whether a document's labels are kept from training: a third of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A model learnt from labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id"))
    return toxicity.fit(table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and the verdict at the fixed threshold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, distance=2)
    return groups.select(
        F.col("doc.id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component.id").alias("component_id")
    )


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    left = substring_dedup.remove_earlier_passages(docs, window=20, keep_spacing=False)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(_bytes("text"), 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur anywhere else."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    left = suffix_dedup.remove_repeated_bytes(docs, window=200)
    return left.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2(_bytes("text"), 256).alias("kept_sha256")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    marked = decontamination.mark_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return marked.select(
        F.col("doc.id").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


URL_RULES = [
    url_reputation.Rule("block", "net", "/"),
    url_reputation.Rule("allow", "example.net", "/en/"),
    url_reputation.Rule("block", "example.com", "/de/"),
    url_reputation.Rule("allow", "org", "/fr/"),
]


#: Common second levels under which sites are registered, by country.
SECOND_LEVELS = {
    "ar": "com edu gob net org", "at": "ac co gv or", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "co": "com edu gov net org", "es": "com edu gob nom org", "gr": "com edu gov net org", "hk": "com edu gov idv net org",
    "id": "ac co go net or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net org res", "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go ne or", "kr": "ac co go ne or pe re", "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov net org",
    "nz": "ac co geek gen govt iwi kiwi maori net org school", "pe": "com edu gob net org", "ph": "com edu gov net org", "pk": "com edu gov net org",
    "pl": "com edu gov info net org", "pt": "com edu gov org", "sa": "com edu gov net org", "sg": "com edu gov net org per", "th": "ac co go in net or",
    "tr": "com edu gen gov net org web", "tw": "com edu gov idv net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc police",
    "vn": "com edu gov net org", "za": "ac co gov net org web",
}
PUBLIC_SUFFIXES = tuple(f"{second}.{top}" for top, seconds in SECOND_LEVELS.items() for second in seconds.split())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its url.

    A page's path ends in the id of the document it shows, whose labels are the
    page's outcome: bad if toxic or of poor quality.
    """
    shown = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/([0-9]{1,18})(\.html)?/?$", 1).try_cast("long")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("bad"))
    pages = table(spark, data_dir, "pages").select("page_id", "url", shown.alias("doc_id")).join(labels, "doc_id", "left")
    return url_reputation.judge_urls(pages, URL_RULES, suffixes=PUBLIC_SUFFIXES).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it is good enough to keep."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id"))
    judged = quality.judge(docs, quality.fit(docs, labels))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in newly written token files, and a checksum of what is read back."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    folder = scratch_path(spark, "token-files")
    token_files.write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=END_ID)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark, and a draw of one in twenty by it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, table(spark, data_dir, "benchmark"), percent=5, least_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def _bytes(name: str) -> Column:
    return F.coalesce(F.col(name).cast("binary"), F.lit("").cast("binary"))
