"""Corpus jobs over a folder of tables: each takes a Spark session and a location."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clotwatch.llm import jaccard, language_model, leaks, minhash, packing, repeats, shards, spotsigs, toxicity, urls, warc
from clotwatch.sources.sinks import shared_dir

#: Domains that the crawl keeps out, with the parts of them that it lets in: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]
TOXIC_FROM = 0.3


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _fold(column: str, folds: int):
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block every crawled page by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, location, "pages"), rules)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how many words repeat 50-word passages of earlier documents, and a digest of the rest.

    The digest is that of the remaining words joined by one blank.
    """
    rows = repeats.remove_repeats(_table(spark, location, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return rows.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's tokens in training sequences of 1024."""
    return packing.pack_documents(_table(spark, location, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    found = leaks.with_leaks(_table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.score", "leak.question_overlap",
        "leak.answer_overlap",
    )


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to web archives, read them back and list what each record holds."""
    path = shared_dir(spark, "archives")
    warc.write_archives(_table(spark, location, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path, payloads=False))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    rows = shards.balanced_shards(_table(spark, location, "documents"), 40)
    return rows.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit of half the text."""
    return spotsigs.compare_with_edits(_table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of the labels."""
    documents = _table(spark, location, "documents").select("doc_id", "text")
    model = toxicity.train(documents, _table(spark, location, "labels").filter(_fold("doc_id", 4) != 2))
    return toxicity.score_documents(documents, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies of every document: four-word shingles, 85 % alike."""
    return jaccard.linked_documents(_table(spark, location, "documents"), 4, 85)


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near copies of every document by MinHash: three-word shingles, 85 % alike, and which of them to keep."""
    return minhash.near_duplicates(_table(spark, location, "documents"), 3, 85)


def text_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Log-probabilities of every document under a trigram model of six of seven folds."""
    documents = _table(spark, location, "documents").select("doc_id", "text")
    model = language_model.train(documents.filter((_fold("doc_id", 7) != 2) | F.col("doc_id").isNull()))
    return language_model.score_documents(documents, model).select(
        "doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
