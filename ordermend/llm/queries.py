"""The corpus operators with production settings, each over a whole table of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermend.execution import shared_folder
from ordermend.llm import (bpe, decontamination, exact_dedup, language_model, near_dedup, private_data, quality, secrets,
                           sharding, url_filter, warc)
from ordermend.llm.common import id_remainder, table_path

GOOD_SCORE = 0.3

# Sites by domain and language; the longest rule that fits an address decides.
SITE_RULES = tuple(url_filter.Rule(*rule.split()) for rule in (
    "allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/"))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """The count of each known kind, a digest of all known spans, and every span as text."""
    known = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    found_kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by form, and all spans."""
    return span_report(secrets.scan_secrets(read(spark, data_dir, "documents")), ("assign", "access", "hex"))


def deduplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    docs = read(spark, data_dir, "documents")
    return exact_dedup.deduplicate(docs, exact_dedup.new_index(docs))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth of the ids."""
    docs, fold = read(spark, data_dir, "documents"), id_remainder("doc_id", 5)
    scored = quality.score_quality(docs, docs.where(fold != 0), read(spark, data_dir, "labels"))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, learned without the held-out tenth of the ids."""
    fold = id_remainder("doc_id", 10)
    scored = language_model.score_texts(read(spark, data_dir, "documents"), fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of texts that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"), width=4, percent=80)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and report every record that is read back."""
    folder = shared_folder(spark)
    pages = read(spark, data_dir, "pages")
    warc.write_archives(pages, folder)
    key = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder).select(
        F.col("page_id").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(key).alias("refers_to"))


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by form, and all spans."""
    return span_report(private_data.find_private_data(read(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the share of its words found there."""
    return decontamination.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, by its id alone."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tokenize_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of their decoded text."""
    spec = bpe.read_spec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode_decode(read(spark, data_dir, "documents"), spec)
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), bpe.token_digest(F.col("token_ids")).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is wanted, by site rules and then by the words in it."""
    return url_filter.filter_urls(read(spark, data_dir, "pages"), SITE_RULES)
