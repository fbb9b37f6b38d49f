"""The corpus operations applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (
    decontamination, exact_dedup, language_id, language_model, lexical_search, license_scan, near_dedup, segmentation,
    sharding, subwords, token_counts, url_filter)
from starling.llm.tables import documents
from starling.sources.tables import read_table

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place, and its text's SHA-256."""
    marked = exact_dedup.mark_copies(documents(spark, tables_dir, "doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of near equal size in bytes."""
    text = F.col("text")
    sized = documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = sharding.assign_shards(sized, 24, "doc_id", "size", "text_hash")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their three-word runs."""
    return near_dedup.group_near_copies(documents(spark, tables_dir, "doc_id", "text"), shingle_words=3, threshold=0.85)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in passages of benchmark items."""
    found = decontamination.find_passages(documents(spark, tables_dir, "doc_id", "text"),
                                          read_table(spark, tables_dir, "benchmark", "item_id", "text"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by profiles learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    found = language_id.identify(docs, profiles, ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license phrases and notices in it."""
    found = license_scan.scan_notices(documents(spark, tables_dir, "doc_id", "text"), ["doc_id"])
    return found.select("row.doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under the default subword model."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return token_counts.count_tokens(docs, subwords.default_model_path(), ["doc_id"]).select("row.doc_id", "n_tokens")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's subword ids under the default model, with the next best segmentations."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return segmentation.encode(docs, subwords.default_model_path(), ["doc_id"]).select(
        "row.doc_id", "ids", "score", "alternatives", "round_trip")


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of four fifths of all documents."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    training = docs.filter(~held_out)
    words = language_model.count_words(training)
    scored = language_model.score(docs, words, language_model.train(training, words), ["doc_id"])
    return scored.select("row.doc_id", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that fits its URL, and whether it may be used."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_FIELDS)
    return url_filter.judge(pages, rules, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return lexical_search.search(documents(spark, tables_dir, "doc_id", "text"),
                                 read_table(spark, tables_dir, "benchmark", "item_id", "text"))
