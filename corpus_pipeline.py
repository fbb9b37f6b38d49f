"""Cleaning a corpus: five stages from raw documents to encoded ones.

Each stage takes a session, the documents that the stage before kept, and the folder of tables.
``run`` applies all stages, storing what each one keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import decontamination, exact_dedup, language_id, near_dedup, segmentation, subwords
from starling.llm.tables import documents, stored
from starling.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go.

    Without any labelled text all others stay.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles:  # no text is labelled, so there is nothing to compare with
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, profiles, docs.columns)
    return found.filter(found.lang_pred != language_id.UNDETERMINED).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share 80% of their five-word runs."""
    return near_dedup.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' ids and subword ids, with the next best segmentations."""
    encoded = segmentation.encode(docs, subwords.default_model_path(), ["doc_id"])
    return encoded.select("row.doc_id", "ids", "score", "alternatives", "round_trip")


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("subword encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
