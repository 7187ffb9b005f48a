"""Prepare a corpus for training: language, quality, near duplicates, personal data, packing.

Each stage takes ``(spark, docs, data_dir)`` and gets what the one before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import jaccard_join, jobs, language_id, packing, personal_data, quality_classifier
from caudal.llm.workspace import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the corpus has labels for."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs), [F.col(f"`{c}`") for c in docs.columns])
    return found.where("known_language").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality classifier scores below one half."""
    model = jobs.quality_model(docs, jobs.table(spark, data_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model, [F.col(f"`{c}`") for c in docs.columns])
    return scored.where("score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 per cent of their five-word shingles keep the one with the smallest id."""
    groups = jaccard_join.jaccard_groups(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    clean = found.withColumn("text", personal_data.redacted("text", "personal_spans"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the token stream of all documents into windows of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one written before the next begins."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
