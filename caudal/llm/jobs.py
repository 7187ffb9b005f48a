"""One function per corpus job, each taking ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``embeddings``
and ``pages``.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import (
    collocations, jaccard_join, language_id, lattice_dedup, license_scan, packing, personal_data, piece_encoding,
    quality_classifier, warc_archive,
)
from caudal.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in windows of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return jaccard_join.jaccard_groups(table(spark, data_dir, "documents"), words=4, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return lattice_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones that aren't held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(~held_out()))
    found = language_id.identify_languages(docs, model, [F.col("doc_id"), held_out().alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the capture index and read its records back."""
    pages = table(spark, data_dir, "pages")
    folder = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    index = warc_archive.build_index(warc_archive.write_archive(pages, folder), folder)
    records = warc_archive.read_captures(warc_archive.find_captures(index, pages), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    kinds = F.col("strict_spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    strict = personal_data.span_list("strict_spans")
    return found.select(
        "doc_id", *counts, F.sha2(strict.cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list("personal_spans").alias("spans"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to check the round trip."""
    return piece_encoding.encode_texts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """Learn from documents labelled good and from unlabelled ones, none of them held out."""
    marks = labels.select(F.col("doc_id"), F.col("quality").alias("_quality"))
    rows = docs.select("doc_id", "text").where(~held_out())
    good = marks.where("_quality = 1").select("doc_id")
    return quality_classifier.fit_quality(
        rows.join(good, "doc_id", "left_semi"), rows.join(marks.where("_quality is not null"), "doc_id", "left_anti")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from 0 to 1."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model, [F.col("doc_id"), held_out().alias("held_out")])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in every document: the places of common phrases, and the labels of all kept finds."""
    found = license_scan.scan_licenses(table(spark, data_dir, "documents"))
    phrases = F.filter("finds", lambda f: f["kind"] == "phrase")
    base = F.transform(phrases, lambda f: f["label"])
    own = F.transform(F.filter("finds", lambda f: f["kept"]), lambda f: f["label"])
    places = F.transform(phrases, lambda f: f["start"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), listed(base).alias("base_labels"), listed(F.concat(base, own)).alias("labels"),
        license_scan.confidence("finds").alias("score"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of two and three words in each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))
