"""The operators applied to the standard tables of a folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.llm import (
    exact_dedup,
    filter_audit,
    language,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    whole_packing,
)
from rostrum.llm.common import fold, read_table


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing.vocabulary())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a classifier that never saw the labels of the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"), folds=5, held_out=0)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    plan = mixing.mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data; the counts and the hash cover the exact patterns' spans."""
    docs = read_table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.train_field(docs))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    digest = F.sha2(_joined("base").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _joined("spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a classifier that never saw the labels of the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality(docs, read_table(spark, folder, "labels"), folds=3, held_out=1)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by profiles that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = language.identify(docs, language.learn_profiles(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"), largest=True)


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes in every order in which they can run, by language."""
    cells = filter_audit.failure_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_filter_orders(cells)


def whole_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in as few sequences of 2048 tokens as possible, cut only when it is longer."""
    return whole_packing.pack_whole_documents(read_table(spark, folder, "documents"), packing.vocabulary())
