"""Small helpers shared by the operators: table reads, stored intermediate results, samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.session import ensure_checkpoint_dir, fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps never recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a compressed table in the shared work folder and read back.

    Use it for rows that carry texts, and for small lookup tables: the planner then knows their
    size and broadcasts them only when they are below its threshold.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``rows``, for work that needs much memory per row."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def fold(column: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its id written as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % F.lit(folds), F.lit(0))


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 17) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them when there are fewer.

    The same rows come back on every run.
    """
    total = df.select(key).count()
    if total <= rows:
        return df
    share = int(rows / total * 1_000_000_000)
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_000)) < F.lit(share))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int
) -> DataFrame:
    """``(doc_id, text, label)`` of about ``rows`` labelled documents outside the held-out fold.

    The ids are chosen first, so only a bounded table is broadcast and no text is shuffled.  Rows
    with a null id or label are left out; of repeated labels the larger counts.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    usable = usable.filter(fold(F.col("doc_id"), folds) != held_out)
    chosen = bounded_sample(usable.groupBy("doc_id").agg(F.max(label).alias("label")), "doc_id", rows)
    chosen = checkpointed(chosen.withColumnRenamed("doc_id", "labelled_id"))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return stored(found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label"), "labelled-sample")


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float, rounds: int = 25) -> np.ndarray:
    """Weights, the intercept last, of a ridge-regularised logistic regression on targets in 0..1."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - target) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
