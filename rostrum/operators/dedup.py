"""Deduplication and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """One row per ``key`` (nulls form one key): the row with the largest ``order``.

    ``order`` must be unique within a key for the result to be deterministic.  Implemented as an
    aggregate of ``max_by`` so the shuffle is combined map-side: a key holding a large share of
    the rows ships one candidate per map partition, never all of its rows to one task.
    """
    cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*key).agg(F.max_by(packed, F.col(order)).alias("_latest"))
    return agg.select(*[F.col(k) for k in key], *[F.col(f"_latest.{c}").alias(c) for c in cols]).select(
        *df.columns
    )


def distinct_with_copies(df: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """One row per distinct record over ``columns`` with the number of rows equal to it.

    Nulls equal nulls, text is compared exactly and arrays by length, order and elements.
    Partial aggregation collapses repeated records before the shuffle.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))


def duplicate_keys(df: DataFrame, key: list[str], rows: str = "rows") -> DataFrame:
    """Keys (non-null) held by two or more rows, with the number of rows holding them."""
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.filter(cond)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias(rows))
        .filter(F.col(rows) > 1)
    )


def assert_unique(df: DataFrame, key: list[str], what: str) -> None:
    """Fail the job when a key repeats (one aggregate action, combined map-side)."""
    dups = duplicate_keys(df, key).limit(1).collect()
    if dups:
        raise ValueError(f"duplicate {what} key: {dups[0].asDict()}")
