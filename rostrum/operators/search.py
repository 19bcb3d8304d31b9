"""Search-endpoint operators: keyword hits, newest-first top-k, lookups by id, JSON responses."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.text import lower_contains

# Rows a search request returns.
RESULT_LIMIT = 6

MOTION_SEARCH_FIELDS = ["motion", "topic_name", "post_type", "describe"]
COMPETITION_SEARCH_FIELDS = ["motion", "infoslide", "country", "city", "level", "region", "round"]


def like_pattern(keyword: str) -> str:
    """``%keyword%`` for a case-insensitive LIKE, keeping ``%`` and ``_`` in the keyword as
    wildcards and dropping a backslash before an ordinary character."""
    kept = re.sub(r"\\(?![%_\\])", "", keyword)
    return f"%{kept}%"


def keyword_filter(fields: list[str], keyword: str, wildcards: bool = False) -> Column:
    """True when any field contains ``keyword`` ignoring case; arrays are never searched.

    By default the keyword is matched literally; ``wildcards=True`` gives SQL ``ILIKE``
    semantics, where ``%`` and ``_`` in the keyword match any run or any one character.  An
    empty keyword matches every row with a non-null searched field.
    """
    cond = None
    for f in fields:
        if wildcards:
            c = F.coalesce(F.col(f).ilike(like_pattern(keyword)), F.lit(False))
        else:
            c = lower_contains(F.col(f), keyword)
        cond = c if cond is None else cond | c
    return cond


def newest_first(
    df: DataFrame, date_col: str, k: int = RESULT_LIMIT, nulls_first: bool = False, ties: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Top ``k`` rows by ``date_col`` descending, ties by smaller id or other ``ties`` columns.

    A global sort followed by a limit plans as ``TakeOrderedAndProject``: each partition keeps its
    own top k and only those candidates meet in one task, so the work is linear in the table.
    """
    date_order = F.col(date_col).desc_nulls_first() if nulls_first else F.col(date_col).desc_nulls_last()
    return df.orderBy(date_order, *(F.col(c).asc_nulls_last() for c in ties)).limit(k)


def search(df: DataFrame, fields: list[str], keyword: str, date_col: str, k: int = RESULT_LIMIT) -> DataFrame:
    """Keyword hits, newest ``k`` first, as ``(id, motion)``."""
    hits = df.filter(keyword_filter(fields, keyword))
    return newest_first(hits, date_col, k).select("id", "motion")


def rows_by_ids(df: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose id is among ``ids`` (a one-column DataFrame named ``id``).

    A left-semi join: unknown ids give no row and a repeated request gives one row.  AQE turns it
    into a broadcast join when the request list turns out small.
    """
    return df.join(ids.select("id").filter(F.col("id").isNotNull()), on="id", how="left_semi").select(*columns)


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<string>"))


def to_result_json(df: DataFrame, fields: list[str], array_fields: list[str]) -> DataFrame:
    """``(id, json)`` with one JSON object per row; null scalar fields are left out and null
    arrays are written as ``[]``."""
    parts = [empty_if_null(F.col(f)).alias(f) if f in array_fields else F.col(f) for f in fields]
    return df.select("id", F.to_json(F.struct(*parts)).alias("json"))
