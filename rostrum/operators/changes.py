"""What a batch of keyed records changes in a stored table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of the ``change`` column.
INSERTED, UPDATED, UNCHANGED, STALE = "inserted", "updated", "unchanged", "stale"


def row_changes(stored: DataFrame, batch: DataFrame, key: str, order: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``batch``: ``key``, ``change``, ``changed_columns``, ``old_order``, ``new`` (the row).

    Both sides hold a key once; nulls are one key.  A record is *inserted* without a stored row and
    *stale* when the stored row has the larger ``order``.  Otherwise it replaces the stored row, which is
    then *updated* when any column besides ``order`` and ``ignored`` differs, else *unchanged*.  Nulls equal
    nulls, and arrays compare in order.
    """
    old = stored.select(F.struct(*stored.columns).alias("old"))
    new = batch.select(F.struct(*stored.columns).alias("new"))
    both = new.join(old, F.col("new")[key].eqNullSafe(F.col("old")[key]), "left")
    compared = sorted(set(stored.columns) - {key, order, *ignored})
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in compared]
    differing = F.filter(F.array(*differs), lambda c: c.isNotNull())
    change = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.col("old")[order] > F.col("new")[order], STALE)
        .when(F.size(differing) > 0, UPDATED)
        .otherwise(UNCHANGED)
    )
    return both.select(
        F.col("new")[key].alias(key),
        change.alias("change"),
        F.when(change == UPDATED, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old")[order].alias("old_order"),
        "new",
    )


def replace_rows(current: DataFrame, rows: DataFrame) -> DataFrame:
    """``current`` with ``rows`` in place of those that share an id (null-safe)."""
    ids = rows.select(F.col("id").alias("_id"))
    return current.join(ids, current["id"].eqNullSafe(ids["_id"]), "left_anti").unionByName(rows)
