"""Key generation: stable hash ids, gap-free serial ids and prefixed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.session import ensure_checkpoint_dir


def stable_id(key: Column) -> Column:
    """The first 15 hex digits of the MD5 of ``key``'s UTF-8 bytes, read as a base-16 long.

    Depends only on the key, so ids survive repartitioning, reruns and the trip into the
    translated table.  Null keys give null ids.  Sixty bits leave a small collision chance at
    very large key counts, which the duplicate-id check reports.
    """
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def with_serial_id(
    df: DataFrame,
    order: list[str],
    id_col: str = "id",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without funnelling them through one task.

    ``order`` must be a total order (unique).  Rows are range-partitioned on ``order`` and sorted
    within partitions and checkpointed; each row's local position comes from ``monotonically_increasing_id`` (whose
    low 33 bits count rows within a partition), and each partition's offset is a prefix sum over
    the per-partition counts, a table with one row per partition that is broadcast back.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a small
    # input into fewer partitions; merged ranges stay contiguous, so the numbering holds.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    # Range boundaries come from sampling, so two evaluations could split rows differently.
    # A reliable checkpoint fixes one split that both the counts and the numbering read; it also
    # cuts the lineage, so a lost executor re-reads it instead of re-sampling.
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    out = ordered.join(F.broadcast(offsets), on="_pid", how="inner")
    return out.withColumn(id_col, (base + F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def prefixed_id(c: Column, prefix: str, offset: int = 0) -> Column:
    """``prefix`` followed by ``c + offset`` in decimal, e.g. ``AM1000``."""
    return F.concat(F.lit(prefix), (c + F.lit(offset)).cast("string"))


def attach_entity_id(df: DataFrame, entities: DataFrame, on: list[str], id_col: str) -> DataFrame:
    """Every row of ``df`` with the ``id_col`` of the entity whose ``on`` columns equal its own.

    Null-safe on every column (arrays compare by length, order and elements), so a null on both
    sides still matches; rows with no entity get a null id.  ``entities`` must be unique on
    ``on``.
    """
    renamed = entities.select(*[F.col(c).alias(f"_e_{c}") for c in on], F.col(id_col).alias(f"_e_{id_col}"))
    cond = None
    for c in on:
        x = F.col(c).eqNullSafe(F.col(f"_e_{c}"))
        cond = x if cond is None else cond & x
    joined = df.join(renamed, cond, "left")
    return joined.select(*df.columns, F.col(f"_e_{id_col}").alias(id_col))
