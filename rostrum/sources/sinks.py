"""Table sinks: whole-table replacement, appends, and keyed upserts.

A serving table is a folder of immutable snapshots ``<root>/<name>/v=<stamp>``.  A write goes to a
new snapshot folder; Spark's commit protocol only writes ``_SUCCESS`` once every task has
committed, and readers always take the newest snapshot that has it.  So a table is replaced only
after a complete write, a failed write leaves the previous snapshot current, and a job may read a
table and write its successor in the same run.  Appends add committed part folders to the current
snapshot.  Old snapshots are kept; retention is left to the operator of the storage.

Keyed merges deal the rows to buckets by a hash of their key.  A merge reads and writes only the
buckets that its rows touch: its snapshot, marked ``some``, holds these, and for every other bucket
the newest earlier snapshot counts.  Once such snapshots hold as much as two whole tables, the next
merge writes all buckets again, marked ``all``.
"""

from __future__ import annotations

import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum.operators.dedup import latest_per_key
from rostrum.session import list_dirs, path_exists, remove_dir

SNAPSHOT_PREFIX = "v="
BUCKETED = re.compile(r"-(all|some)(\d+)$")
# Buckets of a new keyed table; large tables want more, so that few rows share a bucket.
BUCKETS = 32


def _stamp() -> str:
    # Zero-padded milliseconds sort as text; the random tail separates same-millisecond writers.
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def snapshots(spark: SparkSession, table: str) -> list[str]:
    """Committed snapshot folders of ``table``, oldest first."""
    names = [n for n in list_dirs(spark, table) if n.startswith(SNAPSHOT_PREFIX)]
    return [f"{table}/{n}" for n in names if path_exists(spark, f"{table}/{n}/_SUCCESS")]


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    snaps = snapshots(spark, table)
    return snaps[-1] if snaps else None


class StoredParts:
    """The folders that hold a table's current rows: some by bucket, others with rows of any key."""

    def __init__(self, spark: SparkSession, table: str):
        self.by_bucket: dict[str, str] = {}
        self.others: list[str] = []
        self.buckets: int | None = None
        self.rewritten = 0  # buckets in the snapshots since the last whole one
        for snap in reversed(snapshots(spark, table)):
            names = list_dirs(spark, snap)
            appended = [f"{snap}/{n}" for n in names if n.startswith("append=")]
            self.others += [a for a in appended if path_exists(spark, f"{a}/_SUCCESS")]
            kind = BUCKETED.search(snap)
            if kind is None:
                self.others.append(snap)
                break
            self.buckets = int(kind[2])
            for name in (n for n in names if n.startswith("bucket=")):
                self.by_bucket.setdefault(name.removeprefix("bucket="), f"{snap}/{name}")
                self.rewritten += kind[1] == "some"
            if kind[1] == "all":
                break


def _read(spark: SparkSession, folders: list[str], schema: StructType | None) -> DataFrame:
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*folders)


def read_table(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The current rows of ``table`` (with its appended parts), or None if it has none yet."""
    parts = StoredParts(spark, table)
    folders = [*parts.by_bucket.values(), *parts.others]
    return _read(spark, folders, schema) if folders else None


class OwnSnapshots:
    """Snapshots written by this process, pruned to the newest ``keep`` whole ones per table and the
    merges that follow them.

    A long-running stream writes one snapshot per micro-batch; keeping the last two bounds the
    storage while a reader of the previous snapshot can still finish.  Only snapshots recorded
    here (written by this process in this run) are ever removed.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        self.spark = spark
        self.keep = keep
        self.written: dict[str, list[list[str]]] = defaultdict(list)

    def record(self, table: str, snapshot: str, whole: bool = True) -> None:
        mine = self.written[table]
        if whole or not mine:
            mine.append([])
        mine[-1].append(snapshot)
        while len(mine) > self.keep:
            for old in mine.pop(0):
                remove_dir(self.spark, old)


def write_overwrite(df: DataFrame, table: str, retention: OwnSnapshots | None = None) -> str:
    """Replace ``table`` whole with ``df``; returns the new snapshot folder.

    Any failure propagates to the caller, so a failed write fails the job.
    """
    target = f"{table}/{SNAPSHOT_PREFIX}{_stamp()}"
    df.write.mode("errorifexists").parquet(target)
    if retention is not None:
        retention.record(table, target)
    return target


def write_append(df: DataFrame, table: str) -> str:
    """Append the rows of ``df`` to ``table``, creating the table when it does not exist."""
    snap = current_snapshot(df.sparkSession, table)
    if snap is None:
        return write_overwrite(df, table)
    target = f"{snap}/append={_stamp()}"
    df.write.mode("errorifexists").parquet(target)
    return target


def _bucket(df: DataFrame, key: list[str], count: int) -> Column:
    return F.lpad(F.pmod(F.xxhash64(*[df[k] for k in key]), F.lit(count)).cast("string"), 6, "0")


def rows_near(updates: DataFrame, table: str, key: list[str], schema: StructType) -> DataFrame:
    """The stored rows of all buckets that the keys of ``updates`` belong to, at least those of the keys."""
    spark, parts = updates.sparkSession, StoredParts(updates.sparkSession, table)
    folders = list(parts.others)
    if parts.by_bucket:
        touched = updates.select(_bucket(updates, key, parts.buckets)).distinct().collect()
        folders += [parts.by_bucket[name] for (name,) in touched if name in parts.by_bucket]
    return _read(spark, folders, schema) if folders else spark.createDataFrame([], schema)


def merge_buckets(
    updates: DataFrame,
    table: str,
    key: list[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schema: StructType | None = None,
    retention: OwnSnapshots | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Replace the rows of ``table`` in the buckets of ``updates`` by ``merge(rows, updates)``.

    ``merge`` must treat each ``key`` on its own.  ``buckets`` counts for a new table only.  Returns
    the rows written, read back from storage: at least those of all keys in ``updates``.
    """
    spark = updates.sparkSession
    parts = StoredParts(spark, table)
    count = parts.buckets or buckets

    whole, folders = True, [*parts.by_bucket.values(), *parts.others]
    if parts.by_bucket and not parts.others:
        touched = {row[0] for row in updates.select(_bucket(updates, key, count)).distinct().collect()}
        whole = 2 * len(touched) > count or parts.rewritten + len(touched) > 2 * count
        if not touched:
            return _read(spark, folders, schema).limit(0)
        if not whole:
            folders = [folder for name, folder in parts.by_bucket.items() if name in touched]
    if folders:
        current = _read(spark, folders, schema)
        merged = merge(current, updates.select(*current.columns))
    else:
        merged = merge(updates.limit(0), updates)
    target = f"{table}/{SNAPSHOT_PREFIX}{_stamp()}-{'all' if whole else 'some'}{count}"
    dealt = merged.withColumn("bucket", _bucket(merged, key, count)).hint("rebalance", F.col("bucket"))
    dealt.write.mode("errorifexists").partitionBy("bucket").parquet(target)
    if retention is not None:
        retention.record(table, target, whole)
    written = [f"{target}/{n}" for n in list_dirs(spark, target) if n.startswith("bucket=")]
    return _read(spark, written, merged.schema) if written else merged.limit(0)


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    key: list[str],
    order: str,
    schema: StructType | None = None,
    retention: OwnSnapshots | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge ``updates`` into ``table`` by ``key``: per key, the row with the largest ``order`` wins.

    Replays and late arrivals are harmless: a row older than the stored one loses, and merging the
    same rows twice gives the same table.  Only the buckets of the updated keys are written anew.
    Returns the whole table, read back from storage.
    """

    def latest(current: DataFrame, new: DataFrame) -> DataFrame:
        return latest_per_key(current.unionByName(new), key, order)

    written = merge_buckets(updates, table, key, latest, schema, retention, buckets)
    stored = read_table(spark, table, schema or written.schema)
    return written.limit(0) if stored is None else stored
