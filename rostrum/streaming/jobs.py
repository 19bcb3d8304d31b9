"""Streaming jobs: the motion and listing stores, the competition feed, both motion serving
tables, and the crawl of arriving pages.

Each job takes a streaming DataFrame plus table and checkpoint folders and returns the started
``StreamingQuery``; the ``run_*`` helpers wire a job to the stored inputs, run it until the
available input is consumed, and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rostrum.operators.changes import replace_rows
from rostrum.operators.dedup import latest_per_key
from rostrum.operators.pages import parse_pages
from rostrum.operators.translate import memory_lookup
from rostrum.plans.competitions import explode_records, parse_pages as parse_feed_pages
from rostrum.plans.crawl import detail_records_fetched
from rostrum.plans.motions import clean_motions, translated_motions
from rostrum.schemas import COMPETITIONS, MOTION_FIELDS, MOTIONS, RAW_LISTINGS, RAW_MOTIONS
from rostrum.session import fresh_dir, path_exists
from rostrum.sources.sinks import OwnSnapshots, current_snapshot, merge_buckets, read_table, upsert
from rostrum.sources.tables import read_input, stream_input

FEED_RECORD_SCHEMA = "page_number bigint, position int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in COMPETITIONS.fields if f.name != "id"
)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _started(stream.writeStream.foreachBatch(handler), checkpoint, available_now)


def _started(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------------------------------------
# Keyed upsert streams
# ---------------------------------------------------------------------------------------------


def stream_upsert(
    stream: DataFrame, table: str, key: list[str], order: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch into ``table``: per key the row with the largest ``order`` wins,
    whichever batch brings it; late and replayed rows never replace newer ones."""
    schema = stream.schema
    retention = OwnSnapshots(stream.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, batch, table, key, order, schema, retention)

    return _start(stream, handle, checkpoint, available_now)


def run_stream_upsert(
    spark: SparkSession, base: str, name: str, key: list[str], order: str, files_per_batch: int | None = None
) -> DataFrame:
    run = fresh_dir(spark, f"stream-{name}")
    query = stream_upsert(stream_input(spark, base, name, files_per_batch), f"{run}/table", key, order, f"{run}/checkpoint")
    query.awaitTermination()
    schema = RAW_MOTIONS if name == "raw_motions" else RAW_LISTINGS
    table = read_table(spark, f"{run}/table", schema)
    return table if table is not None else spark.createDataFrame([], schema)


def stream_upsert_motions(spark: SparkSession, base: str) -> DataFrame:
    """The motion store kept current from a stream of crawled records (key: untrimmed motion)."""
    return run_stream_upsert(spark, base, "raw_motions", ["motion"], "seq")


def stream_upsert_listings(spark: SparkSession, base: str) -> DataFrame:
    """The current listing table, one row per post, from a stream of re-scraped listings."""
    return run_stream_upsert(spark, base, "raw_listings", ["post_id"], "seq")


# ---------------------------------------------------------------------------------------------
# Competition feed stream
# ---------------------------------------------------------------------------------------------


def stream_feed(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the records of arriving feed pages to ``table``; ``read_feed`` reads it.

    A batch writes its own records only.  A page without records leaves one row without a position,
    so the end of the feed is known when reading, whatever came first.  A page that is delivered again
    adds nothing: its number is remembered.  Restarts and replays add nothing either, since the file
    sink lists each batch's files once.
    """
    pages = parse_feed_pages(stream).dropDuplicates(["page_number"])
    writer = explode_records(pages, keep_empty=True).writeStream.format("parquet").option("path", table)
    return _started(writer.outputMode("append"), checkpoint, available_now)


def read_feed(spark: SparkSession, table: str) -> DataFrame:
    """The records that ``stream_feed`` has loaded, up to the first empty page that has arrived."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], FEED_RECORD_SCHEMA)
    stored = spark.read.schema(FEED_RECORD_SCHEMA).parquet(table)
    first_empty = stored.filter(F.col("position").isNull()).agg(F.min("page_number").alias("p")).scalar()
    before_end = first_empty.isNull() | (F.col("page_number") < first_empty)
    return stored.filter(F.col("position").isNotNull() & before_end)


def stream_competition_feed(spark: SparkSession, base: str) -> DataFrame:
    """The competition records loaded from the feed as its pages stream in."""
    run = fresh_dir(spark, "stream-feed")
    stream_feed(stream_input(spark, base, "feed_pages"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_feed(spark, f"{run}/table")


# ---------------------------------------------------------------------------------------------
# Motion serving tables stream
# ---------------------------------------------------------------------------------------------


def stream_refresh(
    stream: DataFrame,
    memory: DataFrame,
    store: str,
    english: str,
    vietnamese: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the store and both serving tables current, rebuilding only the keys a batch changes.

    Per batch: upsert the store; the keys whose winning record came in this batch are cleaned
    and translated; their rows replace the old ones (ids are hashes of the key, so a replaced
    row keeps its id) in the English and Vietnamese tables.  The translation memory is read once, when
    the stream starts.
    """

    retention = OwnSnapshots(stream.sparkSession)
    lookup = memory_lookup(memory)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch that fills an empty store is read once, and all rows of the store are its own.
        first = current_snapshot(spark, store) is None
        if not first:
            batch = batch.persist()
        merged = merge_buckets(batch, store, ["motion"], _latest_motions, RAW_MOTIONS, retention)
        if first:
            winners = merged.filter(F.col("seq").isNotNull())
        else:
            winners = merged.join(
                batch.select("motion", "seq"),
                merged["motion"].eqNullSafe(batch["motion"]) & (merged["seq"] == batch["seq"]),
                "left_semi",
            )
        changed = clean_motions(winners).select(*MOTIONS.fieldNames()).persist()
        merge_buckets(changed, english, ["id"], replace_rows, MOTIONS, retention)
        translated = translated_motions(changed, memory, lookup=lookup).select(*MOTIONS.fieldNames()).persist()
        merge_buckets(translated, vietnamese, ["id"], replace_rows, MOTIONS, retention)
        for used in (translated, changed, batch):
            used.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def _latest_motions(current: DataFrame, batch: DataFrame) -> DataFrame:
    return latest_per_key(current.unionByName(batch), ["motion"], "seq")


def stream_refresh_motion_tables(spark: SparkSession, base: str) -> DataFrame:
    """Both motion serving tables kept current from the raw record stream; returns the
    Vietnamese table."""
    run = fresh_dir(spark, "stream-refresh")
    memory = read_input(spark, base, "translation_memory")
    query = stream_refresh(
        stream_input(spark, base, "raw_motions"), memory, f"{run}/store", f"{run}/motions", f"{run}/motions_vi",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    table = read_table(spark, f"{run}/motions_vi", MOTIONS)
    return table if table is not None else spark.createDataFrame([], MOTIONS)


# ---------------------------------------------------------------------------------------------
# Crawl stream
# ---------------------------------------------------------------------------------------------


def stream_crawl(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Extract detail records from arriving pages and upsert them by motion (later page wins)."""

    retention = OwnSnapshots(stream.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = detail_records_fetched(parse_pages(batch))
        rows = records.select(
            F.col("page_id").alias("seq"), F.col("fetched_at").alias("crawled_at"), *MOTION_FIELDS
        )
        upsert(
            batch.sparkSession, latest_per_key(rows, ["motion"], "seq"), table, ["motion"], "seq", RAW_MOTIONS, retention
        )

    return _start(stream, handle, checkpoint, available_now)


def stream_crawl_pages(spark: SparkSession, base: str) -> DataFrame:
    """The motion store built from detail pages as fetched pages stream in."""
    run = fresh_dir(spark, "stream-crawl")
    query = stream_crawl(stream_input(spark, base, "crawled_pages"), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    table = read_table(spark, f"{run}/table", RAW_MOTIONS)
    return table if table is not None else spark.createDataFrame([], RAW_MOTIONS)
