"""Streams end equal to the batch jobs whatever the arrival order, batch sizes and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rostrum.operators import translate
from rostrum.plans import competitions, motions
from rostrum.schemas import FEED_PAGES, RAW_MOTIONS
from rostrum.sources.sinks import read_table
from rostrum.sources.tables import read_input
from rostrum.streaming import jobs
from rostrum.streaming.jobs import read_feed, stream_feed, stream_refresh


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _drop_batches(parts, folder):
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(f"{folder}/batch={i:03d}")


def test_feed_stream_ignores_pages_after_the_first_empty_one(spark, sf001):
    pages = read_input(spark, sf001, "feed_pages")
    last = pages.agg(F.max("page_number")).first()[0]
    # The highest pages (beyond the first empty page) arrive first, then the rest in two halves.
    parts = [
        pages.filter(F.col("page_number") > last - 3),
        pages.filter((F.col("page_number") <= last - 3) & (F.col("page_number") % 2 == 0)),
        pages.filter((F.col("page_number") <= last - 3) & (F.col("page_number") % 2 == 1)),
    ]
    src, run = tempfile.mkdtemp(prefix="feed-src-"), tempfile.mkdtemp(prefix="feed-run-")
    _drop_batches(parts[:1], src)
    reader = spark.readStream.schema(FEED_PAGES).option("maxFilesPerTrigger", "1")
    stream_feed(reader.parquet(f"{src}/*"), f"{run}/t", f"{run}/c").awaitTermination()
    _drop_batches(parts, src)
    stream_feed(reader.parquet(f"{src}/*"), f"{run}/t", f"{run}/c").awaitTermination()
    got = read_feed(spark, f"{run}/t")
    want = competitions.feed_records(pages)
    assert _same(got.select(*want.columns), want)


def test_feed_batches_write_only_their_own_records(spark):
    """The pages are made up for the test; the second of them arrives twice."""
    src, run = tempfile.mkdtemp(prefix="feed-src-"), tempfile.mkdtemp(prefix="feed-run-")
    stored, written = f"{run}/t", []
    for number, body in [(2, '[{"Motion":"b"},{"Motion":"c"}]'), (1, '[{"Motion":"a"}]'), (2, '[{"Motion":"b"},{"Motion":"c"}]'), (3, "[]"), (4, '[{"Motion":"z"}]')]:
        page = spark.createDataFrame([(number, f'{{"motions":{body}}}')], "page_number long, body string")
        page.write.mode("append").parquet(src)
        before = set(spark.read.parquet(stored).inputFiles()) if written else set()
        stream_feed(spark.readStream.schema(page.schema).parquet(src), stored, f"{run}/c").awaitTermination()
        files = set(spark.read.parquet(stored).inputFiles())
        assert files >= before
        fresh = files - before
        written.append(spark.read.parquet(*fresh).count() if fresh else 0)
    assert written == [2, 1, 0, 1, 1]
    assert sorted((r.page_number, r.position, r.motion) for r in read_feed(spark, stored).collect()) == [(1, 0, "a"), (2, 0, "b"), (2, 1, "c")]


def test_refresh_stream_matches_batch_tables(spark, sf001):
    raw = read_input(spark, sf001, "raw_motions")
    memory = read_input(spark, sf001, "translation_memory")
    # Newer records of a key often arrive in an earlier batch than older ones.
    parts = [raw.filter(F.col("seq") % 3 == k) for k in (2, 0, 1)]
    src, run = tempfile.mkdtemp(prefix="refresh-src-"), tempfile.mkdtemp(prefix="refresh-run-")
    reader = spark.readStream.schema(RAW_MOTIONS).option("maxFilesPerTrigger", "1")
    _drop_batches(parts[:2], src)
    args = (memory, f"{run}/store", f"{run}/en", f"{run}/vi", f"{run}/c")
    stream_refresh(reader.parquet(f"{src}/*"), *args).awaitTermination()
    _drop_batches(parts, src)
    stream_refresh(reader.parquet(f"{src}/*"), *args).awaitTermination()
    en = read_table(spark, f"{run}/en")
    vi = read_table(spark, f"{run}/vi")
    assert _same(en, motions.motions_table(spark, sf001).select(*en.columns))
    assert _same(vi, motions.vietnamese_table(spark, sf001).select(*vi.columns))


def test_refresh_stream_reads_the_memory_once(spark, monkeypatch):
    """The records are made up for the test; one has no motion, and one no place in the order."""
    lookups = []

    def counted(*args, found=translate.memory_lookup):
        lookups.append(args)
        return found(*args)

    for module in (translate, jobs):
        monkeypatch.setattr(module, "memory_lookup", counted, raising=False)
    record = lambda seq, motion, topic: {"seq": seq, "motion": motion, "topic_name": topic}
    batches = [
        [record(1, "A", "old"), record(3, "A", "A"), record(3, "A", "A"), record(2, None, "A"), record(None, "lost", "A")],
        [record(4, "B", "A"), record(2, "A", "late")],
        [record(5, "A", "new. A")],
    ]
    src, run = tempfile.mkdtemp(prefix="refresh-src-"), tempfile.mkdtemp(prefix="refresh-run-")
    _drop_batches([spark.createDataFrame(rows, RAW_MOTIONS).coalesce(1) for rows in batches], src)
    memory = spark.createDataFrame([("vi", "A", "a")], "target string, sentence string, translation string")
    reader = spark.readStream.schema(RAW_MOTIONS).option("maxFilesPerTrigger", "1")
    stream_refresh(reader.parquet(f"{src}/*"), memory, f"{run}/store", f"{run}/en", f"{run}/vi", f"{run}/c").awaitTermination()
    rows = lambda table: {(r.motion, r.topic_name) for r in read_table(spark, f"{run}/{table}").collect()}
    assert rows("en") == {("A", "new. A"), ("B", "A"), (None, "A")}
    assert rows("vi") == {("a", "a"), ("", "a")}
    assert len(lookups) == 1
