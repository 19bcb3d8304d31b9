"""Job-level properties: appends continue ids, streams equal the batch jobs after restarts and
replays, and writes leave tables whole."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rostrum.plans import competitions, motions
from rostrum.schemas import RAW_MOTIONS
from rostrum.sources.sinks import read_table
from rostrum.streaming.jobs import stream_upsert


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_feed_load_appends_and_continues_ids(spark, sf001):
    table = tempfile.mkdtemp(prefix="feed-table-") + "/competitions"
    first = competitions.load_competition_feed(spark, sf001, table)
    n = first.count()
    assert sorted(r.id for r in first.select("id").collect()) == list(range(1, n + 1))
    second = competitions.load_competition_feed(spark, sf001, table)
    assert sorted(r.id for r in second.select("id").collect()) == list(range(n + 1, 2 * n + 1))
    assert read_table(spark, table).count() == 2 * n


def test_stream_upsert_equals_batch_after_restart_and_replay(spark, sf001):
    source = tempfile.mkdtemp(prefix="stream-src-")
    raw = motions.raw_motions(spark, sf001)
    # Arrivals out of seq order: the second half of the seqs lands first.
    parts = [raw.filter(F.col("seq") % 4 == k) for k in (3, 1, 2, 0)]
    run = tempfile.mkdtemp(prefix="stream-run-")
    table, checkpoint = f"{run}/table", f"{run}/checkpoint"
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{source}/batch={i}")
    stream = spark.readStream.schema(RAW_MOTIONS).option("maxFilesPerTrigger", "1").parquet(f"{source}/*")
    stream_upsert(stream, table, ["motion"], "seq", checkpoint).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(f"{source}/batch={i}")
    # Restart from the checkpoint; then replay one batch's rows by hand.
    stream = spark.readStream.schema(RAW_MOTIONS).option("maxFilesPerTrigger", "1").parquet(f"{source}/*")
    stream_upsert(stream, table, ["motion"], "seq", checkpoint).awaitTermination()
    from rostrum.sources.sinks import upsert

    upsert(spark, parts[1], table, ["motion"], "seq", RAW_MOTIONS)
    got = read_table(spark, table, RAW_MOTIONS)
    expected = motions.motion_store_of(spark, sf001)
    assert _same_rows(got, expected.select(*got.columns))


def test_refresh_tables_share_ids(spark, sf001):
    vi = motions.refresh_motion_tables(spark, sf001)
    en = motions.motions_table(spark, sf001)
    assert _same_rows(vi.select("id"), en.select("id"))
    assert _same_rows(vi, motions.vietnamese_table(spark, sf001).select(*vi.columns))


def test_backfilled_memory_translates_every_sentence(spark, sf001):
    # A made-up backend for the test: it marks each sentence instead of translating it.
    def backend(s):
        return "[vi] " + s

    memory = motions.machine_translate_misses(spark, sf001, backend)
    from rostrum.operators.translate import memory_lookup, missing_sentences, sentence_table

    sentences = sentence_table(motions.motions_table(spark, sf001))
    assert missing_sentences(sentences, memory_lookup(memory)).isEmpty()
    added = memory.filter(F.col("translation").startswith("[vi] "))
    assert added.count() == added.select("sentence").distinct().count() > 0


def test_phrase_model_picks_the_cheapest_cut(spark):
    import itertools

    from rostrum.operators.translate import translate_with_model

    # Made-up entries with ties, repeats, a prefix of another translation and a foreign target.
    model = [("vi", "a", "x", 5), ("vi", "a", "x y", 5), ("vi", "a", "w", 6), ("vi", "b c", "q", 7), ("vi", "b", "z", 3),
             ("vi", "c", "r", 4), ("vi", "a b c", "long", 12), ("en", "d", "d", 1), ("vi", "a", "x", 5), ("vi", "d e", "u", 20_001)]
    sentences = ["A b\u00a0 C", "a a b", "d e", "D", "b c a d", "c"]
    expected = {}
    for sentence in sentences:
        words, found = sentence.split(), []
        for cuts in itertools.product([0, 1], repeat=len(words) - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(words)]
            chunks = [words[a:b] for a, b in zip(edges, edges[1:])]
            options = [[(c, t) for g, p, t, c in model if g == "vi" and p == " ".join(k).lower()]
                       + [(10_000, k[0])] * (len(k) == 1) for k in chunks]
            found += [(sum(c for c, _ in o), " ".join(t for _, t in o)) for o in itertools.product(*options)]
        expected[sentence] = min(found)[1]
    entries = spark.createDataFrame(model, "target string, phrase string, translation string, cost long")
    rows = spark.createDataFrame([(s,) for s in [*sentences, "c", None]], "sentence string")
    got = [tuple(r) for r in translate_with_model(rows, entries).collect()]
    assert len(got) == len(sentences) and dict(got) == expected


def test_backfill_fills_every_gap_and_keeps_the_rest(spark, sf001):
    from rostrum.operators.translate import memory_lookup, missing_sentences, sentence_table

    old = motions.read_input(spark, sf001, "translation_memory")
    merged = motions.translation_backfill(spark, sf001)
    assert merged.count() == merged.select("target", "sentence").distinct().count()
    assert old.filter("translation is not null").distinct().exceptAll(merged).isEmpty()
    assert missing_sentences(sentence_table(motions.motions_table(spark, sf001)), memory_lookup(merged)).isEmpty()
    fresh = motions.translate_misses(spark, sf001)
    assert _same_rows(fresh.select("sentence"), motions.untranslated_sentences(spark, sf001).select("sentence"))
