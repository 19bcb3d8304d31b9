"""The debate-motion jobs: the keyed document store, the clean English motion table, the
Vietnamese table translated through the sentence memory, and the queries served over them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import pandas as pd

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.text import (
    format_display_date,
    normalize_text,
    parse_post_date,
    trim_spaces,
)
from rostrum.operators.changes import STALE, replace_rows, row_changes
from rostrum.operators.dedup import distinct_with_copies, duplicate_keys, latest_per_key
from rostrum.operators.keys import stable_id
from rostrum.operators.search import (
    MOTION_SEARCH_FIELDS,
    newest_first,
    rows_by_ids,
    search,
    to_result_json,
)
from rostrum.operators.translate import (
    ARRAY_COLUMNS,
    TEXT_COLUMNS,
    backfill_memory,
    lookup_sentences,
    memory_lookup,
    merge_memory,
    missing_sentences,
    sentence_table,
    translate_rows,
    translate_with_model,
)
from rostrum.schemas import MOTION_FIELDS, MOTIONS, RAW_MOTIONS, TRANSLATION_MEMORY
from rostrum.session import ensure_checkpoint_dir, fresh_dir, table_root
from rostrum.sources.sinks import merge_buckets, read_table, rows_near, upsert, write_overwrite
from rostrum.sources.tables import read_input

log = logging.getLogger(__name__)

# Search keywords the reporting queries run with.
ENGLISH_KEYWORD = "ZOO"
VIETNAMESE_KEYWORD = "NGƯỜI"

DETAIL_COLUMNS = [
    "id",
    "motion",
    "topic_name",
    "post_type",
    "describe",
    "formatted_date",
    "points_for",
    "points_against",
    "bibliography",
]
DETAIL_ARRAYS = ["points_for", "points_against", "bibliography"]
# Records crawled from here on form the batch that ``apply_motion_batch`` merges.
BATCH_START = "2024-01-01"
# Columns the translation reads.
TRANSLATED = ["motion", "topic_name", "post_type", "describe", "points_for", "points_against"]


def observed(obs: Observation) -> dict:
    """The metrics an observation collected, or {} when the observed plan produced none (for
    example when its input was empty)."""
    try:
        return obs.get
    except Exception:
        return {}


# ---------------------------------------------------------------------------------------------
# Transformations (lazy, no I/O)
# ---------------------------------------------------------------------------------------------


def motion_store(raw: DataFrame) -> DataFrame:
    """The document store: per untrimmed motion (nulls one key) the record with the largest seq.

    Every record carries all eight fields, so the winner overwrites every field, nulls included.
    Arrival time plays no part: a late-crawled record with a larger seq still wins.
    """
    return latest_per_key(raw, ["motion"], "seq")


def clean_motions(store: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Store rows to the English serving table.

    id hashes the untrimmed motion; the five text fields lose edge spaces (other white space
    stays); posted_on parses the post date after collapsing white space; formatted_date shows it
    as dd-MM-yyyy.  Arrays are copied unchanged.  Only the columns present in ``store`` are
    produced, so callers that need a few columns never carry the arrays through the shuffle.
    ``extra`` columns are copied.
    """
    present = set(store.columns)
    cols = [stable_id(F.col("motion")).alias("id")]
    cols += [trim_spaces(F.col(c)).alias(c) for c in ["motion", "topic_name", "post_type", "describe"] if c in present]
    cols += [F.col(c) for c in ["points_for", "points_against", "bibliography"] if c in present]
    if "post_date" in present:
        posted_on = parse_post_date(F.col("post_date"))
        cols += [
            trim_spaces(F.col("post_date")).alias("post_date"),
            format_display_date(posted_on).alias("formatted_date"),
            posted_on.alias("posted_on"),
        ]
    return store.select(*cols, *extra)


def motions_from_raw(raw: DataFrame) -> DataFrame:
    return clean_motions(motion_store(raw))


def translated_motions(
    motions: DataFrame, memory: DataFrame, observation: Observation | None = None, lookup: DataFrame | None = None
) -> DataFrame:
    """The Vietnamese table: six columns translated sentence by sentence, the rest copied.
    Columns absent from ``motions`` are skipped.  ``lookup`` as in ``translate_rows``."""
    present = set(motions.columns)
    return translate_rows(
        motions,
        memory,
        target="vi",
        key="id",
        text_cols=[c for c in TEXT_COLUMNS if c in present],
        array_cols=[c for c in ARRAY_COLUMNS if c in present],
        observation=observation,
        lookup=lookup,
    )


# ---------------------------------------------------------------------------------------------
# Jobs and queries over the raw tables
# ---------------------------------------------------------------------------------------------


def raw_motions(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "raw_motions")


def motions_table(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The clean English motion rows, derived lazily from the raw store.

    ``columns`` limits the raw fields carried (the winner per key depends on seq only), so
    queries that need a few text fields do not shuffle the argument arrays.
    """
    raw = raw_motions(spark, base)
    if columns is not None:
        raw = raw.select("seq", "motion", *[c for c in columns if c not in ("seq", "motion")])
    return motions_from_raw(raw)


def vietnamese_table(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The Vietnamese motion rows; ``columns`` as in ``motions_table``.

    The English rows are checkpointed first: translation reads them twice (sentences and the
    copied columns), and the store aggregation behind them must run once.
    """
    ensure_checkpoint_dir(spark)
    english = motions_table(spark, base, columns).checkpoint(eager=True)
    return translated_motions(english, read_input(spark, base, "translation_memory"))


def motion_store_of(spark: SparkSession, base: str) -> DataFrame:
    """The store rows, derived lazily without writing."""
    return motion_store(raw_motions(spark, base))


def upsert_motion_store(spark: SparkSession, base: str) -> DataFrame:
    """Upsert every raw record into the store keyed by the untrimmed motion, latest seq wins.

    The merged store replaces the previous one only once completely written.
    """
    store = motion_store(raw_motions(spark, base))
    snap = write_overwrite(store, f"{table_root(spark)}/motion_store")
    return spark.read.schema(store.schema).parquet(snap)


def merge_motion_batch(records: DataFrame, store: str) -> DataFrame:
    """Merge crawled ``records`` into the motion table ``store`` and report what changed per motion.

    ``(motion, change, changed_columns, old_seq, stored_seq)``, one row per motion of the batch; see
    ``row_changes``.  Only records newer than the stored ones are written, into the buckets of their
    motions, so a replayed batch writes nothing.  The table before the merge stays readable.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    batch = latest_per_key(records, ["motion"], "seq").checkpoint()
    stored = rows_near(batch, store, ["motion"], RAW_MOTIONS)
    changes = row_changes(stored, batch, "motion", "seq", ignored=("crawled_at",)).checkpoint()
    newer = changes.filter(F.col("old_order").isNull() | (F.col("new.seq") > F.col("old_order")))
    upsert(spark, newer.select("new.*"), store, ["motion"], "seq", RAW_MOTIONS)
    stored_seq = F.when(F.col("change") == STALE, F.col("old_order")).otherwise(F.col("new.seq"))
    return changes.select("motion", "change", "changed_columns", F.col("old_order").alias("old_seq"), stored_seq.alias("stored_seq"))


def apply_motion_batch(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Store the records crawled before 2024, merge the later ones as a batch, and report its changes.
    Without a ``store`` the records go to a new table of their own."""
    target = store or fresh_dir(spark, "motion-store")
    raw = raw_motions(spark, base)
    late = F.col("crawled_at") >= F.lit(BATCH_START).cast("timestamp_ntz")
    upsert(spark, raw.filter(~late), target, ["motion"], "seq", RAW_MOTIONS)
    return merge_motion_batch(raw.filter(late), target)


def build_motions(spark: SparkSession, base: str) -> DataFrame:
    """Raw store to the clean English motion table, written whole."""
    motions = motions_table(spark, base)
    snap = write_overwrite(motions, f"{table_root(spark)}/motions")
    return spark.read.schema(MOTIONS).parquet(snap)


def raw_row_count(spark: SparkSession, base: str) -> DataFrame:
    """How many raw documents were read, repeats and null motions included."""
    return raw_motions(spark, base).agg(F.count(F.lit(1)).alias("documents"))


def distinct_raw_motions(spark: SparkSession, base: str) -> DataFrame:
    """Whole-record duplicates of the eight crawled fields, with their number of copies."""
    return distinct_with_copies(raw_motions(spark, base), MOTION_FIELDS)


def duplicate_motion_ids(spark: SparkSession, base: str) -> DataFrame:
    """Generated ids shared by several motions (normally none)."""
    return duplicate_keys(motions_table(spark, base, ["motion"]), ["id"]).select("id", "rows")


def motion_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw motion keys that differ only in case or white space.

    Two aggregates: first per (normalised, raw) pair, which collapses a hot motion map-side, then
    per normalised text over the few distinct raw values.
    """
    raw = raw_motions(spark, base).filter(F.col("motion").isNotNull())
    pairs = raw.groupBy(normalize_text(F.col("motion")).alias("norm_motion"), "motion").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("norm_motion")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.min("motion").alias("sample"),
        )
        .filter(F.col("variants") >= 2)
    )


def motion_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How each stored motion changed across re-crawls: crawls, distinct describe texts,
    distinct argument lists (order counts), and the first and last arrival.

    Keys crawled more than once only.  The records are first collapsed per (key, describe,
    arguments) map-side, so a motion crawled very often is a handful of rows before the
    per-key totals.
    """
    raw = raw_motions(spark, base)
    versions = raw.groupBy("motion", "describe", "points_for", "points_against").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
    )
    per_key = versions.groupBy("motion").agg(
        F.sum("n").alias("crawls"),
        # A null describe is a version of its own; count_distinct alone would skip it.
        (F.count_distinct("describe") + F.max(F.col("describe").isNull().cast("long"))).alias("describe_versions"),
        F.count_distinct(F.struct("points_for", "points_against")).alias("argument_versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.min("first_crawled_at").alias("first_crawled_at"),
        F.max("last_crawled_at").alias("last_crawled_at"),
    )
    return per_key.filter(F.col("crawls") >= 2)


def motions_per_topic(spark: SparkSession, base: str) -> DataFrame:
    """Motions per trimmed topic, how many are dated, and the latest date."""
    return motions_table(spark, base, ["topic_name", "post_date"]).groupBy("topic_name").agg(
        F.count(F.lit(1)).alias("motions"),
        F.count("posted_on").alias("dated"),
        F.max("posted_on").alias("latest"),
    )


def search_motions(spark: SparkSession, base: str, keyword: str = ENGLISH_KEYWORD) -> DataFrame:
    """The six newest English motions mentioning ``keyword`` in any searched text field."""
    table = motions_table(spark, base, [*MOTION_SEARCH_FIELDS, "post_date"])
    return search(table, MOTION_SEARCH_FIELDS, keyword, "posted_on")


def latest_motions(spark: SparkSession, base: str) -> DataFrame:
    """The six most recent English motions by real post date, undated last."""
    table = motions_table(spark, base, ["motion", "post_date"])
    return newest_first(table, "posted_on").select("id", "motion", "formatted_date")


def latest_motions_text_order(spark: SparkSession, base: str) -> DataFrame:
    """The six 'most recent' motions ordered by the dd-MM-yyyy text, nulls first, as the original
    service sorted them."""
    return newest_first(motions_table(spark, base, ["motion", "post_date"]), "formatted_date", nulls_first=True).select(
        "id", "motion", "formatted_date"
    )


def requested_ids(table: DataFrame, extra: list[int]) -> DataFrame:
    """A batch of requested ids: every id divisible by 7 in ``table`` plus ``extra`` ids."""
    spark = table.sparkSession
    from_table = table.select("id").filter(F.col("id").isNotNull() & (F.col("id") % 7 == 0))
    return from_table.unionByName(spark.createDataFrame([(i,) for i in extra], "id bigint"))


def motion_by_id(spark: SparkSession, base: str) -> DataFrame:
    """English motion details for a batch of requested ids; unknown ids give no row."""
    motions = motions_table(spark, base)
    return rows_by_ids(motions, requested_ids(motions, [1]), DETAIL_COLUMNS)


def motion_detail_json(spark: SparkSession, base: str) -> DataFrame:
    """The detail response of each requested motion as JSON, null fields left out."""
    details = motion_by_id(spark, base)
    return to_result_json(details, DETAIL_COLUMNS, DETAIL_ARRAYS)


def translate_motions(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the Vietnamese motion table; logs how many sentences had no translation."""
    obs = Observation("translation")
    ensure_checkpoint_dir(spark)
    english = motions_table(spark, base).checkpoint(eager=True)
    table = translated_motions(english, read_input(spark, base, "translation_memory"), obs)
    snap = write_overwrite(table, f"{table_root(spark)}/motions_vi")
    log.info("translation: %s", observed(obs))
    return spark.read.schema(MOTIONS).parquet(snap)


def refresh_motion_tables(spark: SparkSession, base: str) -> DataFrame:
    """The motion job end to end: read the store, write the English table, translate the written
    table and write the Vietnamese one.  Either failed write fails the job."""
    read_obs = Observation("raw_read")
    raw = raw_motions(spark, base).observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    english_snap = write_overwrite(motions_from_raw(raw), f"{table_root(spark)}/motions")
    log.info("raw motions read: %s", observed(read_obs))
    english = spark.read.schema(MOTIONS).parquet(english_snap)
    tr_obs = Observation("translation")
    vi = translated_motions(english, read_input(spark, base, "translation_memory"), tr_obs)
    vi_snap = write_overwrite(vi, f"{table_root(spark)}/motions_vi")
    log.info("translation: %s", observed(tr_obs))
    return spark.read.schema(MOTIONS).parquet(vi_snap)


def motion_sentences(spark: SparkSession, base: str) -> DataFrame:
    """The positioned sentences of the six translatable columns of the motion table."""
    return sentence_table(motions_table(spark, base, TRANSLATED))


def untranslated_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sentences the memory cannot translate, with how often they occur."""
    sentences = sentence_table(motions_table(spark, base, TRANSLATED))
    lookup = memory_lookup(read_input(spark, base, "translation_memory"))
    return missing_sentences(sentences, lookup).groupBy("sentence").agg(F.count(F.lit(1)).alias("occurrences"))


def translation_miss_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per translated column: sentence occurrences, missed occurrences, distinct missed texts.

    Occurrences are first counted per (column, sentence), so a very common sentence is one row
    before the per-column totals.
    """
    sentences = sentence_table(motions_table(spark, base, TRANSLATED))
    looked = lookup_sentences(sentences, memory_lookup(read_input(spark, base, "translation_memory")))
    per_sentence = looked.groupBy("column_name", "sentence").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("translation").isNull()).alias("missing")
    )
    totals = per_sentence.groupBy("column_name").agg(
        F.sum("n").alias("sentences"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missed"),
        F.count_if(F.col("missing")).alias("distinct_missed"),
    )
    names = spark.createDataFrame(
        [(c,) for c in ["motion", "topic_name", "post_type", "describe", "points_for", "points_against"]],
        "column_name string",
    )
    return names.join(totals, on="column_name", how="left").select(
        "column_name",
        F.coalesce("sentences", F.lit(0)).cast("long").alias("sentences"),
        F.coalesce("missed", F.lit(0)).cast("long").alias("missed"),
        F.coalesce("distinct_missed", F.lit(0)).cast("long").alias("distinct_missed"),
    )


def search_translated(spark: SparkSession, base: str, keyword: str = VIETNAMESE_KEYWORD) -> DataFrame:
    """The six newest Vietnamese motions mentioning ``keyword``; accents are significant."""
    table = vietnamese_table(spark, base, [*MOTION_SEARCH_FIELDS, "post_date"])
    return search(table, MOTION_SEARCH_FIELDS, keyword, "posted_on")


def latest_translated(spark: SparkSession, base: str) -> DataFrame:
    """The six most recent Vietnamese motions by real post date.

    Dates and ids are copied by the translation, so the six rows are chosen on the English
    table and only they are translated.
    """
    newest = newest_first(motions_table(spark, base, ["motion", "post_date"]), "posted_on")
    vi = translated_motions(newest, read_input(spark, base, "translation_memory"))
    return newest_first(vi, "posted_on").select("id", "motion", "formatted_date")


def translated_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Vietnamese motion details for a batch of requested ids.

    Translation is row-local, so the requested rows are picked from the English table first and
    only they are translated.
    """
    ensure_checkpoint_dir(spark)
    english = motions_table(spark, base)
    wanted = rows_by_ids(english, requested_ids(english, [1]), english.columns).checkpoint(eager=True)
    vi = translated_motions(wanted, read_input(spark, base, "translation_memory"))
    return vi.select(*DETAIL_COLUMNS)


def machine_translate_misses(
    spark: SparkSession, base: str, backend: Callable[[pd.Series], pd.Series], memory_table: str | None = None
) -> DataFrame:
    """Translate the sentences the memory lacks with ``backend`` and write the extended memory.

    ``backend`` is the machine translation model (Series of sentences -> Series of
    translations).  Returns the new memory, read back from its snapshot.
    """
    memory = read_input(spark, base, "translation_memory")
    sentences = sentence_table(motions_table(spark, base, TRANSLATED))
    missing = missing_sentences(sentences, memory_lookup(memory))
    extended = backfill_memory(memory, missing, backend)
    snap = write_overwrite(extended, memory_table or f"{table_root(spark)}/translation_memory")
    return spark.read.parquet(snap)


def _backfilled(spark: SparkSession, base: str, missing: DataFrame | None = None) -> tuple[DataFrame, str]:
    """The stored model's translations of the sentences the memory lacks, and the written merged memory.
    ``missing`` holds these sentences, where they are known already."""
    memory = read_input(spark, base, "translation_memory")
    if missing is None:
        missing = missing_sentences(sentence_table(motions_table(spark, base, TRANSLATED)), memory_lookup(memory))
    fresh = translate_with_model(missing, read_input(spark, base, "translation_model")).checkpoint()
    snap = write_overwrite(merge_memory(memory, fresh), f"{table_root(spark)}/translation_memory")
    log.info("translation memory: %d sentences added", fresh.count())
    return fresh, snap


def translate_misses(spark: SparkSession, base: str) -> DataFrame:
    """Translate the sentences the memory lacks with the stored phrase model, add them to the memory,
    and return them."""
    return _backfilled(spark, base)[0]


def translation_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The whole translation memory after the stored phrase model has filled its gaps, as written."""
    return spark.read.schema(TRANSLATION_MEMORY).parquet(_backfilled(spark, base)[1])


def publish_translations(english: DataFrame, memory: DataFrame, tables: str) -> None:
    """Write the Vietnamese table of the ``english`` motions to ``tables``, and beside it an index of the
    sentences that ``memory`` lacks: ``(sentence, id)``, once for each motion that holds one."""
    lookup = memory_lookup(memory)
    merge_buckets(translated_motions(english, memory, lookup=lookup), f"{tables}/motions_vi", ["id"], replace_rows, MOTIONS)
    missing = missing_sentences(sentence_table(english), lookup)
    write_overwrite(missing.select("sentence", "id").distinct(), f"{tables}/untranslated")


def republish_translations(english: DataFrame, memory: DataFrame, tables: str) -> DataFrame:
    """Renew the published translations of the motions that gain from what ``memory`` has learned.

    The index that ``publish_translations`` wrote names them, so no other motion is translated or
    compared, and only their buckets of the table are written.  Returns the renewed rows with
    ``new_sentences``, the number of distinct sentences that have become translatable.  Running it again
    with the same memory renews nothing.
    """
    spark = english.sparkSession
    waiting = read_table(spark, f"{tables}/untranslated")
    lookup = memory_lookup(memory)
    known = lookup.select("sentence")
    gained = waiting.join(known, "sentence", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("new_sentences"))
    gained = gained.withColumnRenamed("id", "gained_id")
    affected = english.join(gained, english["id"].eqNullSafe(gained["gained_id"])).drop("gained_id").checkpoint()
    renewed = translated_motions(affected, memory, lookup=lookup).checkpoint()
    if not renewed.isEmpty():
        merge_buckets(renewed.drop("new_sentences"), f"{tables}/motions_vi", ["id"], replace_rows, MOTIONS)
        # Last, so that a run cut off before here is simply done again.
        write_overwrite(waiting.join(known, "sentence", "left_anti"), f"{tables}/untranslated")
    return renewed


def republish_after_backfill(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Publish the Vietnamese table, fill the memory's gaps with the stored phrase model, and renew the
    motions that gain from it, which are returned.  Without ``tables`` the table goes to a new folder."""
    target = tables or fresh_dir(spark, "published")
    ensure_checkpoint_dir(spark)
    english = motions_table(spark, base).checkpoint()
    publish_translations(english, read_input(spark, base, "translation_memory"), target)
    _, merged = _backfilled(spark, base, read_table(spark, f"{target}/untranslated"))
    return republish_translations(english, spark.read.schema(TRANSLATION_MEMORY).parquet(merged), target)
