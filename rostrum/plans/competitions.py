"""The tournament-motion feed: paged JSON bodies to the competition table, and the queries
served over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostrum.functions.text import normalize_text
from rostrum.operators.search import (
    COMPETITION_SEARCH_FIELDS,
    empty_if_null,
    keyword_filter,
    newest_first,
    rows_by_ids,
    to_result_json,
)
from rostrum.operators.similarity import most_similar_sets, word_set
from rostrum.plans.motions import motions_table
from rostrum.schemas import COMPETITIONS
from rostrum.session import ensure_checkpoint_dir, fresh_dir, table_root
from rostrum.sources.sinks import read_table, write_append, write_overwrite
from rostrum.sources.tables import read_input

COMPETITION_DETAILS = ["id", "city", "country", "infoslide", "level", "motion", "region", "round", "tournament", "types"]
COMPETITION_KEYWORD = "novice"

# Feed record key -> competition column.
RECORD_COLUMNS = [
    ("City", "city"),
    ("Country", "country"),
    ("Date", "date"),
    ("Infoslide", "infoslide"),
    ("Level", "level"),
    ("Motion", "motion"),
    ("Region", "region"),
    ("Round", "round"),
    ("Tournament", "tournament"),
    ("Types", "types"),
    ("adjudicators", "adjudicators"),
]
RECORD_COLUMN_NAMES = [c for _, c in RECORD_COLUMNS]

# ISO-8601 date, or date-time with optional fraction and offset ('T' or a space between).
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)

# The local part of such a value: everything before an offset or Z.
LOCAL_DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)"

# Pages whose record counts one task adds up in order.
PAGE_BLOCK = 65_536

BODY_SCHEMA = "array<struct<motions: array<string>>>"
STRICT_JSON = {"mode": "FAILFAST", "allowSingleQuotes": "false"}


def parse_feed_timestamp(c: Column) -> Column:
    """The written local date-time of an ISO-8601 value; any offset or Z is ignored and a date
    alone is midnight.  Anything else is null."""
    local = F.regexp_extract(c, LOCAL_DATE_TIME, 1)
    return F.when(c.rlike(ISO_DATE_TIME), local.try_cast("timestamp_ntz"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``(page_number, motions)`` with each record kept as its JSON text.

    A body that is not exactly one JSON value fails the job instead of being read as an empty page.
    The reader stops at the end of the first value, so the body is read inside a list and inside an
    object: what follows the value breaks one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), BODY_SCHEMA, STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"page":'), "body", F.lit("}")), "map<string,string>", STRICT_JSON)
    single = (F.size(listed) == 1) & F.map_contains_key(held, F.lit("page"))
    failure = F.raise_error(F.concat(F.lit("Not one JSON value: feed page "), F.col("page_number").cast("string")))
    motions = F.when(single, listed[0]["motions"]).otherwise(failure.cast("array<string>"))
    return pages.select("page_number", motions.alias("motions"))


def pages_before_first_empty(parsed: DataFrame) -> DataFrame:
    """Pages numbered below the first page whose ``motions`` is [], null or absent.

    The cut-off is one scalar aggregate, evaluated once and applied as a filter.
    """
    empty = parsed.filter(F.col("motions").isNull() | (F.size("motions") == 0))
    first_empty = empty.agg(F.min("page_number").alias("p")).scalar()
    return parsed.filter(F.col("page_number") < F.coalesce(first_empty, F.lit(2**62)))


def explode_records(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per record: ``(page_number, position, <eleven columns>)``.  With ``keep_empty``, a page
    without records gives one row without a position.

    Keys match case-sensitively.  A missing scalar is null; a missing list is [] while an
    explicit null list stays null.
    """
    # An outer explode plus a null filter keeps the optimizer from parsing each body a second
    # time for an inferred "non-empty array" filter.
    recs = pages.select("page_number", F.posexplode_outer("motions").alias("position", "rec"))
    if not keep_empty:
        recs = recs.filter(F.col("position").isNotNull())
    # One parse per record into a key -> JSON-text map: it tells a missing key from a null one,
    # and (unlike a struct schema, which the optimizer splits into one parse per field) it
    # reads each record once.
    recs = recs.select("page_number", "position", F.from_json(F.col("rec"), "map<string,string>").alias("m"))
    cols = []
    for key, name in RECORD_COLUMNS:
        value = F.col("m")[key]
        if name in ("types", "adjudicators"):
            value = F.when(
                F.map_contains_key(F.col("m"), key), F.from_json(value, "array<string>")
            ).otherwise(F.array().cast("array<string>"))
        elif name == "date":
            value = parse_feed_timestamp(value)
        cols.append(value.alias(name))
    return recs.select("page_number", "position", *cols)


def feed_records(pages: DataFrame) -> DataFrame:
    """The records the loader takes from the feed, with their (page_number, position) identity."""
    return explode_records(pages_before_first_empty(parse_pages(pages)))


def numbered_pages(pages: DataFrame) -> DataFrame:
    """``(page_number, records_before)`` for the pages that the loader takes.

    Serial ids follow from the sizes of the pages, so no record is moved or stored to number it.  The
    running sum has two levels: blocks of pages are added up first, then the pages within each.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    counted = parse_pages(pages).select("page_number", F.coalesce(F.size("motions"), F.lit(0)).alias("records")).checkpoint()
    first_empty = counted.filter("records <= 0").agg(F.min("page_number")).first()[0]
    if first_empty is not None:
        counted = counted.filter(F.col("page_number") < first_empty)
    counted = counted.withColumn("block", F.floor(F.col("page_number") / PAGE_BLOCK))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("block").agg(F.sum("records").alias("records"))
    blocks = blocks.select("block", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("blocks_before"))
    within = Window.partitionBy("block").orderBy("page_number").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("records").over(within), F.lit(0)) + F.col("blocks_before")
    return counted.join(blocks, "block").select("page_number", before.alias("records_before"))


def with_record_ids(records: DataFrame, numbered: DataFrame, start: int | Column = 1) -> DataFrame:
    """``records`` of the pages in ``numbered`` with ids ``start, start+1, ...`` in page, then array order."""
    first = start if isinstance(start, Column) else F.lit(start)
    ids = (first + F.col("records_before") + F.col("position")).cast("long")
    return records.join(numbered, "page_number").withColumn("id", ids).drop("records_before")


def competitions_from_feed(pages: DataFrame, start: int | Column = 1) -> DataFrame:
    """The competition rows with serial ids ``start, start+1, ...`` in page, then array order."""
    records = explode_records(parse_pages(pages))
    return with_record_ids(records, numbered_pages(pages), start).select("id", *RECORD_COLUMN_NAMES)


def newest_competitions(pages: DataFrame, keyword: str | None = None, nulls_first: bool = False) -> DataFrame:
    """The six newest competitions, of those that mention ``keyword`` when there is one.

    They are picked by their place in the feed, which orders records as their ids do; only the six
    then get their ids.
    """
    records = feed_records(pages)
    if keyword is not None:
        records = records.filter(keyword_filter(COMPETITION_SEARCH_FIELDS, keyword))
    newest = newest_first(records, "date", nulls_first=nulls_first, ties=("page_number", "position"))
    return newest_first(with_record_ids(newest, numbered_pages(pages)), "date", nulls_first=nulls_first)


def competitions_table(spark: SparkSession, base: str) -> DataFrame:
    return competitions_from_feed(read_input(spark, base, "feed_pages"))


def load_competition_feed(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Append the feed's records to the competition ``table``, creating it when absent; ids
    continue after the highest existing id.  Returns the rows this load appended.  Without a
    ``table`` the load goes to a new table of its own."""
    target = table or f"{fresh_dir(spark, 'competitions')}"
    existing = read_table(spark, target, COMPETITIONS)
    start: int | Column = 1
    if existing is not None:
        start = existing.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    rows = competitions_from_feed(read_input(spark, base, "feed_pages"), start)
    part = write_append(rows, target)
    return spark.read.schema(COMPETITIONS).parquet(part)


def competition_rows(spark: SparkSession, base: str) -> DataFrame:
    """Competition rows of one load of the feed (ids from 1), derived lazily."""
    return competitions_table(spark, base)


def competition_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Competition details (no date, no adjudicators) for id 0 and every id divisible by 7."""
    comps = competition_rows(spark, base)
    ids = comps.select("id").filter(F.col("id") % 7 == 0).unionByName(
        spark.createDataFrame([(0,)], "id bigint")
    )
    found = rows_by_ids(comps, ids, COMPETITION_DETAILS)
    return found.withColumn("types", empty_if_null(F.col("types")))


def competition_detail_json(spark: SparkSession, base: str) -> DataFrame:
    """The detail response of each requested competition as JSON, null fields left out."""
    details = competition_by_id(spark, base)
    return to_result_json(details, COMPETITION_DETAILS, ["types"])


def feed_duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Groups of records loaded more than once (all columns but id equal), smallest id first."""
    comps = competition_rows(spark, base)
    return (
        comps.groupBy(*RECORD_COLUMN_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .filter(F.col("copies") >= 2)
        .select("first_id", "motion", "tournament", "round", "date", "copies")
    )


def competition_motion_links(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of feed competitions and crawled motions whose normalised texts are equal.

    An equi-join on the normalised text; a text repeated across many tournaments makes a large
    join partition, which adaptive execution splits (skew join) instead of giving it one task.
    """
    comps = competition_rows(spark, base).select(
        F.col("id").alias("competition_id"), normalize_text(F.col("motion")).alias("norm_motion")
    )
    motions = motions_table(spark, base, ["motion"]).select(
        F.col("id").alias("motion_id"), normalize_text(F.col("motion")).alias("norm_motion")
    )
    comps = comps.filter(F.col("norm_motion").isNotNull() & (F.col("norm_motion") != ""))
    motions = motions.filter(F.col("norm_motion").isNotNull() & (F.col("norm_motion") != ""))
    return comps.join(motions, on="norm_motion", how="inner").select("competition_id", "motion_id", "norm_motion")


def search_competitions(spark: SparkSession, base: str, keyword: str = COMPETITION_KEYWORD) -> DataFrame:
    """The six newest competitions mentioning ``keyword``; tournament names are not searched."""
    return newest_competitions(read_input(spark, base, "feed_pages"), keyword).select("id", "motion")


def latest_competitions(spark: SparkSession, base: str) -> DataFrame:
    """The six most recent competitions by date, undated last."""
    return newest_competitions(read_input(spark, base, "feed_pages")).select("id", "motion", "date")


def latest_competitions_nulls_first(spark: SparkSession, base: str) -> DataFrame:
    """The six 'most recent' competitions with undated ones first, as the original service
    ordered them."""
    return newest_competitions(read_input(spark, base, "feed_pages"), nulls_first=True).select("id", "motion", "date")


def tournaments_from(competitions: DataFrame) -> DataFrame:
    """One row per tournament name: when and where it took place, who judged, and its motions in order.

    Records loaded more than once count once, with their smallest id.  Names are compared exactly.
    """
    records = competitions.filter(F.col("tournament").isNotNull()).groupBy(*RECORD_COLUMN_NAMES).agg(F.min("id").alias("id"))
    values = lambda c: F.array_sort(F.collect_set(c))
    elements = lambda c: F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set(c)))))
    # Undated records come last.
    in_order = F.array_sort(F.collect_list(F.struct(F.col("date").isNull(), "date", "id")))
    return records.groupBy("tournament").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        values("city").alias("cities"),
        values("country").alias("countries"),
        values("round").alias("rounds"),
        elements("types").alias("types"),
        elements("adjudicators").alias("adjudicators"),
        in_order["id"].alias("competition_ids"),
    )


def build_tournaments(spark: SparkSession, base: str) -> DataFrame:
    """Write the tournament table anew from the feed and return it."""
    found = tournaments_from(competitions_table(spark, base))
    return spark.read.schema(found.schema).parquet(write_overwrite(found, f"{table_root(spark)}/tournaments"))


def most_similar_motions(asked: DataFrame, prepared: DataFrame, least: float = 0.5) -> DataFrame:
    """``(norm_motion, motion_id, similarity)``: for each motion of ``asked(norm_motion)`` the most similar
    one of ``prepared(id, motion)``, ties to the smallest id; nulls where none reaches ``least``."""
    ensure_checkpoint_dir(asked.sparkSession)
    # Motions with the same words are compared once.
    asked = asked.select("norm_motion", word_set(F.col("norm_motion")).alias("words")).checkpoint()
    prepared = prepared.groupBy(word_set(F.col("motion")).alias("words")).agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    chosen = most_similar_sets(asked.select("words").distinct(), prepared, least)
    return asked.join(chosen, "words", "left").select("norm_motion", F.col("id").alias("motion_id"), "similarity")


def suggest_prepared_motions(spark: SparkSession, base: str) -> DataFrame:
    """For each tournament motion, the most similar motion of the site that comes with arguments."""
    asked = feed_records(read_input(spark, base, "feed_pages")).select(normalize_text(F.col("motion")).alias("norm_motion"))
    argued = F.lit(False)
    for points in ("points_for", "points_against"):
        argued = argued | F.coalesce(F.exists(points, lambda p: p.isNotNull()), F.lit(False))
    site = motions_table(spark, base, ["motion", "points_for", "points_against"])
    return most_similar_motions(
        asked.filter("norm_motion <> ''").distinct(), site.filter(F.col("motion").isNotNull() & argued).select("id", "motion")
    )
