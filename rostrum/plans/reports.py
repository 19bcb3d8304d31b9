"""Dashboard reports over the competition and rental tables, each with its subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostrum.operators.keys import with_serial_id
from rostrum.operators.pages import parse_pages, url_path
from rostrum.plans.competitions import RECORD_COLUMN_NAMES, competitions_table
from rostrum.plans.crawl import DETAIL_PATH_PREFIX, detail_records_fetched
from rostrum.plans.listings import (
    amenities_from,
    amenity_matches,
    cleaned_once,
    post_amenity_bridge,
    posts_from,
    properties_from,
)
from rostrum.schemas import MOTION_FIELDS
from rostrum.sources.tables import read_input


def _groupings(levels: dict[str, list[str]], columns: dict[str, str]) -> Column:
    """One struct per grouping; columns that a grouping doesn't use are null."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("grouping"),
                *[(F.col(c) if c in used else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()],
            )
            for name, used in levels.items()
        ]
    )


def debate_type_report(spark: SparkSession, base: str) -> DataFrame:
    """How many motions and tournaments set each debate type, overall, by year and by region.

    Records loaded more than once count once.  ``share`` is the part of a group's records that list
    the type, so the shares of a group can add up to more than 1.
    """
    records = competitions_table(spark, base).select(*RECORD_COLUMN_NAMES).distinct()
    levels = {"all": [], "year": ["year"], "region": ["year", "region"]}
    # A null type stands for the record itself, which gives each group's total in the same pass.
    types = F.array_distinct(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("types", F.array().cast("array<string>"))))
    rows = records.withColumn("year", F.year("date")).select(
        "tournament", types.alias("types"), F.explode(_groupings(levels, {"year": "int", "region": "string"})).alias("g")
    )
    rows = rows.select("g.*", "tournament", F.explode("types").alias("type"))
    counted = rows.groupBy("grouping", "year", "region", "type").agg(
        F.count("*").alias("motions"), F.countDistinct("tournament").alias("tournaments")
    )
    total = F.max(F.when(F.col("type").isNull(), F.col("motions"))).over(Window.partitionBy("grouping", "year", "region"))
    return counted.withColumn("share", F.col("motions") / total).filter(F.col("type").isNotNull())


def _place_name(column: str) -> Column:
    """A city or district name without regard to case and white space."""
    return F.trim(F.lower(F.regexp_replace(column, r"(?U)\s+", " "))).alias(column)


def rental_market_report(spark: SparkSession, base: str) -> DataFrame:
    """Rent levels overall, by city, by district and by number of bedrooms.

    City and district names are compared without regard to case and white space.
    """
    cleaned = cleaned_once(spark, base)
    homes = properties_from(cleaned).select("house_id", _place_name("city"), _place_name("district"), "num_bedrooms", "room_area")
    posts = posts_from(cleaned).select("house_id", "rental_price").join(homes, "house_id")
    places = ["city", "district", "num_bedrooms"]
    levels = {"all": [], "city": places[:1], "district": places[:2], "bedrooms": places}
    kinds = {"city": "string", "district": "string", "num_bedrooms": "int"}
    rows = posts.select("house_id", "rental_price", "room_area", F.explode(_groupings(levels, kinds)).alias("g"))
    area = F.sum("room_area")
    return rows.select("g.*", "house_id", "rental_price", "room_area").groupBy("grouping", *places).agg(
        F.count("*").alias("posts"),
        F.countDistinct("house_id").alias("properties"),
        F.median("rental_price").alias("median_rent"),
        F.when(area != 0, F.sum("rental_price") / area).cast("double").alias("rent_per_m2"),
    )


def rents_by_amenity(posts: DataFrame, having: DataFrame) -> DataFrame:
    """Median rents of posts with and without each amenity, among posts of one city and size.

    ``posts(post_id, city, num_bedrooms, rental_price)`` has one row per post, ``having(post_id,
    amenity_name)`` one per post and amenity.  The posts without an amenity are never listed: with all
    posts of a group in order of rent, the k-th post without the amenity comes as many places after the
    k-th as posts with the amenity come before it.  So the work grows with ``having``, not with posts
    times amenities, and rows are numbered in ranges, so no group has to fit into one task.
    """
    group = ["city", "num_bedrooms"]
    ranked = with_serial_id(posts, [*group, "rental_price", "post_id"], "place")
    groups = ranked.groupBy(*group).agg(F.min("place").alias("start"), F.count("*").alias("posts"))
    tagged = with_serial_id(having.join(ranked, "post_id"), ["amenity_name", "place"], "tagged_place")
    key = [*group, "amenity_name"]
    # Places are unique per group, but an amenity's numbering runs through all its groups in order.
    amenities = tagged.groupBy(*key).agg(
        F.count("*").alias("posts_with"),
        F.min("tagged_place").alias("tagged_start"),
        F.median("rental_price").alias("median_rent_with"),
    )
    amenities = amenities.join(groups, group).withColumn("posts_without", F.col("posts") - F.col("posts_with"))
    # The middle two of the posts without the amenity, counted from 1; the same one for an odd number.
    middle = [F.floor((F.col("posts_without") + 1) / 2), F.floor(F.col("posts_without") / 2) + 1]
    others_before = (F.col("place") - F.col("start")) - (F.col("tagged_place") - F.col("tagged_start"))
    skipped = tagged.select(*key, "place", "tagged_place").join(amenities, key).groupBy(*key).agg(
        *[F.count_if(others_before < k).alias(f"skipped_{i}") for i, k in enumerate(middle)]
    )
    places = F.array(*[F.col("start") + k + F.col(f"skipped_{i}") - 1 for i, k in enumerate(middle)])
    wanted = amenities.filter("posts_without > 0").join(skipped, key).select(*key, F.explode(places).alias("place"))
    without = wanted.join(ranked.select("place", "rental_price"), "place").groupBy(*key).agg(
        F.avg("rental_price").alias("median_rent_without")
    )
    return amenities.join(without, key, "left").select(
        *key, "posts_with", "posts_without", "median_rent_with", "median_rent_without"
    )


def amenity_rent_report(spark: SparkSession, base: str) -> DataFrame:
    """What homes with and without each amenity cost, by city and number of bedrooms."""
    cleaned = cleaned_once(spark, base)
    phrases = read_input(spark, base, "amenity_phrases")
    posts = posts_from(cleaned).checkpoint()
    bridge = post_amenity_bridge(amenity_matches(posts, phrases), amenities_from(phrases))
    homes = properties_from(cleaned).select("house_id", _place_name("city"), "num_bedrooms")
    priced = posts.select("post_id", "house_id", "rental_price").join(homes, "house_id").drop("house_id")
    return rents_by_amenity(priced, bridge.select("post_id", "amenity_name").distinct())


def crawl_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each motion field came back empty from the detail pages fetched in a month.

    A field that is suddenly empty on most pages means that the site's layout has changed.
    """
    pages = read_input(spark, base, "crawled_pages")
    month = F.trunc("fetched_at", "month").alias("month")
    fetches = pages.filter(url_path(F.col("url")).startswith(DETAIL_PATH_PREFIX)).groupBy(month).agg(F.count("*").alias("fetches"))
    records = detail_records_fetched(parse_pages(pages))
    blank = lambda text: text.isNull() | text.rlike(r"(?U)\A\s*\z")
    kinds = dict(records.dtypes)
    empty = {
        c: F.coalesce(F.forall(c, blank), F.lit(True)) if kinds[c].startswith("array") else blank(F.col(c))
        for c in MOTION_FIELDS
    }
    counted = records.groupBy(month).agg(F.count("*").alias("records"), *[F.count_if(e).alias(c) for c, e in empty.items()])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.coalesce(c, F.lit(0)).alias("empty")) for c in MOTION_FIELDS])
    return fetches.join(counted, "month", "left").select(
        "month", "fetches", F.coalesce("records", F.lit(0)).alias("records"), F.inline(fields)
    ).select("month", "field", "fetches", "records", "empty")
