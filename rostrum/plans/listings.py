"""The rental-listing jobs: cleaning scraped listings, normalising them into properties and
posts, tagging posts with dictionary amenities, and the integrity checks of the four tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.text import (
    capitalize_words,
    first_integer,
    flatten_text,
    parse_int_text,
    remove_words,
    scaled_amount,
)
from rostrum.operators.checks import assert_empty, orphans, require_not_null, violations
from rostrum.operators.dedup import assert_unique, latest_per_key
from rostrum.operators.fill import forward_fill
from rostrum.operators.keys import prefixed_id, with_serial_id
from rostrum.operators.tagging import match_phrases, ngrams, remove_stop_words, tokenize
from rostrum.session import ensure_checkpoint_dir, table_root
from rostrum.sources.sinks import write_overwrite
from rostrum.sources.tables import read_input

# Administrative prefixes removed from address parts (case-sensitive, anywhere in the value).
STREET_PREFIXES = ["Đường"]
WARD_PREFIXES = ["Phường", "Xã"]
DISTRICT_PREFIXES = ["Quận", "Huyện"]

REQUIRED = ["district", "ward", "poster"]
# Property columns of a clean listing row, as (property column, listing column).
PROPERTY_COLUMNS = [
    ("address", "address"),
    ("num_bedrooms", "bedrooms"),
    ("num_toilets", "toilets"),
    ("room_area", "room_area"),
    ("city", "city"),
    ("district", "district"),
    ("ward", "ward"),
    ("street", "street"),
]
POST_COLUMNS = ["post_id", "views", "type_listing", "rental_price", "title", "poster", "content", "house_id"]
CHECKED_COLUMNS = [
    "title", "address", "street", "ward", "district", "city", "rental_price",
    "room_area", "bedrooms", "toilets", "poster", "type_listing", "views",
]
AMENITY_ID_PREFIX = "AM"
AMENITY_ID_OFFSET = 999


# ---------------------------------------------------------------------------------------------
# Transformations
# ---------------------------------------------------------------------------------------------


def fill_street(df: DataFrame) -> DataFrame:
    """A null street becomes the address text before its first comma (all of it without one)."""
    return df.withColumn("street", F.coalesce(F.col("street"), F.substring_index(F.col("address"), ",", 1)))


def require_fields(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where every one of ``columns`` is non-null ('' counts as present)."""
    cond = None
    for c in columns or REQUIRED:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return df.filter(cond)


def clean(raw: DataFrame) -> DataFrame:
    """Raw listings to typed, filled rows (the order of steps matters).

    Street filled from the address, rows without district, ward or poster dropped, prefixes
    removed, numbers extracted, bedrooms and toilets forward-filled over all rows in seq order,
    and street words capitalised.
    """
    df = require_fields(fill_street(raw))
    df = df.select(
        "seq", "post_id", "title", "address",
        remove_words(F.col("street"), STREET_PREFIXES).alias("street"),
        remove_words(F.col("ward"), WARD_PREFIXES).alias("ward"),
        remove_words(F.col("district"), DISTRICT_PREFIXES).alias("district"),
        "city",
        scaled_amount(F.col("rental_price")).alias("rental_price"),
        first_integer(F.col("room_area")).try_cast("int").alias("room_area"),
        first_integer(F.col("bedrooms")).try_cast("int").alias("bedrooms"),
        first_integer(F.col("toilets")).try_cast("int").alias("toilets"),
        "poster", "type_listing", "views", "content",
    )
    df = forward_fill(df, ["bedrooms", "toilets"], order="seq")
    return df.withColumn("street", capitalize_words(F.col("street")))


def property_complete(df: DataFrame) -> Column:
    cond = None
    for _, c in PROPERTY_COLUMNS:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return cond


def property_id(df: DataFrame) -> Column:
    """A stable id for a complete property tuple: 'P' and the MD5 of the tuple as JSON.

    A pure function of the eight values, so every row of a property gets the same id without a
    join, in every run.  Null when the tuple is incomplete.
    """
    tuple_json = F.to_json(F.array(*[F.col(c).cast("string") for _, c in PROPERTY_COLUMNS]))
    return F.when(property_complete(df), F.concat(F.lit("P"), F.md5(tuple_json)))


def properties_from(cleaned: DataFrame) -> DataFrame:
    """Distinct complete property tuples with their ids (partial aggregation collapses repeats)."""
    complete = cleaned.filter(property_complete(cleaned))
    props = complete.select(*[F.col(c).alias(p) for p, c in PROPERTY_COLUMNS]).distinct()
    tuple_json = F.to_json(F.array(*[F.col(p).cast("string") for p, _ in PROPERTY_COLUMNS]))
    return props.select(F.concat(F.lit("P"), F.md5(tuple_json)).alias("house_id"), *[p for p, _ in PROPERTY_COLUMNS])


def posts_candidates(cleaned: DataFrame) -> DataFrame:
    """Per post id, its latest complete row, typed; may still hold nulls."""
    complete = cleaned.filter(property_complete(cleaned)).withColumn("house_id", property_id(cleaned))
    latest = latest_per_key(complete, ["post_id"], "seq")
    return latest.select(
        "post_id",
        parse_int_text(F.col("views")).alias("views"),
        "type_listing",
        "rental_price",
        "title",
        "poster",
        flatten_text(F.col("content")).alias("content"),
        "house_id",
    )


def write_posts(cleaned: DataFrame, root: str) -> DataFrame:
    """Writes complete posts and, apart, those with nulls; returns the posts.

    The latest row of each post is found once and both tables are cut from it.
    """
    found = posts_candidates(cleaned)
    candidates = found.sparkSession.read.schema(found.schema).parquet(write_overwrite(found, f"{root}/post_candidates"))
    write_overwrite(candidates.filter(any_null(POST_COLUMNS)), f"{root}/quarantine_posts")
    posts = write_overwrite(candidates.filter(~any_null(POST_COLUMNS)), f"{root}/posts")
    return found.sparkSession.read.schema(found.schema).parquet(posts)


def any_null(columns: list[str]) -> Column:
    cond = None
    for c in columns:
        x = F.col(c).isNull()
        cond = x if cond is None else cond | x
    return cond


def posts_from(cleaned: DataFrame) -> DataFrame:
    cand = posts_candidates(cleaned)
    return cand.filter(~any_null(POST_COLUMNS))


def amenities_from(phrases: DataFrame) -> DataFrame:
    """One row per (phrase, category) with ids AM1000, AM1001, ... by phrase in code-point order."""
    rows = phrases.select(F.col("category").alias("amenity_category"), F.explode("phrases").alias("amenity_name"))
    rows = rows.filter(F.col("amenity_name").isNotNull())
    ranked = with_serial_id(rows, ["amenity_name", "amenity_category"], "_rank", 1)
    return ranked.select(
        prefixed_id(F.col("_rank"), AMENITY_ID_PREFIX, AMENITY_ID_OFFSET).alias("amenity_id"),
        "amenity_name",
        "amenity_category",
    )


def post_tokens(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", remove_stop_words(tokenize(F.col("content"))).alias("tokens"))


def ngram_table(posts: DataFrame) -> DataFrame:
    toks = post_tokens(posts)
    return toks.select(
        "post_id",
        "tokens",
        ngrams(F.col("tokens"), 1).alias("unigrams"),
        ngrams(F.col("tokens"), 2).alias("bigrams"),
        ngrams(F.col("tokens"), 3).alias("trigrams"),
    )


def amenity_matches(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(post_id, amenities)``: dictionary phrases found in each post's trigrams."""
    dictionary = phrases.select(F.explode("phrases").alias("phrase"))
    return match_phrases(post_tokens(posts), dictionary, "post_id").withColumnRenamed("phrases", "amenities")


def post_amenity_bridge(matches: DataFrame, amenities: DataFrame) -> DataFrame:
    """One row per (post, amenity row whose name equals a found phrase); nulls fail the job."""
    # explode_outer plus a null filter: an inner explode would make the optimizer copy the whole
    # matching expression into an extra "non-empty array" filter evaluated at the scan.
    found = matches.select("post_id", F.explode_outer("amenities").alias("amenity_name")).filter(
        F.col("amenity_name").isNotNull()
    )
    bridge = found.join(amenities.select("amenity_id", "amenity_name"), on="amenity_name", how="inner")
    bridge = bridge.select("post_id", "amenity_id", "amenity_name")
    return require_not_null(bridge, ["post_id", "amenity_id", "amenity_name"], "post_amenity")


def not_null_rules() -> dict[str, Column]:
    rules = {c: F.col(c).isNull() for c in CHECKED_COLUMNS}
    rules["views"] = parse_int_text(F.col("views")).isNull()
    return rules


def integrity_orphans(properties: DataFrame, posts: DataFrame, amenities: DataFrame, bridge: DataFrame) -> DataFrame:
    return (
        orphans(posts, properties, "house_id", "house_id", "posts.house_id")
        .unionByName(orphans(bridge, posts, "post_id", "post_id", "post_amenity.post_id"))
        .unionByName(orphans(bridge, amenities, "amenity_id", "amenity_id", "post_amenity.amenity_id"))
    )


# ---------------------------------------------------------------------------------------------
# Jobs and queries
# ---------------------------------------------------------------------------------------------


def raw_listings(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "raw_listings")


def cleaned_listings(spark: SparkSession, base: str) -> DataFrame:
    return clean(raw_listings(spark, base))


def cleaned_once(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listings checkpointed once, for jobs that read them in several branches."""
    ensure_checkpoint_dir(spark)
    return cleaned_listings(spark, base).checkpoint(eager=True)


def clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """Scraped listings cleaned into typed, filled rows."""
    return cleaned_listings(spark, base)


def require_listing_fields(spark: SparkSession, base: str) -> DataFrame:
    """Listings naming a district, a ward and a poster, unchanged."""
    return require_fields(raw_listings(spark, base))


def fill_street_from_address(spark: SparkSession, base: str) -> DataFrame:
    """Every listing, a missing street filled from the address."""
    return fill_street(raw_listings(spark, base))


def forward_fill_listings(spark: SparkSession, base: str) -> DataFrame:
    """Each post's last known bedroom and toilet text carried across its re-scrapes."""
    raw = raw_listings(spark, base).select("seq", "post_id", "bedrooms", "toilets")
    return forward_fill(raw, ["bedrooms", "toilets"], order="seq", partition=["post_id"])


def listing_properties(spark: SparkSession, base: str) -> DataFrame:
    """The distinct properties advertised by cleaned listings; incomplete ones are quarantined."""
    cleaned = cleaned_once(spark, base)
    root = table_root(spark)
    write_overwrite(cleaned.filter(~property_complete(cleaned)), f"{root}/quarantine_properties")
    props = properties_from(cleaned)
    snap = write_overwrite(props, f"{root}/properties")
    written = spark.read.parquet(snap)
    assert_unique(written, ["house_id"], "properties.house_id")
    return written


def listing_posts(spark: SparkSession, base: str) -> DataFrame:
    """One typed post per listing id, pointing at its property; null-bearing posts quarantined."""
    cleaned = cleaned_once(spark, base)
    posts = write_posts(cleaned, table_root(spark))
    assert_empty(orphans(posts, properties_from(cleaned), "house_id", "house_id", "posts.house_id"), "orphan post")
    return posts


def attach_property_id(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned listing row with the id of its property (null when incomplete)."""
    cleaned = cleaned_listings(spark, base)
    return cleaned.select("seq", "post_id", property_id(cleaned).alias("house_id"))


def duplicate_listing_keys(spark: SparkSession, base: str) -> DataFrame:
    """Listing ids scraped more than once, with their first and last seq."""
    raw = raw_listings(spark, base)
    return (
        raw.groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .filter(F.col("rows") >= 2)
    )


def amenity_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The amenity table with ranked ids, written and checked for repeated ids."""
    amenities = amenities_from(read_input(spark, base, "amenity_phrases"))
    snap = write_overwrite(amenities, f"{table_root(spark)}/amenity")
    written = spark.read.parquet(snap)
    assert_unique(written, ["amenity_id"], "amenity.amenity_id")
    return written


def listing_ngrams(spark: SparkSession, base: str) -> DataFrame:
    """Tokens (stop words removed) and their 1-, 2- and 3-grams for every post."""
    return ngram_table(posts_from(cleaned_listings(spark, base)))


def match_amenities(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary amenity phrases each post mentions, sorted."""
    posts = posts_from(cleaned_listings(spark, base))
    return amenity_matches(posts, read_input(spark, base, "amenity_phrases"))


def post_amenities(spark: SparkSession, base: str) -> DataFrame:
    """The post-to-amenity bridge table, written."""
    phrases = read_input(spark, base, "amenity_phrases")
    posts = posts_from(cleaned_listings(spark, base))
    bridge = post_amenity_bridge(amenity_matches(posts, phrases), amenities_from(phrases))
    snap = write_overwrite(bridge, f"{table_root(spark)}/post_amenity")
    return spark.read.parquet(snap)


def not_null_violations(spark: SparkSession, base: str) -> DataFrame:
    """Each cleaned listing value breaking the not-null rules of the property and post tables."""
    return violations(cleaned_listings(spark, base), not_null_rules(), ["seq"], ["post_id"])


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Child rows of the listing tables whose parent is missing (normally none)."""
    phrases = read_input(spark, base, "amenity_phrases")
    cleaned = cleaned_once(spark, base)
    properties = properties_from(cleaned)
    posts = posts_from(cleaned)
    amenities = amenities_from(phrases)
    bridge = post_amenity_bridge(amenity_matches(posts, phrases), amenities)
    return integrity_orphans(properties, posts, amenities, bridge)


def load_listing_schema(spark: SparkSession, base: str) -> DataFrame:
    """The listing job end to end: clean once, write properties, posts, amenities and the bridge,
    quarantine rows breaking not-null rules, and fail on a repeated key or a missing parent."""
    root = table_root(spark)
    phrases = read_input(spark, base, "amenity_phrases")
    cleaned = clean(raw_listings(spark, base))
    cleaned_snap = write_overwrite(cleaned, f"{root}/listings_clean")
    cleaned = spark.read.schema(cleaned.schema).parquet(cleaned_snap)

    write_overwrite(cleaned.filter(~property_complete(cleaned)), f"{root}/quarantine_properties")
    properties = spark.read.parquet(write_overwrite(properties_from(cleaned), f"{root}/properties"))

    posts = write_posts(cleaned, root)

    amenities = spark.read.parquet(write_overwrite(amenities_from(phrases), f"{root}/amenity"))
    bridge_df = post_amenity_bridge(amenity_matches(posts, phrases), amenities)
    bridge = spark.read.parquet(write_overwrite(bridge_df, f"{root}/post_amenity"))

    assert_unique(properties, ["house_id"], "properties.house_id")
    assert_unique(posts, ["post_id"], "posts.post_id")
    assert_unique(amenities, ["amenity_id"], "amenity.amenity_id")
    assert_unique(bridge, ["post_id", "amenity_id"], "post_amenity")
    assert_empty(integrity_orphans(properties, posts, amenities, bridge), "orphan row")
    return bridge

