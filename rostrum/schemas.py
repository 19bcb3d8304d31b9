"""Explicit schemas of the raw inputs and the serving tables.

Jobs read with these schemas instead of inferring them, so a drifting source fails loudly
instead of silently changing column types.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STR_ARRAY = ArrayType(StringType())


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Records emitted by the detail-page crawler, one per crawl, in arrival order `seq`.
RAW_MOTIONS = _s(
    ("seq", LongType()),
    ("crawled_at", TimestampNTZType()),
    ("topic_name", StringType()),
    ("motion", StringType()),
    ("describe", StringType()),
    ("points_for", STR_ARRAY),
    ("points_against", STR_ARRAY),
    ("bibliography", STR_ARRAY),
    ("post_type", StringType()),
    ("post_date", StringType()),
)

# The eight fields a detail page carries, in the order the crawler extracts them.
MOTION_FIELDS = [
    "topic_name",
    "motion",
    "describe",
    "points_for",
    "points_against",
    "bibliography",
    "post_type",
    "post_date",
]

# Stored HTTP responses of the motion site.
CRAWLED_PAGES = _s(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("html", StringType()),
)

# Pages of the paged JSON motion feed.
FEED_PAGES = _s(("page_number", LongType()), ("body", StringType()))

# Scraped rental listings.
RAW_LISTINGS = _s(
    ("seq", LongType()),
    ("post_id", StringType()),
    ("title", StringType()),
    ("address", StringType()),
    ("street", StringType()),
    ("ward", StringType()),
    ("district", StringType()),
    ("city", StringType()),
    ("rental_price", StringType()),
    ("room_area", StringType()),
    ("bedrooms", StringType()),
    ("toilets", StringType()),
    ("poster", StringType()),
    ("type_listing", StringType()),
    ("views", StringType()),
    ("content", STR_ARRAY),
)

# Stored sentence translations (target language, source sentence, translation).
TRANSLATION_MEMORY = _s(("target", StringType()), ("sentence", StringType()), ("translation", StringType()))

# Entries of a phrase translation model; a lower cost is better.
TRANSLATION_MODEL = _s(
    ("target", StringType()), ("phrase", StringType()), ("translation", StringType()), ("cost", LongType())
)

# Crawl rules: longest matching prefix decides, allow wins a tie.
ROBOTS_RULES = _s(("host", StringType()), ("path_prefix", StringType()), ("allow", BooleanType()))

# Amenity tag dictionary: category -> phrases.
AMENITY_PHRASES = _s(("category", StringType()), ("phrases", STR_ARRAY))

# Serving table of clean English motions (the Vietnamese table has the same shape).
MOTIONS = _s(
    ("id", LongType()),
    ("motion", StringType()),
    ("topic_name", StringType()),
    ("post_type", StringType()),
    ("describe", StringType()),
    ("points_for", STR_ARRAY),
    ("points_against", STR_ARRAY),
    ("bibliography", STR_ARRAY),
    ("post_date", StringType()),
    ("formatted_date", StringType()),
    ("posted_on", DateType()),
)

# One tournament motion record of the feed, keys matched case-sensitively.
FEED_RECORD = _s(
    ("City", StringType()),
    ("Country", StringType()),
    ("Date", StringType()),
    ("Infoslide", StringType()),
    ("Level", StringType()),
    ("Motion", StringType()),
    ("Region", StringType()),
    ("Round", StringType()),
    ("Tournament", StringType()),
    ("Types", STR_ARRAY),
    ("adjudicators", STR_ARRAY),
)

COMPETITIONS = _s(
    ("id", LongType()),
    ("city", StringType()),
    ("country", StringType()),
    ("date", TimestampNTZType()),
    ("infoslide", StringType()),
    ("level", StringType()),
    ("motion", StringType()),
    ("region", StringType()),
    ("round", StringType()),
    ("tournament", StringType()),
    ("types", STR_ARRAY),
    ("adjudicators", STR_ARRAY),
)

TABLE_SCHEMAS = {
    "raw_motions": RAW_MOTIONS,
    "crawled_pages": CRAWLED_PAGES,
    "feed_pages": FEED_PAGES,
    "raw_listings": RAW_LISTINGS,
    "translation_memory": TRANSLATION_MEMORY,
    "translation_model": TRANSLATION_MODEL,
    "robots_rules": ROBOTS_RULES,
    "amenity_phrases": AMENITY_PHRASES,
}
