"""DuckDB SQL stating the result of the queries that plain SQL can express, over the raw
tables registered as views under their names.  The tests compare each Spark query with it.
"""

# The store: per untrimmed motion (nulls one key) the row with the largest seq.
UPSERT_MOTION_STORE_SQL = """
SELECT * FROM raw_motions
QUALIFY row_number() OVER (PARTITION BY motion ORDER BY seq DESC) = 1
"""

# The clean English motion table.
BUILD_MOTIONS_SQL = """
WITH store AS (
  SELECT * FROM raw_motions
  QUALIFY row_number() OVER (PARTITION BY motion ORDER BY seq DESC) = 1
), staged AS (
  SELECT *,
    trim(regexp_replace(post_date, '\\s+', ' ', 'g'), ' ') AS pd
  FROM store
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(pd, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}')
         THEN try_strptime(pd, '%b %d, %Y')::DATE END AS d
  FROM staged
)
SELECT
  ('0x' || substr(md5(motion), 1, 15))::BIGINT AS id,
  trim(motion, ' ') AS motion,
  trim(topic_name, ' ') AS topic_name,
  trim(post_type, ' ') AS post_type,
  trim("describe", ' ') AS "describe",
  points_for, points_against, bibliography,
  trim(post_date, ' ') AS post_date,
  strftime(d, '%d-%m-%Y') AS formatted_date,
  d AS posted_on
FROM dated
"""

RAW_ROW_COUNT_SQL = "SELECT count(*) AS documents FROM raw_motions"

DISTINCT_RAW_MOTIONS_SQL = """
SELECT topic_name, motion, "describe", points_for, points_against, bibliography, post_type, post_date,
       count(*) AS copies
FROM raw_motions
GROUP BY ALL
"""

LATEST_MOTIONS_SQL = f"""
SELECT id, motion, formatted_date FROM ({BUILD_MOTIONS_SQL})
ORDER BY posted_on DESC NULLS LAST, id ASC NULLS LAST
LIMIT 6
"""

LATEST_MOTIONS_TEXT_ORDER_SQL = f"""
SELECT id, motion, formatted_date FROM ({BUILD_MOTIONS_SQL})
ORDER BY formatted_date DESC NULLS FIRST, id ASC NULLS LAST
LIMIT 6
"""

SEARCH_MOTIONS_SQL = f"""
SELECT id, motion FROM ({BUILD_MOTIONS_SQL})
WHERE coalesce(contains(lower(motion), lower('ZOO')), false)
   OR coalesce(contains(lower(topic_name), lower('ZOO')), false)
   OR coalesce(contains(lower(post_type), lower('ZOO')), false)
   OR coalesce(contains(lower("describe"), lower('ZOO')), false)
ORDER BY posted_on DESC NULLS LAST, id ASC NULLS LAST
LIMIT 6
"""

MOTIONS_PER_TOPIC_SQL = f"""
SELECT topic_name, count(*) AS motions, count(posted_on) AS dated, max(posted_on) AS latest
FROM ({BUILD_MOTIONS_SQL})
GROUP BY topic_name
"""

MOTION_BY_ID_SQL = f"""
SELECT id, motion, topic_name, post_type, "describe", formatted_date, points_for, points_against, bibliography
FROM ({BUILD_MOTIONS_SQL})
WHERE id IS NOT NULL AND (id % 7 = 0 OR id = 1)
"""

DUPLICATE_MOTION_IDS_SQL = f"""
SELECT id, count(*) AS rows FROM ({BUILD_MOTIONS_SQL})
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) >= 2
"""

# The competition rows of one feed load: pages below the first empty one, records in page and
# array order, serial ids from 1.
LOAD_COMPETITION_FEED_SQL = r"""
WITH pages AS (
  SELECT page_number, json_extract(body, '$.motions') AS m FROM feed_pages
), cut AS (
  SELECT min(page_number) AS p FROM pages
  WHERE m IS NULL OR json_type(m) <> 'ARRAY' OR json_array_length(m) = 0
), used AS (
  SELECT * FROM pages WHERE page_number < coalesce((SELECT p FROM cut), 9223372036854775807)
), recs AS (
  SELECT page_number, i AS position, json_extract(m, '$[' || i || ']') AS rec
  FROM used, LATERAL (SELECT unnest(range(CAST(json_array_length(m) AS BIGINT))) AS i)
), fields AS (
  SELECT page_number, position,
    rec->>'City' AS city, rec->>'Country' AS country, rec->>'Date' AS d,
    rec->>'Infoslide' AS infoslide, rec->>'Level' AS level, rec->>'Motion' AS motion,
    rec->>'Region' AS region, rec->>'Round' AS round, rec->>'Tournament' AS tournament,
    CASE WHEN json_exists(rec, '$.Types') THEN CAST(rec->'Types' AS VARCHAR[]) ELSE []::VARCHAR[] END AS types,
    CASE WHEN json_exists(rec, '$.adjudicators') THEN CAST(rec->'adjudicators' AS VARCHAR[])
         ELSE []::VARCHAR[] END AS adjudicators
  FROM recs
)
SELECT row_number() OVER (ORDER BY page_number, position) AS id,
  city, country,
  CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
       THEN TRY_CAST(regexp_extract(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AS TIMESTAMP)
  END AS date,
  infoslide, level, motion, region, round, tournament, types, adjudicators
FROM fields
"""

LATEST_COMPETITIONS_SQL = f"""
SELECT id, motion, date FROM ({LOAD_COMPETITION_FEED_SQL})
ORDER BY date DESC NULLS LAST, id
LIMIT 6
"""

LATEST_COMPETITIONS_NULLS_FIRST_SQL = f"""
SELECT id, motion, date FROM ({LOAD_COMPETITION_FEED_SQL})
ORDER BY date DESC NULLS FIRST, id
LIMIT 6
"""

SEARCH_COMPETITIONS_SQL = f"""
SELECT id, motion FROM ({LOAD_COMPETITION_FEED_SQL})
WHERE coalesce(contains(lower(motion), 'novice'), false)
   OR coalesce(contains(lower(infoslide), 'novice'), false)
   OR coalesce(contains(lower(country), 'novice'), false)
   OR coalesce(contains(lower(city), 'novice'), false)
   OR coalesce(contains(lower(level), 'novice'), false)
   OR coalesce(contains(lower(region), 'novice'), false)
   OR coalesce(contains(lower(round), 'novice'), false)
ORDER BY date DESC NULLS LAST, id
LIMIT 6
"""

FEED_DUPLICATE_RECORDS_SQL = f"""
SELECT min(id) AS first_id, motion, tournament, round, date, count(*) AS copies
FROM ({LOAD_COMPETITION_FEED_SQL})
GROUP BY city, country, date, infoslide, level, motion, region, round, tournament, types, adjudicators
HAVING count(*) >= 2
"""

# Unicode white space, as a regular-expression class (DuckDB's \s is ASCII only).
UNICODE_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEAN_LISTINGS_SQL = rf"""
WITH kept AS (
  SELECT * REPLACE (coalesce(street, split_part(address, ',', 1)) AS street) FROM raw_listings
  WHERE district IS NOT NULL AND ward IS NOT NULL AND poster IS NOT NULL
), typed AS (
  SELECT seq, post_id, title, address,
    replace(street, 'Đường', '') AS street,
    replace(replace(ward, 'Phường', ''), 'Xã', '') AS ward,
    replace(replace(district, 'Quận', ''), 'Huyện', '') AS district,
    city,
    TRY(TRY_CAST(NULLIF(regexp_extract(rental_price, '[0-9]+'), '') AS BIGINT) * 1000000) AS rental_price,
    TRY_CAST(NULLIF(regexp_extract(room_area, '[0-9]+'), '') AS INTEGER) AS room_area,
    TRY_CAST(NULLIF(regexp_extract(bedrooms, '[0-9]+'), '') AS INTEGER) AS bedrooms,
    TRY_CAST(NULLIF(regexp_extract(toilets, '[0-9]+'), '') AS INTEGER) AS toilets,
    poster, type_listing, views, content
  FROM kept
)
SELECT seq, post_id, title, address,
  CASE WHEN street IS NULL OR street = '' THEN street
       ELSE array_to_string(list_transform(list_filter(regexp_split_to_array(street, '{UNICODE_WS}+'),
                                                       lambda x: x <> ''),
                                           lambda x: upper(x[1]) || lower(x[2:])), ' ') END AS street,
  ward, district, city, rental_price, room_area,
  last_value(bedrooms IGNORE NULLS) OVER w AS bedrooms,
  last_value(toilets IGNORE NULLS) OVER w AS toilets,
  poster, type_listing, views, content
FROM typed
WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MOTION_VARIANTS_SQL = rf"""
WITH pairs AS (
  SELECT lower(trim(regexp_replace(motion, '{UNICODE_WS}+', ' ', 'g'), ' ')) AS norm_motion, motion,
         count(*) AS n
  FROM raw_motions WHERE motion IS NOT NULL
  GROUP BY ALL
)
SELECT norm_motion, count(*) AS variants, sum(n) AS rows, min(motion) AS sample
FROM pairs GROUP BY norm_motion HAVING count(*) >= 2
"""

COMPETITION_MOTION_LINKS_SQL = rf"""
WITH c AS (
  SELECT id AS competition_id, lower(trim(regexp_replace(motion, '{UNICODE_WS}+', ' ', 'g'), ' ')) AS norm_motion
  FROM ({LOAD_COMPETITION_FEED_SQL})
), m AS (
  SELECT id AS motion_id, lower(trim(regexp_replace(motion, '{UNICODE_WS}+', ' ', 'g'), ' ')) AS norm_motion
  FROM ({BUILD_MOTIONS_SQL})
)
SELECT competition_id, motion_id, c.norm_motion
FROM c JOIN m ON c.norm_motion = m.norm_motion
WHERE c.norm_motion <> ''
"""

# Positioned sentence pieces of the six translated columns.
MOTION_SENTENCES_SQL = rf"""
WITH m AS ({BUILD_MOTIONS_SQL}), texts AS (
  SELECT id, 'motion' AS column_name, 0 AS element, motion AS t FROM m
  UNION ALL SELECT id, 'topic_name', 0, topic_name FROM m
  UNION ALL SELECT id, 'post_type', 0, post_type FROM m
  UNION ALL SELECT id, 'describe', 0, "describe" FROM m
  UNION ALL SELECT id, 'points_for', generate_subscripts(points_for, 1) - 1, unnest(points_for) FROM m
  UNION ALL SELECT id, 'points_against', generate_subscripts(points_against, 1) - 1, unnest(points_against) FROM m
), pieces AS (
  SELECT id, column_name, element, generate_subscripts(string_split(t, '.'), 1) AS k,
         regexp_replace(unnest(string_split(t, '.')), '^{UNICODE_WS}+|{UNICODE_WS}+$', '', 'g') AS sentence
  FROM texts WHERE t IS NOT NULL AND t <> ''
)
SELECT id, column_name, CAST(element AS INTEGER) AS element,
  CAST(row_number() OVER (PARTITION BY id, column_name, element ORDER BY k) - 1 AS INTEGER) AS position, sentence
FROM pieces WHERE sentence <> ''
"""

_TRANSLATABLE = "(SELECT DISTINCT sentence FROM translation_memory WHERE target = 'vi' AND translation IS NOT NULL)"

UNTRANSLATED_SENTENCES_SQL = f"""
SELECT sentence, count(*) AS occurrences
FROM ({MOTION_SENTENCES_SQL})
WHERE sentence NOT IN {_TRANSLATABLE}
GROUP BY sentence
"""

TRANSLATION_MISS_COUNTS_SQL = f"""
WITH s AS (
  SELECT column_name, sentence, sentence NOT IN {_TRANSLATABLE} AS missing FROM ({MOTION_SENTENCES_SQL})
), names(column_name) AS (
  VALUES ('motion'), ('topic_name'), ('post_type'), ('describe'), ('points_for'), ('points_against')
)
SELECT names.column_name,
  count(s.sentence) AS sentences,
  count(s.sentence) FILTER (WHERE s.missing) AS missed,
  count(DISTINCT s.sentence) FILTER (WHERE s.missing) AS distinct_missed
FROM names LEFT JOIN s ON s.column_name = names.column_name
GROUP BY names.column_name
"""

# The Vietnamese motion table: each text translated sentence by sentence through the memory.
TRANSLATE_MOTIONS_SQL = f"""
WITH m AS ({BUILD_MOTIONS_SQL}),
memory AS (
  SELECT sentence, any_value(translation) AS translation FROM translation_memory
  WHERE target = 'vi' AND translation IS NOT NULL GROUP BY sentence
), texts AS (
  SELECT s.id, s.column_name, s.element, string_agg(memory.translation, '. ' ORDER BY s.position) AS txt
  FROM ({MOTION_SENTENCES_SQL}) s JOIN memory USING (sentence)
  GROUP BY s.id, s.column_name, s.element
), elems AS (
  SELECT id, 'points_for' AS col, generate_subscripts(points_for, 1) - 1 AS element FROM m
  UNION ALL SELECT id, 'points_against', generate_subscripts(points_against, 1) - 1 FROM m
), arrays AS (
  SELECT e.id, e.col, list(coalesce(x.txt, '') ORDER BY e.element) AS vals
  FROM elems e LEFT JOIN texts x
    ON x.id IS NOT DISTINCT FROM e.id AND x.column_name = e.col AND x.element = e.element
  GROUP BY e.id, e.col
)
SELECT m.id,
  coalesce((SELECT any_value(txt) FROM texts x
            WHERE x.id IS NOT DISTINCT FROM m.id AND x.column_name = 'motion'), '') AS motion,
  coalesce((SELECT any_value(txt) FROM texts x
            WHERE x.id IS NOT DISTINCT FROM m.id AND x.column_name = 'topic_name'), '') AS topic_name,
  coalesce((SELECT any_value(txt) FROM texts x
            WHERE x.id IS NOT DISTINCT FROM m.id AND x.column_name = 'post_type'), '') AS post_type,
  coalesce((SELECT any_value(txt) FROM texts x
            WHERE x.id IS NOT DISTINCT FROM m.id AND x.column_name = 'describe'), '') AS "describe",
  CASE WHEN m.points_for IS NULL THEN NULL
       ELSE coalesce((SELECT any_value(vals) FROM arrays a
                      WHERE a.id IS NOT DISTINCT FROM m.id AND a.col = 'points_for'), []) END AS points_for,
  CASE WHEN m.points_against IS NULL THEN NULL
       ELSE coalesce((SELECT any_value(vals) FROM arrays a
                      WHERE a.id IS NOT DISTINCT FROM m.id AND a.col = 'points_against'), []) END AS points_against,
  m.bibliography, m.post_date, m.formatted_date, m.posted_on
FROM m
"""

LATEST_TRANSLATED_SQL = f"""
SELECT id, motion, formatted_date FROM ({TRANSLATE_MOTIONS_SQL})
ORDER BY posted_on DESC NULLS LAST, id ASC NULLS LAST
LIMIT 6
"""

SEARCH_TRANSLATED_SQL = f"""
SELECT id, motion FROM ({TRANSLATE_MOTIONS_SQL})
WHERE coalesce(contains(lower(motion), lower('NGƯỜI')), false)
   OR coalesce(contains(lower(topic_name), lower('NGƯỜI')), false)
   OR coalesce(contains(lower(post_type), lower('NGƯỜI')), false)
   OR coalesce(contains(lower("describe"), lower('NGƯỜI')), false)
ORDER BY posted_on DESC NULLS LAST, id ASC NULLS LAST
LIMIT 6
"""

TRANSLATED_BY_ID_SQL = f"""
SELECT id, motion, topic_name, post_type, "describe", formatted_date, points_for, points_against, bibliography
FROM ({TRANSLATE_MOTIONS_SQL})
WHERE id IS NOT NULL AND (id % 7 = 0 OR id = 1)
"""

COMPETITION_BY_ID_SQL = f"""
SELECT id, city, country, infoslide, level, motion, region, round, tournament, coalesce(types, []::VARCHAR[]) AS types
FROM ({LOAD_COMPETITION_FEED_SQL})
WHERE id % 7 = 0 OR id = 0
"""

STREAM_COMPETITION_FEED_SQL = LOAD_COMPETITION_FEED_SQL.replace(
    "SELECT row_number() OVER (ORDER BY page_number, position) AS id,",
    "SELECT page_number, CAST(position AS INTEGER) AS position,",
)

STREAM_UPSERT_LISTINGS_SQL = """
SELECT * FROM raw_listings
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
"""

SEARCH_DISPATCH_SQL = f"""
SELECT 'motion/en/ZOO' AS request, id, motion FROM ({SEARCH_MOTIONS_SQL})
UNION ALL SELECT 'motion/vi/NGƯỜI', id, motion FROM ({SEARCH_TRANSLATED_SQL})
UNION ALL SELECT 'competition/novice', id, motion FROM ({SEARCH_COMPETITIONS_SQL})
UNION ALL SELECT 'motion/en/none', id, motion FROM ({LATEST_MOTIONS_SQL})
UNION ALL SELECT 'motion/vi/none', id, motion FROM ({LATEST_TRANSLATED_SQL})
UNION ALL SELECT 'competition/none', id, motion FROM ({LATEST_COMPETITIONS_SQL})
"""

_CHECKED = ["title", "address", "street", "ward", "district", "city", "rental_price",
            "room_area", "bedrooms", "toilets", "poster", "type_listing", "views"]
_VIEWS_INT = rf"TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(views, '^{UNICODE_WS}+|{UNICODE_WS}+$', '', 'g'), '[+-]?[0-9]+') THEN regexp_replace(views, '^{UNICODE_WS}+|{UNICODE_WS}+$', '', 'g') END AS INTEGER)"

_PROPERTY_COMPLETE = (
    "address IS NOT NULL AND bedrooms IS NOT NULL AND toilets IS NOT NULL AND room_area IS NOT NULL"
    " AND city IS NOT NULL AND district IS NOT NULL AND ward IS NOT NULL AND street IS NOT NULL"
)
_PROPERTY_ID = (
    "'P' || md5(to_json([address, CAST(bedrooms AS VARCHAR), CAST(toilets AS VARCHAR),"
    " CAST(room_area AS VARCHAR), city, district, ward, street]))"
)

LISTING_PROPERTIES_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL})
SELECT DISTINCT {_PROPERTY_ID} AS house_id, address, bedrooms AS num_bedrooms, toilets AS num_toilets,
  room_area, city, district, ward, street
FROM clean WHERE {_PROPERTY_COMPLETE}
"""

ATTACH_PROPERTY_ID_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL})
SELECT seq, post_id, CASE WHEN {_PROPERTY_COMPLETE} THEN {_PROPERTY_ID} END AS house_id FROM clean
"""

LISTING_POSTS_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}), latest AS (
  SELECT *, {_PROPERTY_ID} AS house_id FROM clean WHERE {_PROPERTY_COMPLETE}
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
), typed AS (
  SELECT post_id, {_VIEWS_INT} AS views, type_listing, rental_price, title, poster,
    coalesce(array_to_string(list_filter(content, lambda x: x IS NOT NULL), ' '), '') AS content, house_id
  FROM latest
)
SELECT * FROM typed
WHERE post_id IS NOT NULL AND views IS NOT NULL AND type_listing IS NOT NULL AND rental_price IS NOT NULL
  AND title IS NOT NULL AND poster IS NOT NULL AND content IS NOT NULL AND house_id IS NOT NULL
"""

# Tokens split at each ASCII white-space character (trailing empty pieces dropped; '' gives one), Vietnamese
# stop words removed, and the 1-, 2- and 3-grams of every post.
LISTING_NGRAMS_SQL = rf"""
WITH posts AS ({LISTING_POSTS_SQL}), bodies AS (
  SELECT post_id, content, regexp_replace(lower(content), '[ \t\n\v\f\r]+$', '') AS body FROM posts
), toks AS (
  SELECT post_id,
    CASE WHEN body = '' AND content <> '' THEN []::VARCHAR[]
         ELSE list_filter(regexp_split_to_array(body, '[ \t\n\v\f\r]'),
                          lambda x: NOT list_contains(['và', 'của', 'là', 'có', 'trong', 'với', 'cho', 'các',
                                                       'về', 'tại', 'những', 'một', 'cái', 'đã', 'đến', 'đi'], x))
    END AS tokens
  FROM bodies
)
SELECT post_id, tokens, tokens AS unigrams,
  CASE WHEN len(tokens) >= 2 THEN list_transform(range(1, len(tokens)), lambda i: array_to_string(tokens[i:i + 1], ' '))
       ELSE []::VARCHAR[] END AS bigrams,
  CASE WHEN len(tokens) >= 3 THEN list_transform(range(1, len(tokens) - 1), lambda i: array_to_string(tokens[i:i + 2], ' '))
       ELSE []::VARCHAR[] END AS trigrams
FROM toks
"""

MATCH_AMENITIES_SQL = f"""
WITH ng AS ({LISTING_NGRAMS_SQL}), dict AS (
  SELECT DISTINCT phrase FROM (SELECT unnest(phrases) AS phrase FROM amenity_phrases) WHERE phrase IS NOT NULL
), hits AS (
  SELECT ng.post_id, dict.phrase FROM ng, dict
  WHERE len(list_filter(ng.trigrams, lambda t: contains(t, lower(dict.phrase)))) > 0
)
SELECT ng.post_id,
  coalesce((SELECT list_sort(list(DISTINCT h.phrase)) FROM hits h WHERE h.post_id = ng.post_id), []::VARCHAR[]) AS amenities
FROM ng
"""

NOT_NULL_VIOLATIONS_SQL = (
    f"WITH clean AS ({CLEAN_LISTINGS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT seq, '{c}' AS column_name, post_id FROM clean WHERE {c} IS NULL"
        + (f" OR {_VIEWS_INT} IS NULL" if c == "views" else "")
        for c in _CHECKED
    )
)

MOTION_REVISIONS_SQL = """
SELECT motion, count(*) AS crawls,
  count(DISTINCT "describe") + max(CASE WHEN "describe" IS NULL THEN 1 ELSE 0 END) AS describe_versions,
  count(DISTINCT struct_pack(f := points_for, a := points_against)) AS argument_versions,
  min(seq) AS first_seq, max(seq) AS last_seq,
  min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at
FROM raw_motions
GROUP BY motion
HAVING count(*) >= 2
"""

# A URL in canonical form: scheme and host lower-cased, fragment dropped, query parameters
# sorted by name then value, an empty query dropped.  ``{u}`` is the URL expression.
_CANONICAL_URL = r"""CASE WHEN regexp_full_match({u}, '([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?', 's') THEN
  lower(regexp_extract({u}, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) || ':'
  || CASE WHEN regexp_matches({u}, '^[A-Za-z][A-Za-z0-9+.\-]*://') THEN '//' || lower(regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)) ELSE '' END
  || regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*)?([^?#]*)', 2)
  || CASE WHEN regexp_extract({u}, '^[^?#]*\?([^#]*)', 1) <> '' THEN '?' || array_to_string(list_transform(list_sort(list_transform(string_split(regexp_extract({u}, '^[^?#]*\?([^#]*)', 1), '&'),
        lambda p: struct_pack(n := split_part(p, '=', 1), v := CASE WHEN contains(p, '=') THEN substr(p, strpos(p, '=') + 1) ELSE '' END, t := p))), lambda x: x.t), '&') ELSE '' END
END"""

CRAWL_HISTORY_SQL = f"""
SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status = 200) AS ok,
  count(*) FILTER (WHERE status <> 200) AS failed,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, max(page_id) AS latest_page_id
FROM (SELECT {_CANONICAL_URL.format(u="url")} AS url, page_id, fetched_at, status FROM crawled_pages)
WHERE url IS NOT NULL
GROUP BY url
"""

DUPLICATE_LISTING_KEYS_SQL = """
SELECT post_id, count(*) AS rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM raw_listings
GROUP BY post_id
HAVING count(*) >= 2
"""

REQUIRE_LISTING_FIELDS_SQL = """
SELECT * FROM raw_listings
WHERE district IS NOT NULL AND ward IS NOT NULL AND poster IS NOT NULL
"""

FILL_STREET_FROM_ADDRESS_SQL = """
SELECT * REPLACE (coalesce(street, split_part(address, ',', 1)) AS street) FROM raw_listings
"""

FORWARD_FILL_LISTINGS_SQL = """
SELECT seq, post_id,
  coalesce(bedrooms, last_value(bedrooms IGNORE NULLS) OVER w) AS bedrooms,
  coalesce(toilets, last_value(toilets IGNORE NULLS) OVER w) AS toilets
FROM raw_listings
WINDOW w AS (PARTITION BY post_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DUCKDB_SQL = {
    "upsert_motion_store": UPSERT_MOTION_STORE_SQL,
    "build_motions": BUILD_MOTIONS_SQL,
    "raw_row_count": RAW_ROW_COUNT_SQL,
    "distinct_raw_motions": DISTINCT_RAW_MOTIONS_SQL,
    "latest_motions": LATEST_MOTIONS_SQL,
    "latest_motions_text_order": LATEST_MOTIONS_TEXT_ORDER_SQL,
    "search_motions": SEARCH_MOTIONS_SQL,
    "motions_per_topic": MOTIONS_PER_TOPIC_SQL,
    "motion_by_id": MOTION_BY_ID_SQL,
    "duplicate_motion_ids": DUPLICATE_MOTION_IDS_SQL,
    "duplicate_listing_keys": DUPLICATE_LISTING_KEYS_SQL,
    "clean_listings": CLEAN_LISTINGS_SQL,
    "motion_variants": MOTION_VARIANTS_SQL,
    "motion_revisions": MOTION_REVISIONS_SQL,
    "motion_sentences": MOTION_SENTENCES_SQL,
    "untranslated_sentences": UNTRANSLATED_SENTENCES_SQL,
    "translation_miss_counts": TRANSLATION_MISS_COUNTS_SQL,
    "translate_motions": TRANSLATE_MOTIONS_SQL,
    "refresh_motion_tables": TRANSLATE_MOTIONS_SQL,
    "stream_refresh_motion_tables": TRANSLATE_MOTIONS_SQL,
    "stream_upsert_motions": UPSERT_MOTION_STORE_SQL,
    "latest_translated": LATEST_TRANSLATED_SQL,
    "search_translated": SEARCH_TRANSLATED_SQL,
    "translated_by_id": TRANSLATED_BY_ID_SQL,
    "competition_by_id": COMPETITION_BY_ID_SQL,
    "stream_competition_feed": STREAM_COMPETITION_FEED_SQL,
    "stream_upsert_listings": STREAM_UPSERT_LISTINGS_SQL,
    "search_dispatch": SEARCH_DISPATCH_SQL,
    "competition_motion_links": COMPETITION_MOTION_LINKS_SQL,
    "not_null_violations": NOT_NULL_VIOLATIONS_SQL,
    "listing_properties": LISTING_PROPERTIES_SQL,
    "attach_property_id": ATTACH_PROPERTY_ID_SQL,
    "listing_posts": LISTING_POSTS_SQL,
    "listing_ngrams": LISTING_NGRAMS_SQL,
    "match_amenities": MATCH_AMENITIES_SQL,
    "load_competition_feed": LOAD_COMPETITION_FEED_SQL,
    "latest_competitions": LATEST_COMPETITIONS_SQL,
    "latest_competitions_nulls_first": LATEST_COMPETITIONS_NULLS_FIRST_SQL,
    "search_competitions": SEARCH_COMPETITIONS_SQL,
    "feed_duplicate_records": FEED_DUPLICATE_RECORDS_SQL,
    "require_listing_fields": REQUIRE_LISTING_FIELDS_SQL,
    "fill_street_from_address": FILL_STREET_FROM_ADDRESS_SQL,
    "forward_fill_listings": FORWARD_FILL_LISTINGS_SQL,
}
