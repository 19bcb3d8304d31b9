"""Each query that has DuckDB SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from rostrum.plans import competitions, listings, motions, search_api
from rostrum.plans.duckdb_sql import DUCKDB_SQL
from rostrum.streaming import jobs as streams

TABLES = ["raw_motions", "raw_listings", "translation_memory", "feed_pages", "crawled_pages", "amenity_phrases"]
QUERIES = {
    "upsert_motion_store": motions.motion_store_of,
    "build_motions": motions.motions_table,
    "raw_row_count": motions.raw_row_count,
    "distinct_raw_motions": motions.distinct_raw_motions,
    "latest_motions": motions.latest_motions,
    "latest_motions_text_order": motions.latest_motions_text_order,
    "search_motions": motions.search_motions,
    "motions_per_topic": motions.motions_per_topic,
    "motion_by_id": motions.motion_by_id,
    "duplicate_motion_ids": motions.duplicate_motion_ids,
    "duplicate_listing_keys": listings.duplicate_listing_keys,
    "require_listing_fields": listings.require_listing_fields,
    "fill_street_from_address": listings.fill_street_from_address,
    "forward_fill_listings": listings.forward_fill_listings,
    "clean_listings": listings.clean_listings,
    "motion_variants": motions.motion_variants,
    "motion_revisions": motions.motion_revisions,
    "motion_sentences": motions.motion_sentences,
    "untranslated_sentences": motions.untranslated_sentences,
    "translation_miss_counts": motions.translation_miss_counts,
    "translate_motions": motions.translate_motions,
    "refresh_motion_tables": motions.refresh_motion_tables,
    "stream_refresh_motion_tables": streams.stream_refresh_motion_tables,
    "stream_upsert_motions": streams.stream_upsert_motions,
    "latest_translated": motions.latest_translated,
    "search_translated": motions.search_translated,
    "translated_by_id": motions.translated_by_id,
    "competition_by_id": competitions.competition_by_id,
    "stream_competition_feed": streams.stream_competition_feed,
    "stream_upsert_listings": streams.stream_upsert_listings,
    "search_dispatch": search_api.search_dispatch,
    "competition_motion_links": competitions.competition_motion_links,
    "not_null_violations": listings.not_null_violations,
    "listing_properties": listings.listing_properties,
    "attach_property_id": listings.attach_property_id,
    "listing_posts": listings.listing_posts,
    "listing_ngrams": listings.listing_ngrams,
    "match_amenities": listings.match_amenities,
    "load_competition_feed": competitions.competitions_table,
    "latest_competitions": competitions.latest_competitions,
    "latest_competitions_nulls_first": competitions.latest_competitions_nulls_first,
    "search_competitions": competitions.search_competitions,
    "feed_duplicate_records": competitions.feed_duplicate_records,
}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    got = QUERIES[name](spark, base)
    expected = duck(base, DUCKDB_SQL[name])
    assert _rows([tuple(r) for r in got.collect()]) == _rows(expected)
