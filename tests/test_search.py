"""The search endpoint against plain-Python searches over the plain-Python tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rostrum.plans import motions, search_api

FOLDERS = ["sf0.01", "odd"]
MOTION_FIELDS = ["motion", "topic_name", "post_type", "describe"]
COMPETITION_FIELDS = ["motion", "infoslide", "country", "city", "level", "region", "round"]


def top6(rows, date_key, keyword=None, fields=()):
    if keyword is not None:
        rows = [r for r in rows if any(r[f] is not None and keyword.lower() in r[f].lower() for f in fields)]
    dated = sorted((r for r in rows if r[date_key] is not None), key=lambda r: (-_ord(r[date_key]), _id(r)))
    undated = sorted((r for r in rows if r[date_key] is None), key=_id)
    return [(r["id"], r["motion"]) for r in (dated + undated)[:6]]


def _id(r):
    return r["id"] if r["id"] is not None else 2**63


def _ord(v):
    if isinstance(v, dt.datetime):
        return v.timestamp()
    return v.toordinal()


def test_single_requests_match_dispatch(spark, sf001):
    both = {}
    for r in search_api.search_dispatch(spark, sf001).collect():
        both.setdefault(r.request, set()).add((r.id, r.motion))
    single = {
        "motion/en/ZOO": search_api.search_endpoint(spark, sf001, "ZOO", "en"),
        "motion/vi/none": search_api.search_endpoint(spark, sf001, None, "vi"),
        "competition/novice": search_api.search_endpoint(spark, sf001, "novice", "en", "competition"),
    }
    for request, df in single.items():
        assert {(r.id, r.motion) for r in df.collect()} == both.get(request, set())


def test_translated_by_id_equals_lookup_in_full_table(spark, sf001):
    full = motions.vietnamese_table(spark, sf001)
    ids = {r.id for r in full.select("id").collect() if r.id is not None and (r.id % 7 == 0 or r.id == 1)}
    def frozen(rows):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}

    want = frozen(full.filter(full.id.isin(list(ids))).select(*motions.DETAIL_COLUMNS).collect())
    assert frozen(motions.translated_by_id(spark, sf001).collect()) == want
