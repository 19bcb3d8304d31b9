"""The dashboard reports against plain counting over the tables that they summarise."""

from __future__ import annotations

import datetime
import random
import statistics
from collections import defaultdict

import pytest

from rostrum.plans import competitions, listings, reports
from rostrum.sources.tables import read_input


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_debate_types(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    records = set()
    for row in competitions.competitions_table(spark, base).collect():
        values = row.asDict()
        values.pop("id")
        records.add(tuple(tuple(v) if isinstance(v, list) else v for v in values.values()))
    names = competitions.RECORD_COLUMN_NAMES
    groups = defaultdict(list)
    for record in records:
        r = dict(zip(names, record))
        year = r["date"].year if r["date"] else None
        for group in (("all", None, None), ("year", year, None), ("region", year, r["region"])):
            groups[group].append(r)
    expected = {}
    for group, members in groups.items():
        for kind in {t for r in members for t in r["types"] or () if t is not None}:
            having = [r for r in members if kind in (r["types"] or ())]
            tournaments = {r["tournament"] for r in having} - {None}
            expected[(*group, kind)] = (len(having), len(tournaments), len(having) / len(members))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.debate_type_report(spark, base).collect()}
    assert found == expected and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rents(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cleaned = listings.cleaned_once(spark, base)
    homes = {r.house_id: r for r in listings.properties_from(cleaned).collect()}
    groups = defaultdict(list)
    for post in listings.posts_from(cleaned).collect():
        home = homes[post.house_id]
        city, district = (" ".join(x.lower().split()) for x in (home.city, home.district))
        full = ("bedrooms", city, district, home.num_bedrooms)
        for group in (("all", None, None, None), ("city", city, None, None), ("district", city, district, None), full):
            groups[group].append((post.house_id, post.rental_price, home.room_area))
    found = {tuple(r)[:4]: r for r in reports.rental_market_report(spark, base).collect()}
    assert set(found) == set(groups) and groups
    for group, members in groups.items():
        ids, prices, areas = zip(*members)
        row = found[group]
        assert (row.posts, row.properties, row.median_rent) == (len(ids), len(set(ids)), statistics.median(prices))
        assert row.rent_per_m2 == (pytest.approx(sum(prices) / sum(areas)) if sum(areas) else None)


def _rents(posts, having):
    """{(city, bedrooms, amenity): (with, without, median with, median without)} by plain listing."""
    groups = defaultdict(list)
    for post_id, city, bedrooms, price in posts:
        groups[city, bedrooms].append((post_id, price))
    expected = {}
    for group, members in groups.items():
        for amenity in {a for p, _ in members for a in having[p]}:
            inside = [price for p, price in members if amenity in having[p]]
            outside = [price for p, price in members if amenity not in having[p]]
            medians = statistics.median(inside), statistics.median(outside) if outside else None
            expected[(*group, amenity)] = (len(inside), len(outside), *medians)
    return expected


def test_rents_with_and_without_an_amenity(spark):
    rng = random.Random(5)
    posts = [(f"p{i}", rng.choice("aab"), rng.randrange(4), rng.randrange(12)) for i in range(400)]
    # "x" is in every home with three bedrooms, so none there is without it.
    having = {p[0]: {a for a, share in zip("uvwx", (0.02, 0.5, 0.9, 0.1)) if rng.random() < share} for p in posts}
    for p in posts:
        having[p[0]] |= {"x"} if p[2] == 3 else set()
    found = reports.rents_by_amenity(
        spark.createDataFrame(posts, "post_id string, city string, num_bedrooms int, rental_price long"),
        spark.createDataFrame([(p, a) for p, tags in having.items() for a in tags], "post_id string, amenity_name string"),
    )
    expected = _rents(posts, having)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    assert any(row[1] == 0 for row in expected.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amenity_rents(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cleaned = listings.cleaned_once(spark, base)
    homes = {r.house_id: (" ".join(r.city.lower().split()), r.num_bedrooms) for r in listings.properties_from(cleaned).collect()}
    posts = [(r.post_id, *homes[r.house_id], r.rental_price) for r in listings.posts_from(cleaned).collect()]
    having = defaultdict(set)
    for r in listings.post_amenities(spark, base).collect():
        having[r.post_id].add(r.amenity_name)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.amenity_rent_report(spark, base).collect()}
    assert found == _rents(posts, having) and found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tournaments(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    first = {}
    for row in competitions.competitions_table(spark, base).orderBy("id").collect():
        values = row.asDict()
        record_id = values.pop("id")
        first.setdefault(repr(values), (record_id, values))
    groups = defaultdict(list)
    for record_id, values in first.values():
        if values["tournament"] is not None:
            groups[values["tournament"]].append((record_id, values))
    expected = {}
    for name, members in groups.items():
        dates = [v["date"] for _, v in members if v["date"]]
        kept = lambda c: sorted({v[c] for _, v in members} - {None})
        inner = lambda c: sorted({x for _, v in members for x in v[c] or ()} - {None})
        ordered = sorted(members, key=lambda m: (m[1]["date"] is None, m[1]["date"] or datetime.datetime.min, m[0]))
        expected[name] = (
            min(dates, default=None), max(dates, default=None), kept("city"), kept("country"), kept("round"),
            inner("types"), inner("adjudicators"), [i for i, _ in ordered],
        )
    found = {r.tournament: tuple(r)[1:] for r in competitions.build_tournaments(spark, base).collect()}
    assert found == expected and expected
