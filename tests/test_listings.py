"""The listing jobs against plain-Python versions, and the integrity rules of their tables."""

from __future__ import annotations

import collections

import pytest

from rostrum.plans import listings

FOLDERS = ["sf0.01", "odd"]
CLEAN = ["seq", "post_id", "title", "address", "street", "ward", "district", "city", "rental_price",
         "room_area", "bedrooms", "toilets", "poster", "type_listing", "views", "content"]


def _t(r, cols):
    return tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_schema_integrity(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    bridge = listings.load_listing_schema(spark, base).collect()
    assert all(None not in tuple(r) for r in bridge)
    assert len({(r.post_id, r.amenity_id) for r in bridge}) == len(bridge)
    assert listings.orphan_rows(spark, base).count() == 0
