"""The report of a merged batch, against the plain rule on every record."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rostrum.plans import motions
from rostrum.schemas import RAW_MOTIONS
from rostrum.session import fresh_dir
from rostrum.sources.sinks import read_table, snapshots

START = dt.datetime(2024, 1, 1)


def _winners(rows):
    best = {}
    for row in rows:
        if row.motion not in best or row.seq > best[row.motion].seq:
            best[row.motion] = row
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_reports_changes_and_replays_change_nothing(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    store = fresh_dir(spark, "batch-store")
    rows = motions.raw_motions(spark, base).collect()
    old = _winners(r for r in rows if r.crawled_at < START)
    expected = Counter()
    for motion, new in _winners(r for r in rows if r.crawled_at >= START).items():
        before = old.get(motion)
        differing = [c for c in sorted(new.asDict()) if c not in ("seq", "crawled_at") and before and before[c] != new[c]]
        stale = before is not None and before.seq > new.seq
        change = "inserted" if before is None else "stale" if stale else "updated" if differing else "unchanged"
        columns = tuple(differing) if change == "updated" else ()
        expected[motion, change, columns, before and before.seq, before.seq if stale else new.seq] += 1
    found = motions.apply_motion_batch(spark, base, store).collect()
    assert Counter((r.motion, r.change, tuple(r.changed_columns), r.old_seq, r.stored_seq) for r in found) == expected
    want = motions.motion_store_of(spark, base)
    stored = read_table(spark, store, RAW_MOTIONS).select(*want.columns)
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
    written = snapshots(spark, store)
    late = motions.raw_motions(spark, base).filter("crawled_at >= '2024-01-01'")
    again = motions.merge_motion_batch(late, store).collect()
    assert {r.change for r in again} <= {"unchanged", "stale"} and snapshots(spark, store) == written
