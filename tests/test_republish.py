"""After a backfill only the motions that gain from it are renewed, and the table equals a full run."""

from __future__ import annotations

import pytest

from rostrum.plans import motions
from rostrum.schemas import MOTIONS
from rostrum.session import fresh_dir
from rostrum.sources.sinks import read_table, snapshots
from rostrum.sources.tables import read_input


def _sentences(row):
    texts = [row.motion, row.topic_name, row.post_type, row.describe, *(row.points_for or []), *(row.points_against or [])]
    return {piece.strip() for text in texts for piece in (text or "").split(".")} - {""}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_republished_table_equals_a_full_run(spark, data_root, folder):
    base, tables = f"{data_root}/{folder}", fresh_dir(spark, "republish-test")
    found = motions.republish_after_backfill(spark, base, tables)
    english = motions.motions_table(spark, base)
    known = {
        r.sentence
        for r in read_input(spark, base, "translation_memory").collect()
        if r.target == "vi" and r.translation is not None
    }
    gains = {r.id: len(_sentences(r) - known) for r in english.collect()}
    assert {r.id: r.new_sentences for r in found.collect()} == {i: n for i, n in gains.items() if n}

    memory = motions.translation_backfill(spark, base)
    want = motions.translated_motions(english, memory).select(*MOTIONS.fieldNames()).checkpoint()
    published = read_table(spark, f"{tables}/motions_vi", MOTIONS)
    assert published.exceptAll(want).isEmpty() and want.exceptAll(published).isEmpty()
    assert found.select(*want.columns).exceptAll(want).isEmpty()

    before = snapshots(spark, f"{tables}/motions_vi")
    assert motions.republish_translations(english, memory, tables).isEmpty()
    assert snapshots(spark, f"{tables}/motions_vi") == before
