"""What each stage of the corpus pipeline keeps of a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from rostrum.llm.common import stored


def test_each_stage_keeps_what_it_should(spark, odd_documents, no_documents):
    docs = odd_documents
    texts = dict(odd_documents.select("doc_id", "text").collect())
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), f"test-{name}")
        if name != "pack":
            assert docs.columns == odd_documents.columns
        kept[name] = docs.collect()
    languages = {r.doc_id: r.lang for r in kept["language"]}
    with_letters = {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}
    assert set(languages) == with_letters and set(languages.values()) <= {"en", "fr"}
    exact = [r.text for r in kept["exact_copies"]]
    assert len(exact) == len(set(exact)) == len({r.text for r in kept["language"]})
    near = {r.doc_id for r in kept["near_copies"]}
    assert near <= {r.doc_id for r in kept["exact_copies"]} and len(near) == len(kept["near_copies"])
    assert {r.source for r in kept["mix"]} == {r.source for r in kept["near_copies"]}
    packed = {r.doc_id for r in kept["pack"]}
    assert packed == {r.doc_id for r in kept["mix"]}
    empty = no_documents
    for name, stage in corpus_pipeline.STAGES:
        empty = stored(stage(spark, empty, ""), f"test-empty-{name}")
        assert empty.count() == 0
