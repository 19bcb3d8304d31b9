"""Searches over written tables, and dictionaries and orderings of unusual shape."""

from __future__ import annotations

from pyspark.sql import functions as F
from rostrum.operators.tagging import match_phrases
from rostrum.plans import search_api
from rostrum.plans.competitions import competition_rows
from rostrum.plans.motions import DETAIL_COLUMNS, motions_table, vietnamese_table
from rostrum.session import fresh_dir
from rostrum.sources.sinks import StoredParts, read_table, upsert, write_append, write_overwrite


def test_written_tables_answer_like_the_raw_records(spark, odd):
    tables = fresh_dir(spark, "serving")
    english = motions_table(spark, odd)
    write_overwrite(english, f"{tables}/motions")
    write_overwrite(vietnamese_table(spark, odd), f"{tables}/motions_vi")
    write_overwrite(competition_rows(spark, odd), f"{tables}/competitions")
    for lang, kind in (("en", "motion"), ("vi", "motion"), ("vi", "competition")):
        for keyword in (None, "a"):
            stored = search_api.stored_search(spark, tables, keyword, lang, kind)
            assert stored.collect() == search_api.search_endpoint(spark, odd, keyword, lang, kind).collect()
            assert all("raw_motions" not in f and "feed_pages" not in f for f in stored.inputFiles())
    ids = [r.id for r in english.select("id").filter("id is not null").limit(3).collect()]
    found = search_api.stored_details(spark, tables, [*ids, -5], "en")
    assert found.columns == DETAIL_COLUMNS and {r.id for r in found.collect()} == set(ids)


def test_large_dictionaries_match_by_a_join(spark):
    texts = {1: "Căn hộ có máy lạnh riêng", 2: "máy lạnh", 3: "wi-fi  free 𝒳y z", 4: "", 5: "a b c d"}
    rows = spark.createDataFrame([(k, t.lower().split(" ")) for k, t in texts.items()], "id long, tokens array<string>")
    rows = rows.unionByName(spark.createDataFrame([(6, None)], rows.schema))
    phrases = ["Máy Lạnh", "máy lạnh", "ạnh riê", "fi  free", "𝒳y", "b", "a b c d", "a b c", "", None, "z", "zz"]
    made_up = spark.range(60_000).select(F.concat(F.lit("phrase "), "id").alias("phrase"))
    dictionary = spark.createDataFrame([(p,) for p in phrases], "phrase string").unionByName(made_up)
    found = {r.id: r.phrases for r in match_phrases(rows, dictionary, "id").collect()}
    assert found == {
        1: ["", "Máy Lạnh", "máy lạnh", "ạnh riê"], 2: [], 3: ["", "fi  free", "z", "𝒳y"], 4: [],
        5: ["", "a b c", "b"], 6: [],
    }
    small = dictionary.filter(~F.col("phrase").startswith("phrase "))
    assert {r.id: r.phrases for r in match_phrases(rows, small, "id").collect()} == found


def test_a_merge_writes_only_the_buckets_it_touches(spark):
    table = fresh_dir(spark, "merged")
    rows = lambda first, last, seq: spark.range(first, last).select(F.col("id").alias("k"), F.lit(seq).alias("seq"))
    assert upsert(spark, rows(0, 1000, 1), table, ["k"], "seq").count() == 1000
    before = StoredParts(spark, table).by_bucket
    upsert(spark, rows(7, 8, 2), table, ["k"], "seq")
    after = StoredParts(spark, table).by_bucket
    assert len(before) == 32 and sum(before[b] != after[b] for b in before) == 1
    # Older rows lose, no rows change nothing, and appended rows take part in the next merge.
    upsert(spark, rows(7, 9, 0), table, ["k"], "seq")
    upsert(spark, rows(0, 0, 9), table, ["k"], "seq")
    write_append(rows(1000, 1002, 1), table)
    assert read_table(spark, table).count() == 1002
    for seq in range(3, 64, 10):
        upsert(spark, rows(1001, 1002, seq), table, ["k"], "seq")
    found = {r.k: r.seq for r in read_table(spark, table).collect()}
    assert found == {k: 2 if k == 7 else 63 if k == 1001 else 1 for k in range(1002)}
