"""Many searches at once: against one search after another, and through the written index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rostrum.operators.search import search
from rostrum.operators.text_index import character_runs, search_many
from rostrum.plans import search_api


def test_each_keyword_is_answered_as_if_it_were_alone(spark):
    words = ["Zoo", "zoos ban", "ÅÉ", "a.b", "𝒳y", "ban  the", "", None, "x" * 50, "naïve\nban"]
    day = lambda i: dt.date(2020, 1, 1 + i % 28) if i % 5 else None
    rows = [(i if i != 7 else None, words[i % 10], words[i * 3 % 7], day(i)) for i in range(60)]
    table = spark.createDataFrame(rows, "id long, motion string, topic string, posted_on date")
    keywords = ["zoo", "ZOO", "o", "an", "b", "ban  the", "𝒳", "𝒳y", "åé", ".", "a.b", "\n", "zzz", "zoos bane", "xxxx", "", None, "zoo"]
    asked = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    found = search_many(table, character_runs(table, ["motion", "topic"]), asked, ["motion", "topic"], "posted_on").collect()
    expected = set()
    for keyword in {k for k in keywords if k}:
        hits = search(table, ["motion", "topic"], keyword, "posted_on").collect()
        expected |= {(keyword, rank, r.id, r.motion) for rank, r in enumerate(hits, 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_stored_searches_equal_the_service(spark, odd):
    found = search_api.answer_stored_searches(spark, odd).collect()
    assert {r.source for r in found} == set(search_api.REQUEST_SOURCES)
    by_request = {}
    for r in found:
        by_request.setdefault((r.source, r.keyword), []).append((r["rank"], r.id, r.motion))
    for source in search_api.REQUEST_SOURCES:
        kind, lang, _, _ = search_api.REQUEST_SOURCES[source]
        for keyword in sorted(k for s, k in by_request if s == source)[::7][:3]:
            alone = search_api.search_endpoint(spark, odd, keyword, lang, kind).collect()
            assert sorted(by_request[source, keyword]) == [(rank, r.id, r.motion) for rank, r in enumerate(alone, 1)]


def test_keywords_never_meet_rows_without_a_join_key(spark):
    table = spark.range(10).select("id", F.lit("abc").alias("motion"), F.lit(None).cast("date").alias("posted_on"))
    found = search_many(table, character_runs(table, ["motion"]), spark.createDataFrame([("bc",)], "keyword string"), ["motion"], "posted_on")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and plan.count("Join Inner, ") == plan.count("Join Inner")


def test_few_keywords_leave_the_index_where_it_is(spark, tmp_path):
    table = spark.range(3000).select(
        "id", F.concat(F.lit("Zoo "), F.sha2(F.col("id").cast("string"), 512)).alias("motion"), F.lit(None).cast("date").alias("posted_on")
    )
    table.write.parquet(f"{tmp_path}/table")
    character_runs(table, ["motion"]).write.parquet(f"{tmp_path}/runs")
    table, index = spark.read.parquet(f"{tmp_path}/table"), spark.read.parquet(f"{tmp_path}/runs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # The table is larger than what may be sent to all, its few distinct keywords are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        found = search_many(table, index, table.select(F.left("motion", F.lit(3)).alias("keyword")), ["motion"], "posted_on")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(run#" not in plan
    assert [(r["rank"], r.id) for r in found.orderBy("rank").collect()] == [(i + 1, i) for i in range(6)]
