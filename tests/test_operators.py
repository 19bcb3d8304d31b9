"""Edge cases of the operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rostrum.functions.text import (
    capitalize_words,
    first_integer,
    parse_post_date,
    format_display_date,
    remove_words,
    scaled_amount,
    split_sentences,
    trim_spaces,
)
from rostrum.operators.dedup import latest_per_key
from rostrum.operators.keys import with_serial_id
from rostrum.operators.search import keyword_filter, newest_first
from rostrum.operators.tagging import ngrams, phrases_in_trigrams, remove_stop_words, tokenize
from rostrum.operators.translate import translate_rows
from rostrum.plans.competitions import explode_records, parse_feed_timestamp, parse_pages, pages_before_first_empty


def test_latest_per_key_keeps_last_record_and_null_key(spark):
    df = spark.createDataFrame(
        [(1, "Ban cars", "x"), (2, "Ban cars", None), (3, " Ban cars", "y"), (4, None, "a"), (5, None, "b")],
        "seq long, motion string, describe string",
    )
    rows = {(r.motion, r.seq, r.describe) for r in latest_per_key(df, ["motion"], "seq").collect()}
    assert rows == {("Ban cars", 2, None), (" Ban cars", 3, "y"), (None, 5, "b")}


def test_text_cleaning(spark):
    df = spark.createDataFrame(
        [("\n a \n ", "\n Mar  04,\n2021 "), ("x", "Mar 4, 2021"), ("y", "Feb 30, 2020"),
         ("z", "January 05, 2020"), (None, None), ("w", "2021-03-04")],
        "s string, d string",
    )
    out = df.select(trim_spaces(F.col("s")).alias("t"), format_display_date(parse_post_date(F.col("d"))).alias("f"))
    rows = out.collect()
    assert rows[0].t == "\n a \n"
    assert [r.f for r in rows] == ["04-03-2021", "04-03-2021", None, None, None, None]


def test_sentence_split_matches_python(spark):
    texts = ["It costs 3.5 now.. Why? Yes.", "...", "", " a . b ", "no stop"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(split_sentences(F.col("t")).alias("s")).collect()]
    expected = [[p.strip() for p in t.split(".") if p.strip()] for t in texts]
    assert got == expected


def test_translation_keeps_order_length_and_nulls(spark):
    rows = spark.createDataFrame(
        [
            (1, "A. B. C.", ["A.", "", None], None),
            (2, None, [], ["A"]),
            (3, "...", None, ["C. A"]),
        ],
        "id long, motion string, points_for array<string>, points_against array<string>",
    )
    memory = spark.createDataFrame(
        [("vi", "A", "a"), ("vi", "C", "c"), ("vi", "C", "c"), ("vi", "B", None), ("en", "B", "b")],
        "target string, sentence string, translation string",
    )
    out = translate_rows(rows, memory, text_cols=["motion"], array_cols=["points_for", "points_against"])
    got = {r.id: (r.motion, r.points_for, r.points_against) for r in out.collect()}
    assert got[1] == ("a. c", ["a", "", ""], None)
    assert got[2] == ("", [], ["a"])
    assert got[3] == ("", None, ["c. a"])


def test_texts_meet_their_rows_without_moving_again(spark):
    rows = spark.createDataFrame(
        [(None, "A. B", ["A"], "x"), (0, "C", [None, "C"], "y"), (5, "B", None, "z")],
        "id long, motion string, points_for array<string>, post_date string",
    )
    memory = spark.createDataFrame([("vi", "A", "a"), ("vi", "C", "c")], "target string, sentence string, translation string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = translate_rows(rows, memory, text_cols=["motion"], array_cols=["points_for"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        found = {tuple(map(str, r)) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {("None", "a", "['a']", "x"), ("0", "c", "['', 'c']", "y"), ("5", "", "None", "z")}
    # Sentences, memory, found translations and rows move once each.
    assert plan.count("Exchange hashpartitioning") == 4


def test_search_filters_and_order(spark):
    df = spark.createDataFrame(
        [(1, "ABC", None, dt.date(2020, 1, 1)), (2, "ĐƯỜNG", None, None), (3, None, "a_c", dt.date(2024, 1, 1)),
         (4, None, None, dt.date(2025, 1, 1))],
        "id long, motion string, describe string, posted_on date",
    )
    hits = df.filter(keyword_filter(["motion", "describe"], "a_c")).collect()
    assert [r.id for r in hits] == [3]
    assert [r.id for r in df.filter(keyword_filter(["motion"], "đường")).collect()] == [2]
    assert [r.id for r in df.filter(keyword_filter(["motion"], "duong")).collect()] == []
    assert [r.id for r in df.filter(keyword_filter(["motion", "describe"], "")).collect()] == [1, 2, 3]
    assert [r.id for r in newest_first(df, "posted_on").collect()] == [4, 3, 1, 2]


def test_serial_ids_are_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    ids = sorted((r.k, r.id) for r in with_serial_id(df, ["k"], "id", 5).collect())
    assert [i for _, i in ids] == list(range(5, 1005))


def test_listing_number_extraction(spark):
    df = spark.createDataFrame([("2 rooms, 35 m",), ("3,5 Triệu",), ("ask",), (None,)], "s string")
    out = df.select(first_integer(F.col("s")).alias("n"), scaled_amount(F.col("s")).alias("p")).collect()
    assert [r.n for r in out] == [2, 3, None, None]
    assert [r.p for r in out] == [2_000_000, 3_000_000, None, None]
    words = spark.createDataFrame([("Quận 7",), ("  lê   LỢI ",), ("",), (None,)], "s string")
    got = words.select(
        remove_words(F.col("s"), ["Quận", "Huyện"]).alias("r"), capitalize_words(F.col("s")).alias("c")
    ).collect()
    assert [r.r for r in got][0] == " 7"
    assert [r.c for r in got] == ["Quận 7", "Lê Lợi", "", None]


def test_tokens_ngrams_and_dictionary(spark):
    df = spark.createDataFrame(
        [("A  b ",), ("phòng có wifi và thang máy",), ("wifi mạnh",), ("nhà có sân rộng đẹp",), ("",), (" \t ",)], "t string"
    )
    phrases = F.array(*[F.lit(p) for p in ["wifi", "thang máy", "có sân", "Thang Máy"]])
    toks = df.select(remove_stop_words(tokenize(F.col("t"))).alias("tk"))
    out = toks.select(
        "tk", ngrams(F.col("tk"), 2).alias("bi"), phrases_in_trigrams(F.col("tk"), phrases).alias("found")
    ).collect()
    assert out[0].tk == ["a", "", "b"]
    assert out[0].bi == ["a ", " b"]
    assert out[1].found == ["Thang Máy", "thang máy", "wifi"]
    assert out[2].found == []
    assert out[3].found == []
    assert out[4].tk == [""] and out[4].bi == []
    assert out[5].tk == [] and out[5].bi == []


def test_feed_stops_at_first_empty_page_and_keeps_key_semantics(spark):
    body = '{{"motions": {}}}'
    recs = lambda n: "[" + ",".join(['{"Motion": "m", "Date": "2021-03-04T23:00:00+07:00"}'] * n) + "]"
    pages = spark.createDataFrame(
        [(1, body.format(recs(12))), (2, body.format(recs(5))), (3, body.format("[]")), (4, body.format(recs(12)))],
        "page_number long, body string",
    )
    kept = pages_before_first_empty(parse_pages(pages))
    assert sorted(r.page_number for r in kept.select("page_number").collect()) == [1, 2]
    odd = spark.createDataFrame(
        [(1, '{"motions": [{}, {"Types": null}, {"city": "x", "Date": "TBA"}, {"Date": "2021-03-04"}]}')],
        "page_number long, body string",
    )
    rows = explode_records(parse_pages(odd)).orderBy("position").collect()
    assert rows[0].types == [] and rows[1].types is None and rows[2].city is None
    assert rows[2].date is None and rows[3].date == dt.datetime(2021, 3, 4)
    ts = spark.createDataFrame([("2021-03-04T23:00:00+07:00",), ("31/02/2021",), ("",)], "d string")
    assert [r.t for r in ts.select(parse_feed_timestamp(F.col("d")).alias("t")).collect()] == [
        dt.datetime(2021, 3, 4, 23, 0), None, None
    ]


def test_translation_can_keep_missing_sentences(spark):
    rows = spark.createDataFrame([(1, "A. B. C.")], "id long, motion string")
    memory = spark.createDataFrame([("vi", "A", "a"), ("vi", "C", "c")], "target string, sentence string, translation string")
    out = translate_rows(rows, memory, text_cols=["motion"], array_cols=[], on_missing="keep").collect()
    assert out[0].motion == "a. B. c"


def test_wildcard_search_and_dictionary_table(spark):
    from rostrum.operators.tagging import dictionary_table

    df = spark.createDataFrame([(1, "ABC"), (2, "a_c"), (3, None)], "id long, motion string")
    assert [r.id for r in df.filter(keyword_filter(["motion"], "a_c", wildcards=True)).collect()] == [1, 2]
    assert [r.id for r in df.filter(keyword_filter(["motion"], "a_c")).collect()] == [2]
    table = dictionary_table(spark, {"Tiện ích": ["wifi", "thang máy"]}).collect()
    assert [(r.category, r.phrases) for r in table] == [("Tiện ích", ["wifi", "thang máy"])]


def test_malformed_feed_page_fails_the_load(spark):
    import pytest

    # A made-up broken page body for the test.
    pages = spark.createDataFrame([(1, '{"motions": [{"Motion": "m"}]}'), (2, '{"motions": [')], "page_number long, body string")
    with pytest.raises(Exception):
        explode_records(pages_before_first_empty(parse_pages(pages))).collect()


def test_document_reader_json_lines(spark):
    import tempfile
    from pathlib import Path

    from rostrum.schemas import RAW_MOTIONS
    from rostrum.sources.tables import read_documents

    folder = Path(tempfile.mkdtemp(prefix="docs-"))
    # Made-up records for the test.
    (folder / "part.json").write_text('{"seq": 1, "motion": "m", "points_for": ["a"]}\n{"seq": 2}\n', encoding="utf-8")
    rows = read_documents(spark, str(folder), RAW_MOTIONS, fmt="json").orderBy("seq").collect()
    assert [(r.seq, r.motion, r.points_for) for r in rows] == [(1, "m", ["a"]), (2, None, None)]


def _serialise(el) -> str:
    out = ""
    for c in el.children:
        out += c if isinstance(c, str) else f"<{c.tag}>{_serialise(c)}</{c.tag}>"
    return out


def test_attach_entity_id_matches_nulls_and_arrays(spark):
    from rostrum.operators.keys import attach_entity_id

    rows = spark.createDataFrame(
        [(1, "a", None, ["x"]), (2, "b", "w", ["x", "y"]), (3, "c", "w", ["y", "x"])],
        "seq long, addr string, ward string, tags array<string>",
    )
    entities = spark.createDataFrame(
        [("P1", "a", None, ["x"]), ("P2", "b", "w", ["x", "y"])], "house_id string, addr string, ward string, tags array<string>"
    )
    got = {r.seq: r.house_id for r in attach_entity_id(rows, entities, ["addr", "ward", "tags"], "house_id").collect()}
    assert got == {1: "P1", 2: "P2", 3: None}
