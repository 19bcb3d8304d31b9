"""Inputs that break the usual form: feed bodies, links, comments, and rows that break a check."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rostrum.operators.translate import lookup_sentences, memory_lookup
from rostrum.plans.competitions import feed_records, parse_feed_timestamp
from rostrum.session import list_dirs
from rostrum.sources.sinks import read_table, upsert, write_append

GOOD = '{"motions": [{"Motion": "a"}, {"Motion": "b"}]}'


def _feed(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies, 1)), "page_number long, body string")


@pytest.mark.parametrize(
    "body",
    ["", "  ", "{'motions': []}", '{"motions": [', GOOD + " x", GOOD + "]", GOOD + "}", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "],[" + GOOD],
)
def test_malformed_feed_body_fails_the_load(spark, body):
    # A failure inside the subquery that finds the last page arrives as the JVM's own error.
    with pytest.raises((PySparkException, Py4JJavaError), match="Not one JSON value|[Mm]alformed"):
        feed_records(_feed(spark, GOOD, body, GOOD)).collect()


@pytest.mark.parametrize("body", ["null", "{}", '{"motions": null}', ' {"motions": [], "total": 3}\n'])
def test_page_without_motions_ends_the_feed(spark, body):
    assert [r.motion for r in feed_records(_feed(spark, GOOD, body, GOOD)).collect()] == ["a", "b"]


def test_only_whole_dates_are_read(spark):
    rows = [("2021-03-04", True), ("2021-03-04T10:00Z", True), ("2021-03-04\n", False), ("2021-03-04Z", False)]
    read = spark.createDataFrame(rows, "d string, ok boolean").select(parse_feed_timestamp(F.col("d")).isNotNull(), "ok")
    assert all(found == ok for found, ok in read.collect())


# From the examples of RFC 3986, section 5.4, and references that are no valid URI.
REFERENCES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "#s": "http://a/b/c/d;p?q#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/",
    "..": "http://a/b/", "../../../g": "http://a/g", "./g/.": "http://a/b/c/g/", "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x", "//a[b/c": "http://a[b/c", "b?": "http://a/b/c/b?",
}


# A made-up page in the site's layout.
PAGE = """
<div class="col-12 col-md-7 order-0"><ul class="breadcrumbs"><li><a href="/">Home</a></li><li><a>Animals</a></li></ul>
<div><p>Zoos &amp; parks<!-- note --> today</p><p>More</p></div></div>
<h1 class="blog-post__title">Ban<!-- x --> zoos</h1>
<div class="blog-post__type text-regal-blue">Motion</div><div class="blog-post__date">Mar 04, 2021</div>
<div id="accordion-3"><div class="accordion__item"><div class="accordion__head"><h4>For<!-- y --> it</h4></div></div></div>
<div id="accordion-5"><div class="accordion__item"><div class="accordion__head"><h4>Against</h4></div></div></div>
<div class="bibliography"><div class="bibliography__text"><p>Book</p></div></div>
<div class="card-horizontal__container"><a href="//x[y/z">bad</a></div>
<div class="card-horizontal__container"><a href="../motions/b">good</a></div>
"""


def test_tables_on_the_default_file_system_keep_their_rows(spark, tmp_path):
    """Paths without a scheme belong to the default file system, here a view that maps /store."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    before = hadoop.get("fs.defaultFS")
    hadoop.set("fs.viewfs.mounttable.tables.link./store", f"file://{tmp_path}")
    spark.conf.set("fs.viewfs.mounttable.tables.link./store", f"file://{tmp_path}")
    hadoop.set("fs.defaultFS", "viewfs://tables/")
    spark.conf.set("fs.defaultFS", "viewfs://tables/")
    try:
        make = lambda *rows: spark.createDataFrame(rows, "k long, seq long")
        upsert(spark, make((1, 1), (2, 1)), "/store/kept", ["k"], "seq")
        upsert(spark, make((3, 2)), "/store/kept", ["k"], "seq")
        assert {r.k for r in read_table(spark, "/store/kept").collect()} == {1, 2, 3}
        write_append(make((1, 1)), "/store/added")
        write_append(make((2, 1)), "/store/added")
        assert {r.k for r in read_table(spark, "/store/added").collect()} == {1, 2}
        assert list_dirs(spark, "/store") == ["added", "kept"]
    finally:
        hadoop.set("fs.defaultFS", before)
        spark.conf.unset("fs.defaultFS")


def test_join_on_a_very_common_sentence_is_split(spark):
    memory = spark.range(2000).select(F.lit("vi").alias("target"), F.concat(F.lit("s"), "id").alias("sentence"), F.lit("t").alias("translation"))
    common = F.when(F.col("id") % 3 > 0, F.lit("s1")).otherwise(F.concat(F.lit("s"), F.col("id") % 2000))
    sentences = spark.range(0, 300_000, 1, 8).select(common.alias("sentence"), F.sha2(F.col("id").cast("string"), 512).alias("pad"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = lookup_sentences(sentences, memory_lookup(memory))
        assert len(joined.collect()) == 300_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
