"""Property tests on generated rows: the distributed operators agree with sequential Python."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rostrum.operators.dedup import latest_per_key
from rostrum.operators.keys import with_serial_id

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "é"]))
values = st.one_of(st.none(), st.integers(-5, 5))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, values), min_size=0, max_size=40), parts=st.integers(1, 6))
def test_latest_per_key_is_sequential_last_write(spark, rows, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int").repartition(parts)
    got = {r.k: (r.seq, r.v) for r in latest_per_key(df, ["k"], "seq").collect()}
    want = {}
    for seq, k, v in data:
        want[k] = (seq, v)
    assert got == want
    # Merging the result again with any subset of the input changes nothing (idempotent upsert).
    again = latest_per_key(latest_per_key(df, ["k"], "seq").unionByName(df.limit(len(data) // 2)), ["k"], "seq")
    assert {r.k: (r.seq, r.v) for r in again.collect()} == want


@SETTINGS
@given(n=st.integers(0, 300), parts=st.integers(1, 9), start=st.integers(0, 1000))
def test_serial_ids_follow_the_order(spark, n, parts, start):
    df = spark.range(0, n).select(((F.col("id") * 37) % max(n, 1)).alias("k"), F.col("id").alias("j"))
    df = df.repartition(parts)
    got = sorted((r.k, r.j, r.sid) for r in with_serial_id(df, ["k", "j"], "sid", start).collect())
    assert [sid for *_, sid in got] == list(range(start, start + n))


text = st.text(alphabet=string.ascii_letters + " .\t\n?é", max_size=40)


url_part = st.text(alphabet="abAB=&?#/.:", max_size=12)
