"""Chat examples by exact round trips, nearest neighbours by recall against all pairs."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from rostrum.llm import chat, components, neighbours

# Made-up turns that imitate the template's own marks.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\u2060|im_end|>", "<\u2060\u2060/s>", "<<SYS>>", ""]


def test_conversations_read_back_exactly(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate([*TRICKY, None])]
    rows += [(2, 0, "user\\n\nodd", "a"), (2, 1, None, "b"), (3, None, "assistant", "x"), (3, None, "assistant", "x")]
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(rows, schema).withColumn("piece", F.lit("clash"))
    formatted = chat.format_turns(turns)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conv_id in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        loss = "".join(t for r, t in mine if r == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(mine) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    examples = chat.example_texts(formatted, chat.reply_examples(formatted)).collect()
    assert len(examples) == 5
    for example in examples:
        assert example.text.endswith(chat.END) and len(example.text) == example.loss_end + len(chat.END)
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0
    one = chat.reply_examples(formatted).filter("conv_id = 1 and position = 2")
    trained = {r.conv_id: r.loss_sha256 for r in chat.conversation_digests(formatted, one).collect()}
    assert trained == {i: hashlib.sha256(TRICKY[1].encode() if i == 1 else b"").hexdigest() for i in (1, 2, 3)}


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 16)).astype(np.float32)
    points[1000:1400] = points[1000]
    rows = [(i, [float(x) for x in p], 0) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    table = _vectors(spark, rows + [(5000 + 20 * i, v, 0) for i, v in enumerate(odd)])
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, visited_vectors=4000).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20)) and found.vec_id.max() < 3000
    exact = points.astype(float)
    hits = 0
    for query, group in found.sort_values("rank").groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        assert np.allclose(group.score, scores[group.vec_id], rtol=0, atol=1e-12)
        assert list(group["rank"]) == list(range(1, 21))
        assert list(zip(-group.score, group.vec_id)) == sorted(zip(-group.score, group.vec_id))
        scores[query] = -np.inf
        hits += len(set(group.vec_id) & set(np.lexsort((np.arange(3000), -scores))[:20]))
    assert hits / len(found) >= 0.9


def test_recall_holds_on_a_large_table_without_clusters(spark):
    vector = F.array(*(F.randn(i).cast("float") for i in range(64)))
    table = neighbours.stored(spark.range(0, 120_000, 1, 8).select(F.col("id").alias("vec_id"), vector.alias("embedding")), "random")
    points = np.array([r.embedding for r in table.orderBy("vec_id").collect()], np.float32)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 400 == 0).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(group.vec_id) & set(np.argpartition(-scores, 20)[:20]))
    assert len(found) == 300 * 20 and hits / len(found) >= 0.9


def test_few_and_no_vectors(spark):
    few = _vectors(spark, [(0, [1.0, 0.0], 0), (20, [1.0, 1.0], 0), (3, [0.0, 2.0], 0)])
    found = neighbours.nearest_neighbours(few, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == {(0, 1, 20, 1.0), (0, 2, 3, 0.0), (20, 1, 3, 2.0), (20, 2, 0, 1.0)}
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 150), (150, 170)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 if i <= 50 else 100 if i < 130 else 150 for i in [*range(51), *range(100, 130), 150, 170, 200]}
