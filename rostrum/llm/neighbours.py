"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled to at most unit length and get one more coordinate that makes them exactly unit
long, so the largest inner product is the smallest distance.  In each of several tables a vector's
bucket is the tuple of its rounded random projections.  A query visits buckets in the order in which
they are likely to hold near vectors: by the squared distance from the query's own projections to
the bucket's walls.  It stops in each table when the buckets visited hold enough vectors.  All
candidates of all tables are ranked by their exact inner product.

How many vectors are enough is measured: a bounded sample of the queries is compared with every
vector, and the visits reach as far as it takes to find the wanted share of the sample's true
neighbours.  The number of buckets does not grow with the table: every bucket that a query visits
gives it candidates to shuffle, so smaller buckets would make these grow with the square of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rostrum.llm.common import stored

NEIGHBOURS = 20
TABLES = 6
HASHES = 4
WIDTH = 1.5
# Rounded projections are clipped to this many values, which bounds the number of buckets.
STEPS = 5
RECALL = 0.95
MEASURED_QUERIES = 256
CHUNK = 8192
QUERY_BLOCK = 512
ROWS = 2048


class Hashing:
    """Random projections and the occupied buckets, sorted, with their numbers of vectors."""

    def __init__(self, dimensions: int, longest: float, tables: int, hashes: int, width: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.longest, self.tables, self.hashes = longest, tables, hashes
        self.projections = rng.standard_normal((dimensions + 1, tables * hashes)) / width
        self.shifts = rng.random(tables * hashes)
        self.buckets = self.counts = np.empty(0, np.int64)

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Projections (rows x tables x hashes), in units of a bucket's width."""
        norms = np.linalg.norm(vectors, axis=1)
        scale = norms if query else np.full(len(vectors), self.longest)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        places = np.column_stack([vectors / scale[:, None], last]) @ self.projections + self.shifts
        return places.reshape(len(vectors), self.tables, self.hashes)

    def own_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket numbers (rows x tables)."""
        steps = np.clip(np.floor(self.places(vectors, False)).astype(np.int64) + STEPS // 2, 0, STEPS - 1)
        return steps @ STEPS ** np.arange(self.hashes) + np.arange(self.tables) * STEPS**self.hashes

    def orders(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each table and query, the buckets in order of visit and the number of vectors before each."""
        places = self.places(queries, True)
        for table in range(self.tables):
            mine = self.buckets // STEPS**self.hashes == table
            buckets, counts = self.buckets[mine], self.counts[mine]
            walls = buckets[:, None] // STEPS ** np.arange(self.hashes) % STEPS - STEPS // 2
            away = np.zeros((len(queries), len(buckets)))
            for h in range(self.hashes):
                below = walls[None, :, h] - places[:, table, h, None]
                # The outermost steps also hold what lies beyond them.
                above = np.where(walls[None, :, h] == STEPS - 1 - STEPS // 2, 0, -below - 1)
                below = np.where(walls[None, :, h] == -(STEPS // 2), 0, below)
                away += np.maximum(0, np.maximum(below, above)) ** 2
            order = np.argsort(away, axis=1, kind="stable")
            yield buckets[order], np.cumsum(counts[order], axis=1) - counts[order]

    def visits(self, queries: np.ndarray, enough: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each table, the query numbers and the buckets that they visit."""
        for buckets, before in self.orders(queries):
            query, rank = np.nonzero(before < enough / self.tables)
            yield query, buckets[query, rank]

    def enough_for(self, recall: float, queries: np.ndarray, query: np.ndarray, near: np.ndarray) -> int:
        """How many vectors to visit so that the share ``recall`` of true neighbours is found.

        Row i of ``near`` holds the buckets, one for each table, of a true neighbour of ``queries[query[i]]``.
        """
        first = np.full(len(near), np.iinfo(np.int64).max)
        for table, (buckets, before) in enumerate(self.orders(queries)):
            for q in range(len(queries)):
                mine = np.flatnonzero(query == q)
                by_bucket = np.argsort(buckets[q])
                place = by_bucket[np.searchsorted(buckets[q], near[mine, table], sorter=by_bucket)]
                first[mine] = np.minimum(first[mine], before[q, place])
        return self.tables * (int(np.sort(first)[int(np.ceil(recall * len(first))) - 1]) + 1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column) -> DataFrame:
    """``(vec_id, is_query, norm, vector)`` without null, zero and non-finite vectors."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = vectors.filter(vector.isNotNull() & F.col(id_column).isNotNull() & finite)
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), is_query.alias("is_query"), norm.alias("norm"), vector.alias("vector"))
    return rows.filter("norm > 0")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = NEIGHBOURS,
    tables: int = TABLES,
    hashes: int = HASHES,
    width: float = WIDTH,
    recall: float = RECALL,
    visited_vectors: int | None = None,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest found for each row that ``is_query`` marks.

    ``score`` is the inner product in double precision; equal scores rank the smaller id first.  A
    query visits as many vectors as finding the share ``recall`` of the true neighbours takes, measured
    on a sample of the queries, or about ``visited_vectors`` when that is given.  The less the vectors
    cluster, the more that is.  ``hashes`` projections make up a bucket.

    Vectors that are null, zero or hold null or non-finite components take no part, neither do rows
    without an id nor vectors of another length than the most common one.  Rows that share an id
    count as one candidate, with its best score, and never as their own neighbour.  Other columns are
    ignored; an empty table gives no rows.
    """
    usable = stored(usable_vectors(vectors, id_column, vector_column, is_query), "vectors")
    dimensions = usable.agg(F.mode(F.size("vector"), True)).first()[0]
    usable = usable.filter(F.size("vector") == F.lit(dimensions or 0))
    longest = usable.agg(F.max("norm")).first()[0] or 1.0
    single = isinstance(usable.schema["vector"].dataType.elementType, FloatType)
    kind = np.dtype("<f4" if single else "<f8")

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)

    def filled(hashing: Hashing) -> Hashing:
        def occupied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found, counts = np.unique(hashing.own_buckets(matrix(batch.column(0))), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["bucket", "vectors"])

        # At most tables * STEPS ** hashes rows, whatever the number of vectors.
        sizes = usable.select("vector").mapInArrow(occupied, "bucket long, vectors long").groupBy("bucket").sum("vectors")
        sizes = np.array(sorted(tuple(r) for r in sizes.collect()), np.int64).reshape(-1, 2)
        hashing.buckets, hashing.counts = sizes[:, 0], sizes[:, 1]
        return hashing

    def measured(hashing: Hashing, asked: list[Row]) -> int:
        """How many vectors the queries ``asked`` have to visit."""
        if not asked:
            return 1
        ids, queries = np.array([r.vec_id for r in asked]), np.array([r.vector for r in asked], np.float64)

        def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(at, CHUNK)
                    own, rows = part.column(0).to_numpy(), matrix(part.column(1))
                    found = nearest(ids, queries, own, rows, neighbours)
                    by_id = np.argsort(own)
                    row = by_id[np.searchsorted(own, found.column(1).to_numpy(), sorter=by_id)]
                    buckets = pa.array(list(hashing.own_buckets(rows)[row]), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*found.columns, buckets], ["query_id", "vec_id", "score", "buckets"])

        schema = "query_id long, vec_id long, score double, buckets array<long>"
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        near = usable.select("vec_id", "vector").mapInArrow(compare_all, schema).withColumn("rank", F.row_number().over(order))
        near = near.filter(F.col("rank") <= neighbours).select("query_id", "buckets").collect()
        if not near:
            return 1
        number = {query_id: i for i, query_id in enumerate(ids.tolist())}
        return hashing.enough_for(recall, queries, np.array([number[r.query_id] for r in near]), np.array([r.buckets for r in near]))

    hashing = filled(Hashing(dimensions or 0, longest, tables, hashes, width))
    if visited_vectors is None:
        asked = usable.filter("is_query").dropDuplicates(["vec_id"]).select("vec_id", "vector")
        visited_vectors = measured(hashing, asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).collect())
    # Each table alone then gives a query as many others as are wanted, or all there are.
    visited_vectors = max(visited_vectors, tables * (neighbours + 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each vector and table, and one for each query and chunk that it visits."""
        chunks = -(-hashing.counts // CHUNK)
        first = np.concatenate([[0], np.cumsum(chunks)])
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, asked = part.column(0).to_numpy(), np.flatnonzero(part.column(1).to_numpy(zero_copy_only=False))
                rows = matrix(part.column(2))
                for bucket in hashing.own_buckets(rows).T:
                    place = np.searchsorted(hashing.buckets, bucket)
                    yield dealt(first[place] + ids % chunks[place], 0, ids, rows)
                if not len(asked):
                    continue
                for query, bucket in hashing.visits(rows[asked], visited_vectors):
                    place = np.searchsorted(hashing.buckets, bucket)
                    times = chunks[place]
                    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    row = asked[np.repeat(query, times)]
                    cell = np.repeat(first[place], times) + within
                    for a in range(0, len(row), 16 * ROWS):
                        some = row[a : a + 16 * ROWS]
                        yield dealt(cell[a : a + 16 * ROWS], 1, ids[some], rows[some])

    def dealt(cell: np.ndarray, is_query: int, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        raw = rows.astype(kind)
        values = pa.FixedSizeBinaryArray.from_buffers(pa.binary(raw.shape[1] * kind.itemsize), len(raw), [None, pa.py_buffer(raw.tobytes())])
        columns = [pa.array(cell), pa.array(np.full(len(ids), is_query, np.int32)), pa.array(ids), values.cast(pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["cell", "asks", "vec_id", "raw"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within a cell the vectors come first, then the queries, which are taken in blocks."""
        current, held_ids, held = None, [], []
        for batch in batches:
            cells, asks, ids = (batch.column(i).to_numpy() for i in range(3))
            rows = np.frombuffer(b"".join(batch.column(3).to_pylist()), kind).reshape(len(ids), -1).astype(np.float64)
            edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(ids)]):
                if a == b:
                    continue
                if cells[a] != current:
                    current, held_ids, held = cells[a], [], []
                if not asks[a]:
                    held_ids.append(ids[a:b])
                    held.append(rows[a:b])
                    continue
                if len(held) > 1:
                    held_ids, held = [np.concatenate(held_ids)], [np.concatenate(held)]
                for at in range(a, b if held else a, QUERY_BLOCK):
                    end = min(b, at + QUERY_BLOCK)
                    yield nearest(ids[at:end], rows[at:end], held_ids[0], held[0], neighbours)

    plan = usable.select("vec_id", "is_query", "vector").mapInArrow(deal, "cell long, asks int, vec_id long, raw binary")
    found = plan.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` rows with the largest inner product for each query, other than the query itself."""
    products = queries @ rows.T
    products[query_ids[:, None] == ids[None, :]] = -np.inf
    out = []
    if len(ids) > most:
        limits = np.partition(products, len(ids) - most, axis=1)[:, len(ids) - most]
    else:
        limits = np.full(len(queries), -np.inf)
    for query_id, query, product, limit in zip(query_ids, queries, products, limits):
        # A little below the limit, so that rounding does not decide between equal vectors.
        near = np.flatnonzero((product >= limit - 1e-9 * (1 + abs(limit)) if limit > -np.inf else product > limit))
        scores = (rows[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -scores))[:most]
        out.append((np.full(len(order), query_id), ids[near][order], scores[order]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
