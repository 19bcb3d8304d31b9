"""The trie of conversation beginnings, with totals over every subtree.

A node stands for a sequence of turns that one or more conversations begin with.  Its subtree totals
(leaves, and tokens saved by keeping shared beginnings once) come from time-forward processing: nodes
are sorted by level, the deepest first, and each sends its totals ahead to its parent through a
priority queue.  Every message is there when its parent's turn comes, so one pass over the sorted
nodes is enough, and the queue writes to a file what it can't hold in memory.

The trie is cut below the nodes that many conversations share.  Each subtree below the cut belongs to
few conversations and is a shard that one task can process.  The totals of the shards' roots then go
to the few crowded nodes above the cut, which a last pass treats in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import stored

ROOT = bytes(16)
CROWDED_NODES = 4096
QUEUE_MESSAGES = 200_000
IDS_PER_RUN = 65_536
BATCH = 20_000


class SpillingQueue:
    """A priority queue that keeps at most ``most`` items in memory, the rest in sorted runs on disk.

    Runs are unnamed temporary files of the task, gone when it ends.  An item is a tuple; no two items
    may be equal in the fields that come before one that can't be compared.
    """

    def __init__(self, most: int = QUEUE_MESSAGES):
        self.most = most
        self.heap: list[tuple] = []
        self.heads: list[tuple[tuple, int]] = []  # first item of each run, and the run's number
        self.runs: list[Iterator[tuple]] = []

    @staticmethod
    def _run(items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for item in items:
                pickle.dump(item, file, pickle.HIGHEST_PROTOCOL)
            count = len(items)
            del items
            file.seek(0)
            yield ()
            for _ in range(count):
                yield pickle.load(file)

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.most:
            # The smallest items are needed first and stay.
            self.heap.sort()
            keep = self.most // 2
            run = self._run(self.heap[keep:])
            next(run)
            del self.heap[keep:]
            self.runs.append(run)
            heapq.heappush(self.heads, (next(run), len(self.runs) - 1))

    def first(self) -> tuple | None:
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            return self.heads[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if not self.heads or (self.heap and self.heap[0] < self.heads[0][0]):
            return heapq.heappop(self.heap)
        item, number = self.heads[0]
        following = next(self.runs[number], None)
        if following is None:
            heapq.heappop(self.heads)
        else:
            heapq.heapreplace(self.heads, (following, number))
        return item


PATHS = "conv_id long, depth long, node binary, parent binary, chars long, ends boolean"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, node, parent, chars, ends)``: the nodes that each conversation passes.

    A node's name is a hash of its turns in order.  Only hashes of the turns are shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.select("conv_id", F.lit(1).alias("level"), "turn", F.unhex(turn).alias("digest"), F.length(text).cast("long").alias("chars"))
    # The root comes first in each conversation, also in one without turns.
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("level"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("chars"))
    names = [x.split()[0] for x in PATHS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for conv_id, digest, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if last:
                    rows.append((*last, digest is None))
                    if len(rows) >= BATCH:
                        yield table()
                        rows = []
                if digest is None:
                    last = (conv_id, 0, ROOT, None, 0)
                else:
                    _, depth, node, _, _ = last
                    last = (conv_id, depth + 1, hashlib.sha256(node + digest).digest()[:16], node, chars)
        if last:
            rows.append((*last, True))
            yield table()

    ordered = rows.unionByName(roots).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "level", F.asc_nulls_first("turn"), "digest")
    return ordered.select(F.col("conv_id").cast("long"), "digest", "chars").mapInArrow(run, PATHS)


NODE = "shard binary, depth long, node binary, parent binary, conv_id long, n_convs long, saved long, children long, leaves long"
TOTALS = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long"
)


def subtree_totals(nodes: DataFrame, queue_messages: int = QUEUE_MESSAGES) -> DataFrame:
    """One time-forward pass over the nodes of each partition, sorted by shard and from the deepest level up.

    ``children``, ``leaves`` and ``saved`` hold what a node already has.  A node's row comes out when its
    parent is reached, with the parent's ``conv_id``; the rows of shard roots have none.
    """
    names = [x.split()[0] for x in TOTALS.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, rows = SpillingQueue(queue_messages), []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        def passed_by(key: tuple) -> Iterator[tuple]:
            """Messages to nodes before ``key``, which were not in this shard."""
            while (waiting := queue.first()) and waiting[:3] < key:
                yield queue.pop()

        for batch in batches:
            for shard, depth, node, parent, conv_id, n_convs, saved, children, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                key = (shard, -depth, node)
                for _, _, above, below, *rest in passed_by(key):
                    rows.append((below, above, rest[0], rest[1], None, *rest[2:]))
                while (waiting := queue.first()) and waiting[:3] == key:
                    _, _, _, below, child, level, members, n_children, n_leaves, tokens = queue.pop()
                    rows.append((below, node, child, level, conv_id, members, n_children, n_leaves, tokens))
                    children, leaves, saved = children + 1, leaves + n_leaves, saved + tokens
                totals = (node, conv_id, depth, n_convs, children, leaves or 1, saved)
                if parent is None:
                    rows.append((node, None, conv_id, depth, None, *totals[3:]))
                else:
                    queue.push((shard, 1 - depth, parent, *totals))
                if len(rows) >= BATCH:
                    yield table()
                    rows = []
        while queue.first():
            _, _, above, below, *rest = queue.pop()
            rows.append((below, above, rest[0], rest[1], None, *rest[2:]))
            if len(rows) >= BATCH:
                yield table()
                rows = []
        if rows:
            yield table()

    ordered = nodes.sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.select(*[x.split()[0] for x in NODE.split(", ")]).mapInArrow(run, TOTALS)


def ending_conversations(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a hash of the ids, ascending and joined by commas, that end at each node.

    A node where very many conversations end is written as runs of ids by many tasks; only the runs
    are then hashed in order.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, node, ids = [], None, []
        for batch in batches:
            for name, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (name != node or len(ids) >= IDS_PER_RUN):
                    rows.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                    if len(rows) >= BATCH or len(rows[-1][2]) > BATCH:
                        yield pa.RecordBatch.from_pylist([dict(zip(("node", "first", "ids"), r)) for r in rows], schema)
                        rows = []
                node = name
                ids.append(conv_id)
        if ids:
            rows.append((node, ids[0], ",".join(map(str, ids))))
            yield pa.RecordBatch.from_pylist([dict(zip(("node", "first", "ids"), r)) for r in rows], schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, node, digest = [], None, None
        for batch in batches:
            for name, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    rows.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "ends_sha256"])
                rows = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    schema = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    ends = paths.filter("ends").select("node", "conv_id").repartitionByRange("node", "conv_id")
    written = ends.sortWithinPartitions("node", "conv_id").mapInArrow(runs, "node binary, first long, ids string")
    dealt = written.repartition("node").sortWithinPartitions("node", "first")
    return dealt.select("node", "ids").mapInArrow(digests, "node binary, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    crowded_nodes: int = CROWDED_NODES,
    queue_messages: int = QUEUE_MESSAGES,
) -> DataFrame:
    """One row per distinct beginning of the conversations ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns; together
    they name a node.  ``parent_conv_id`` is the parent's ``conv_id``, null for the root.  ``n_convs``
    counts conversations, ``n_children`` children and ``n_leaves`` the childless nodes of the subtree.
    ``saved_tokens`` adds up, over the subtree, the characters of each node's last text times the
    conversations beyond the first that share it.  ``ends_sha256`` covers the ids of the conversations
    that end at the node.  At most ``crowded_nodes`` nodes lie above the shards.

    Null turn numbers come first; turns with equal numbers follow by a hash of role and text, and
    repeated rows are repeated turns.  Null roles and texts count as empty.  ``conversations(conv_id)``
    adds ids that may have no turns.  Rows with a null ``conv_id`` are left out, other columns ignored;
    empty tables give no rows.
    """
    turns = turns.filter(F.col("conv_id").isNotNull())
    if conversations is not None:
        conversations = conversations.filter(F.col("conv_id").isNotNull())
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    members = paths.groupBy("node").agg(
        F.any_value("depth").alias("depth"),
        F.any_value("parent").alias("parent"),
        F.any_value("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
    )
    nodes = stored(members.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")
    # More than `few` conversations pass fewer than crowded_nodes nodes, since each passage is a row.
    few = -(-paths.count() // crowded_nodes)
    crowded = nodes.filter(F.col("n_convs") > few)
    # A conversation leaves the crowded nodes once, at the root of the shard that holds its last node.
    inner = paths.join(F.broadcast(crowded.select("node")), "node", "left_anti")
    shards = inner.groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    start = [F.lit(0).cast("long").alias("children"), F.lit(0).cast("long").alias("leaves")]
    sharded = nodes.filter(F.col("n_convs") <= few).join(shards, "conv_id").select("*", *start)
    below = stored(subtree_totals(sharded.repartition("shard"), queue_messages), "shard-totals")
    # Every node but the trie's root has a parent, so a shard's root is a row without the parent's conversation.
    arrived = below.filter("parent_conv_id IS NULL AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("more")
    )
    above = crowded.join(arrived, "node", "left").select(
        F.lit(b"").alias("shard"),
        *("depth", "node", "parent", "conv_id", "n_convs"),
        (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("children", "leaves")),
    )
    top = subtree_totals(above.repartition(1), queue_messages)
    owners = crowded.select(F.col("node").alias("parent"), F.col("conv_id").alias("owner"))
    below = below.join(F.broadcast(owners), "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "owner"))
    found = below.drop("owner").unionByName(top).join(ending_conversations(paths), "node", "left")
    return found.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
