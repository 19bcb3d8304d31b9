"""Exact deduplication with compressed radix tries.

Texts are dealt to partitions by length and content hash, and inserted as full byte strings into
radix tries whose edges hold runs of bytes (Patricia tries).  The node at a text's end stores the
owner of the text and its number of copies.  Each task first merges the copies of its own input
rows, so a text that fills a third of the table is shuffled once per task, not once per row.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import small_batches, stored

TRIE_BYTES = 32 << 20
# Whole rows are held beside the trie of their texts.
ROW_BYTES = 12 << 20


class Node:
    __slots__ = ("edge", "children", "owner")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.owner: tuple | None = None  # id, all rows, and where to find the owner's row


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """Length of the longest common prefix of ``edge`` and ``text[at:]``."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A radix trie of byte strings with the owner of each; ``largest`` ids own, or the smallest."""

    def __init__(self, largest: bool):
        self.root, self.size, self.largest = Node(b""), 0, largest

    def insert(self, text: bytes, owner: int | None, rows: int = 1, place: tuple | None = None) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.edge) + 200
            elif not text.startswith(child.edge, at):
                cut = _shared(child.edge, text, at)
                upper = node.children[text[at]] = Node(child.edge[:cut])
                child.edge = child.edge[cut:]
                upper.children[child.edge[0]] = child
                self.size += 200
                child = upper
            node, at = child, at + len(child.edge)
        node.owner = self._merged(node.owner, (owner, rows, place))
        self.size += 200 if node is self.root else 0

    def _merged(self, a: tuple | None, b: tuple) -> tuple:
        if a is None:
            return b
        first = b[0] is None or (a[0] is not None and (a[0] == b[0] or (a[0] > b[0]) == self.largest))
        owner, _, place = a if first else b
        return owner, a[1] + b[1], place

    def spill(self, keep: int = 0) -> Iterator[tuple[bytes, tuple]]:
        """Hand out whole subtrees, and free them, until at most ``keep`` bytes are held."""
        while self.root.children and (not keep or self.size > keep):
            _, subtree = self.root.children.popitem()
            waiting = [(b"", subtree)]
            while waiting:
                above, node = waiting.pop()
                text = above + node.edge
                self.size -= len(node.edge) + 200
                if node.owner:
                    yield text, node.owner
                waiting += ((text, child) for child in node.children.values())
        if not keep:
            if self.root.owner:
                yield b"", self.root.owner
            self.root, self.size = Node(b""), 0


PARTIAL = "text binary, owner long, group_size long"
OWNERS = "text_sha256 string, owner long, group_size long"


def _batch(rows: list[tuple], first: pa.DataType, names: str) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), [first, pa.int64(), pa.int64()])]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in names.split(", ")])


def _batched(found: Iterator[tuple[bytes, tuple]], digest: bool) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for text, owner in found:
        rows.append(((hashlib.sha256(text).hexdigest() if digest else text), *owner[:2]))
        held += 100 if digest else len(text)
        if held > 8 << 20:
            yield _batch(rows, pa.string() if digest else pa.binary(), OWNERS if digest else PARTIAL)
            rows, held = [], 0
    if rows:
        yield _batch(rows, pa.string() if digest else pa.binary(), OWNERS if digest else PARTIAL)


def text_owners(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", largest: bool = False
) -> DataFrame:
    """One row per distinct text: its SHA-256, its owner and its number of rows."""

    def merge_own_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(largest)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                trie.insert(text.as_py(), doc_id.as_py())
                if trie.size > TRIE_BYTES:
                    yield from _batched(trie.spill(TRIE_BYTES // 2), False)
        yield from _batched(trie.spill(), False)

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, before = Trie(largest), None
        for batch in batches:
            for *key, text, owner, rows in zip(*batch.columns):
                key = [k.as_py() for k in key]
                # Rows come sorted by length and hash: when these change, no held text can recur.
                if key != before and trie.size > TRIE_BYTES:
                    yield from _batched(trie.spill(), True)
                trie.insert(text.as_py(), owner.as_py(), rows.as_py())
                before = key
        yield from _batched(trie.spill(), True)

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    partial = docs.select(F.col(id_column).cast("long"), text).mapInArrow(merge_own_rows, PARTIAL)
    keyed = partial.select(F.length("text").alias("n"), F.xxhash64("text").alias("h"), "*")
    return keyed.repartition("n", "h").sortWithinPartitions("n", "h").mapInArrow(merge_all, OWNERS)


def _digest(text_column: str):
    return F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256)


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", largest: bool = False
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    Texts are equal when their bytes are equal; a null text counts as empty.  The smallest id of
    equal texts stays, or the ``largest``.  A row without an id stays only when no equal text has
    an id.  Repeated rows count each time, and all rows with the id that stays are marked as kept.
    Other columns are ignored; an empty table gives no rows.
    """
    owners = stored(text_owners(docs, id_column, text_column, largest).filter("group_size > 1"), "text-owners")
    rows = docs.select(F.col(id_column).alias("doc_id"), _digest(text_column).alias("text_sha256"))
    joined = rows.join(owners, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("owner"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def distinct_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", largest: bool = False
) -> DataFrame:
    """``docs`` with one row for each distinct text; all columns are kept.

    The rules are those of ``exact_duplicates``, and of repeated rows one stays.  Whole rows move
    once, and only one of each text and task.
    """
    id_at, text_at = docs.columns.index(id_column), docs.columns.index(text_column)

    def first_rows(batches: Iterator[pa.RecordBatch], sorted_rows: bool) -> Iterator[pa.RecordBatch]:
        trie, held, size, before = Trie(largest), [], 0, None

        def owners() -> Iterator[pa.RecordBatch]:
            places = sorted(owner[2] for _, owner in trie.spill())
            for number, group in itertools.groupby(places, key=lambda p: p[0]):
                yield held[number].take(pa.array([row for _, row in group]))

        for batch in small_batches(batches, 256):
            held.append(batch)
            size += batch.nbytes
            rows, lengths, hashes = batch.columns
            texts = rows.field(text_at).cast(pa.binary())
            for i, (doc_id, text, *key) in enumerate(zip(rows.field(id_at), texts, lengths, hashes)):
                # Sorted rows may only go when the length or hash changes, others at any time.
                if size > ROW_BYTES and (not sorted_rows or key != before):
                    yield from owners()
                    held, size = [batch], 0
                trie.insert(text.as_py() or b"", doc_id.as_py(), place=(len(held) - 1, i))
                before = key
        yield from owners()

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("row"), F.length(text).alias("n"), F.xxhash64(text).alias("h"))
    once_per_task = keyed.mapInArrow(lambda batches: first_rows(batches, False), keyed.schema)
    dealt = once_per_task.repartition("n", "h").sortWithinPartitions("n", "h")
    return dealt.mapInArrow(lambda batches: first_rows(batches, True), keyed.schema).select("row.*")
