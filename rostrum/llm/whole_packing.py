"""Packing of whole documents into as few training sequences as possible, by sum of squares.

Only documents longer than a sequence are cut: into whole sequences, and a first piece with the rest.
Pieces shorter than a sequence are dealt evenly to groups of about ``GROUP_PIECES``, and each group is
packed by itself.  A piece goes to the open sequence, or opens one, so that the sum over all gaps of
(number of open sequences with that gap) squared becomes smallest.  That keeps the gaps varied, so
that nearly every sequence gets filled to the last token.

The sequences still open at the end would be wasted space.  So the shortest pieces of a group wait,
and then the open sequences are taken apart and their pieces and the short ones are packed again,
the longest first, each where it leaves the smallest gap.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import stored
from rostrum.llm.packing import text_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 8192
WAITING_SHARE = 0.05
BATCH = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, number long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def sum_of_squares(lengths: list[int], capacity: int) -> tuple[list[list[int]], list[list[int]]]:
    """Full and open sequences, as lists of positions in ``lengths``, after placing each in turn.

    Equal sums go to the smallest gap that is large enough.
    """
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones don't count
    waiting: dict[int, list[list[int]]] = {}
    full = []
    for i, length in enumerate(lengths):
        # Change of the sum when a sequence with gap g, from `length` on, gets the piece.
        change = 2 * (gaps[: capacity - length + 1] - gaps[length:]) + 2
        change[0] = 1 - 2 * gaps[length]
        change[gaps[length:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        left = capacity - length
        if change[best] <= (2 * gaps[left] + 1 if left else 0):
            sequence, left = waiting[length + best].pop(), best
            gaps[length + best] -= 1
        else:
            sequence = []
        sequence.append(i)
        if left:
            gaps[left] += 1
            waiting.setdefault(left, []).append(sequence)
        else:
            full.append(sequence)
    return full, [s for group in waiting.values() for s in group]


def best_fit(lengths: list[int], positions: list[int], capacity: int) -> list[list[int]]:
    """Sequences of ``positions``, the longest first, each in the sequence with the smallest gap that holds it."""
    opened: list[tuple[int, int]] = []  # (gap, sequence)
    sequences: list[list[int]] = []
    for i in sorted(positions, key=lambda p: (-lengths[p], p)):
        at = bisect.bisect_left(opened, (lengths[i],))
        gap, number = opened.pop(at) if at < len(opened) else (capacity, len(sequences))
        if number == len(sequences):
            sequences.append([])
        sequences[number].append(i)
        if gap > lengths[i]:
            bisect.insort(opened, (gap - lengths[i], number))
    return sequences


def packed_group(lengths: list[int], capacity: int, waiting_share: float = WAITING_SHARE) -> list[list[int]]:
    """All sequences of a group, as lists of positions in ``lengths``."""
    short = np.quantile(lengths, waiting_share)
    first = [i for i, length in enumerate(lengths) if length > short]
    full, left = sum_of_squares([lengths[i] for i in first], capacity)
    again = [first[i] for s in left for i in s] + [i for i, length in enumerate(lengths) if length <= short]
    return [[first[i] for i in s] for s in full] + best_fit(lengths, again, capacity)


def document_pieces(
    docs: DataFrame, ranks: bytes, id_column: str, text_column: str, sequence_tokens: int, end_id: int
) -> DataFrame:
    """The pieces of all documents with a ``number`` for each; only a document's first may be short."""
    end = np.asarray([end_id], "<u4").tobytes()
    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, rows = text_encoder(ranks), TaskContext.get().partitionId() << 36, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = memoryview(b"".join([*encoder.chunks(text.as_py() or ""), end]))
                tokens = len(ids) // 4
                cuts = [0, *range(tokens % sequence_tokens or sequence_tokens, tokens + 1, sequence_tokens)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id.as_py(), piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), number))
                    number += 1
                if len(rows) >= BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, PIECES)


def pack_whole_documents(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece of a document.

    A document is its token ids followed by ``end_id``; ``ranks`` is the content of a rank file (see
    ``packing.vocabulary``).  ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's.  Sequences made of one whole piece have negative ids.

    A null text counts as empty, and an empty text gives the end id alone.  A null id stays null.
    Repeated rows are packed once each.  Other columns are ignored; an empty table gives no rows.
    """
    pieces = stored(document_pieces(docs, ranks, id_column, text_column, sequence_tokens, end_id), "document-pieces")
    whole = F.col("length") == sequence_tokens
    groups = max(1, -(-pieces.filter(~whole).count() // group_pieces))
    names = [x.split()[0] for x in PLACED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if held and numbers[a] != current:
                    yield placed(held, current)
                    held = []
                current = int(numbers[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield placed(held, current)

    def placed(held: list[pa.RecordBatch], group: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        lengths = rows.column("length").to_pylist()
        sequence_ids, offsets = [0] * len(lengths), [0] * len(lengths)
        for number, sequence in enumerate(packed_group(lengths, sequence_tokens)):
            at = 0
            for i in sequence:
                sequence_ids[i], offsets[i] = (group << 32) + number, at
                at += lengths[i]
        columns = [pa.concat_arrays(rows.column(n).chunks) for n in names[:5]]
        return pa.RecordBatch.from_arrays([*columns, pa.array(sequence_ids), pa.array(offsets)], names)

    # A hash of the running number deals pieces evenly, whatever their ids and texts.
    order = F.xxhash64("number")
    dealt = pieces.filter(~whole).withColumn("group", F.pmod(order, F.lit(groups))).withColumn("order", order)
    dealt = dealt.repartition("group").sortWithinPartitions("group", "order").select("group", *names[:5])
    alone = pieces.filter(whole).select(*names[:5], (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return dealt.mapInArrow(run, PLACED).unionByName(alone)
