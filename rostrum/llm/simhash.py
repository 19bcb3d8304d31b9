"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set when more than half of the document's word shingles have it
set in their hash.  Two fingerprints link when at most ``radius`` bits differ.

All linked pairs are found, without comparing all pairs: the 64 bits are cut into ``BLOCKS`` parts,
and two fingerprints that differ in at most ``radius`` bits agree in at least ``BLOCKS - radius``
parts.  So each distinct fingerprint is laid out once per choice of that many parts, sorted by their
bits, and only neighbours in that order are compared, tile by tile: numpy takes the exclusive-or of
all pairs of a tile and counts the bits.  Fingerprints are ordered by their number of set bits, and
tile pairs whose numbers differ beyond the radius are skipped.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import checkpointed, stored
from rostrum.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = 5
TILE = 2048
SEED = 42
TEXT_STEP = 1 << 22
SPACE = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """XXH64 of every ``size``-word shingle, in parts so that a long text needs little memory."""
    at, before, any_words = 0, [], False
    while at < len(text):
        cut = SPACE.search(text, at + TEXT_STEP) if len(text) - at > TEXT_STEP else None
        end = cut.start() if cut else len(text)
        words = before + text[at:end].lower().split()
        if len(words) >= size:
            any_words = True
            shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
            hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
            yield np.fromiter(hashes, np.uint64, len(words) - size + 1)
        before, at = words[-(size - 1) :] if size > 1 else [], end
    if before and not any_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(before), SEED)], np.uint64)


def majority(hashes: list[np.ndarray], owner: list[int], texts: int) -> np.ndarray:
    """One fingerprint per text from the hash arrays of all texts; ``owner`` names each array's text."""
    # Each byte of a lane counts one bit position, for at most 255 hashes at a time.
    lanes = np.uint64(0x0101010101010101)
    votes, sizes = np.zeros((texts, 64), np.int64), np.zeros(texts, np.int64)
    if hashes:
        lengths = np.array([len(h) for h in hashes])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        cuts = [np.arange(s, s + n, 255) for s, n in zip(starts, lengths)]
        text_of = np.repeat(owner, [len(c) for c in cuts])
        cuts, every = np.concatenate(cuts), np.concatenate(hashes)
        for shift in range(8):
            counts = np.add.reduceat((every >> np.uint64(shift)) & lanes, cuts)
            np.add.at(votes[:, shift::8], text_of, counts.view(np.uint8).reshape(-1, 8))
        np.add.at(sizes, owner, lengths)
    bits = (votes * 2 > sizes[:, None]).astype(np.uint64)
    return (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(doc_id long, fingerprint long)``; a text without words, or null, has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owner = [], []
            for i, text in enumerate(batch.column(1)):
                for part in shingle_hashes(text.as_py() or b"", shingle_words):
                    hashes.append(part)
                    owner.append(i)
            prints = majority(hashes, owner, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    plain = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return plain.mapInArrow(run, "doc_id long, fingerprint long")


def _masks(radius: int, blocks: int) -> list[int]:
    """Bit masks, one for each choice of ``blocks - radius`` of the 64 bits' parts."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tile_links(prints: np.ndarray, nodes: np.ndarray, radius: int) -> np.ndarray:
    """Links between rows of one group: each row links to the first near row before it and to each
    near row that is not yet joined with that one."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, nodes = prints[order], nodes[order]
    ones = np.bitwise_count(prints).astype(np.int64)
    found = []
    for a in range(0, len(prints), TILE):
        for b in range(0, a + 1, TILE):
            if ones[a] - ones[min(b + TILE, len(prints)) - 1] > radius:
                continue
            near = np.bitwise_count(prints[a : a + TILE, None] ^ prints[None, b : b + TILE]) <= radius
            x, y = np.nonzero(np.tril(near, -1) if a == b else near)
            if len(x):
                found.append(_forest(x + a, y + b))
    links = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return nodes[links]


def _forest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """As few of the pairs as keep the same rows connected: at most one for each row."""
    names, flat = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b, root = flat[: len(x)], flat[len(x) :], np.arange(len(names))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    joined = root != np.arange(len(names))
    return np.stack([names[joined], names[root[joined]]], axis=1)


def near_links(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes of ``prints(node, fingerprint)`` within ``radius`` bits.

    ``fingerprint`` holds distinct values.  Groups above a tile are dealt over pairs of parts, so
    that no task meets a whole large group.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(radius, blocks)])
    laid = prints.select(
        "node", "fingerprint", F.posexplode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseAND(m)))
    ).select("node", "fingerprint", F.xxhash64("pos", "col").alias("group"))
    laid = checkpointed(laid)
    large = laid.groupBy("group").count().filter(F.col("count") > TILE)
    large = checkpointed(large.select("group", F.ceil(F.col("count") / TILE).cast("int").alias("parts")))
    # A row of part p meets part q in the cell (min, max); a small group is one cell.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
        lambda q: F.xxhash64("group", F.least(q, F.coalesce(part, F.lit(0))), F.greatest(q, F.coalesce(part, F.lit(0)))),
    )
    dealt = laid.join(large, "group", "left").select("node", "fingerprint", F.explode(cells).alias("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_groups(batches, TILE):
            links = _tile_links(cell[1].view(np.uint64), cell[0], radius)
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[np.ndarray]]:
    """Runs of whole groups of at least ``rows`` rows, from integer columns sorted by the last one."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
        # Only groups that a later row has ended may go.
        start, ends = 0, np.flatnonzero(np.diff(held[-1])) + 1
        for end in ends:
            if end - start >= rows:
                yield [c[start:end] for c in held]
                start = end
        held = [c[start:] for c in held]
    if held is not None and len(held[0]):
        yield held


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is written in 16 hexadecimal digits.  ``component_id`` is the smallest id that
    links reach from the document, itself included.

    Null, empty and blank texts share fingerprint zero, which links like any other.  Repeated rows
    give repeated results.  A row without an id gets the component of its fingerprint, or null when
    no row with that fingerprint has an id.  Other columns are ignored; no rows give no rows.
    """
    prints = checkpointed(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = checkpointed(distinct.filter(F.col("node").isNotNull()))
    components = connected_components(near_links(distinct, radius))
    owners = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    named = prints.join(checkpointed(owners), "fingerprint", "left")
    return named.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without those that belong to another document's group; all columns are kept.

    The document with the smallest id of each group stays, and so do rows without an id.
    """
    id_column = options.get("id_column", "doc_id")
    found = near_duplicates(docs, **options).filter(F.col("component_id") != F.col("doc_id"))
    others = found.select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(stored(others, "near-copies"), id_column, "left_anti")
