"""Hierarchical packing of documents into training sequences of several context sizes.

A document is its token ids followed by an end id.  Every whole longest window of a document is a
sequence of its own; the rest of the document is routed to the smallest context size that holds
it.  Sizes are packed from the longest to the shortest: the longest waiting piece opens a window,
the gap behind it is filled with the pieces of shorter sizes that fit best, and the last gap is
closed by cutting one piece.  So every window is full, save one at the end of each partition.
Windows are dealt to step groups of equal token counts.

The work needs no shuffle: each task packs the documents of its own partition, block by block, and
holds one block of pieces at a time.  A partition that is computed again gives the same sequences.
"""

from __future__ import annotations

import base64
import bisect
import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT_SIZES = (256, 512, 1024, 2048)
STEP_TOKENS = 131_072
BLOCK_TOKENS = 2_097_152
END_ID = 1
# The vocabulary's special token, which has an id of its own also inside a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, context_size int, step_group long"
)

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Without the look-ahead the split runs much faster; it only matters where white space is repeated.
SIMPLE_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
REPEATED_SPACE = re.compile(r"\s\s")

# A blank before a visible character always starts a new token, so long texts are cut there.
WORD_START = re.compile("(?<=\\S) (?=[!-~])")
TEXT_STEP = 1 << 20


def vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes texts; the string of a special token inside a text gives that token's id."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.full, self.simple = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)
            for name, pattern in (("full", SPLIT_PATTERN), ("simple", SIMPLE_PATTERN))
        )

    def chunks(self, text: str, step: int = TEXT_STEP) -> Iterator[bytes]:
        """Ids of ``text`` (little-endian, 32 bits each), about ``step`` characters at a time."""
        at = 0
        while at < len(text):
            cut = WORD_START.search(text, at + step) if len(text) - at > step else None
            part = text[at : cut.start() if cut else len(text)]
            encoding = self.full if REPEATED_SPACE.search(part) else self.simple
            special = any(token in part for token in SPECIAL_TOKENS)
            ids = encoding.encode(part, allowed_special="all") if special else encoding.encode_ordinary(part)
            yield array("I", ids).tobytes()
            at += len(part)


@functools.lru_cache(maxsize=1)
def text_encoder(ranks: bytes) -> TextEncoder:
    """The worker process's encoder, kept from task to task."""
    return TextEncoder(ranks)


class Packer:
    """Packs the pieces of one partition; see the module's description."""

    def __init__(self, sizes: tuple[int, ...], step_tokens: int, partition: int):
        self.sizes = tuple(sorted(sizes))
        self.step_tokens = step_tokens
        self.next_sequence = self.next_group = partition << 36
        self.waiting: list[tuple[int, int, bytes]] = []  # (document number, start, ids)
        self.windows: list[tuple[int, list[tuple[int, int, int, int]]]] = []
        self.documents: list[tuple[int | None, int]] = []  # (id, tokens)
        self.tokens = 0

    def add(self, doc_id: int | None, chunks: Iterator[bytes]) -> None:
        longest, number, start, rest = 4 * self.sizes[-1], len(self.documents), 0, b""
        for chunk in chunks:
            rest += chunk
            whole = len(rest) - len(rest) % longest
            for at in range(0, whole, longest):
                self._window([(number, start + at // 4, rest[at : at + longest])])
            start, rest = start + whole // 4, rest[whole:]
        if rest:
            self.waiting.append((number, start, rest))
        self.documents.append((doc_id, start + len(rest) // 4))
        self.tokens += start + len(rest) // 4

    def _window(self, pieces: list[tuple[int, int, bytes]]) -> None:
        marks = [(number, start, len(ids) // 4, zlib.crc32(ids)) for number, start, ids in pieces]
        self.windows.append((sum(m[2] for m in marks), marks))

    def pack(self, last: bool) -> None:
        """Pack all waiting pieces; an unfilled window is kept waiting unless this is the ``last`` call."""
        # One ascending list of (length, ...) per context size.
        tiers: list[list[tuple[int, int, int, bytes]]] = [[] for _ in self.sizes]

        def put(number: int, start: int, ids: bytes) -> None:
            length = len(ids) // 4
            bisect.insort(tiers[bisect.bisect_left(self.sizes, length)], (length, number, start, ids))

        for piece in self.waiting:
            length = len(piece[2]) // 4
            tiers[bisect.bisect_left(self.sizes, length)].append((length, *piece))
        for tier in tiers:
            tier.sort()
        self.waiting = []
        for k in range(len(tiers) - 1, -1, -1):
            while tiers[k]:
                length, *piece = tiers[k].pop()
                pieces, gap = [tuple(piece)], self.sizes[k] - length
                while gap and any(tiers[: k + 1]):
                    found = self._best_fit(tiers[: k + 1], gap)
                    if found:
                        pieces.append(found[1:])
                        gap -= found[0]
                        continue
                    tier = next(t for t in tiers[: k + 1] if t)
                    _, number, start, ids = tier.pop(0)
                    pieces.append((number, start, ids[: 4 * gap]))
                    put(number, start + gap, ids[4 * gap :])
                    gap = 0
                if gap and not last:
                    self.waiting = pieces
                else:
                    self._window(pieces)

    @staticmethod
    def _best_fit(tiers: list[list], gap: int) -> tuple | None:
        """Take the longest piece of at most ``gap`` tokens."""
        for tier in reversed(tiers):
            if at := bisect.bisect_left(tier, (gap + 1,)):
                return tier.pop(at - 1)
        return None

    def rows(self) -> Iterator[tuple]:
        """The packed windows' pieces, dealt to step groups: each window, the longest first, joins
        the group that has the fewest tokens."""
        groups = max(1, round(sum(size for size, _ in self.windows) / self.step_tokens))
        loads = [(0, g) for g in range(groups)]
        for size, marks in sorted(self.windows, key=lambda w: -w[0]):
            load, group = loads.pop(0)
            bisect.insort(loads, (load + size, group))
            context = next((s for s in self.sizes if s == size), self.sizes[-1])
            offset = 0
            for number, start, length, crc in marks:
                doc_id, tokens = self.documents[number]
                yield doc_id, start, length, crc, tokens, self.next_sequence, offset, context, self.next_group + group
                offset += length
            self.next_sequence += 1
        self.next_group += groups
        self.windows = []
        kept = [self.documents[number] for number, _, _ in self.waiting]
        self.waiting = [(i, start, ids) for i, (_, start, ids) in enumerate(self.waiting)]
        self.documents, self.tokens = kept, 0


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    context_sizes: tuple[int, ...] = CONTEXT_SIZES,
    step_tokens: int = STEP_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack every document into sequences; one row per piece of a document in a sequence.

    ``ranks`` is the content of a rank file (see ``vocabulary``), ``context_sizes``
    are powers of two.  A sequence holds exactly ``context_size`` tokens; only the last one of a
    partition may hold fewer and is padded to the longest size.  ``offset`` is the piece's place in
    the sequence, ``step_group`` the training step it belongs to.

    A null text counts as empty, and an empty text gives the end id alone.  A null id stays null.
    Repeated rows are packed once each.  Other columns are ignored; an empty table gives no rows.
    """
    end = np.asarray([end_id], "<u4").tobytes()
    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int32() if n == "context_size" else pa.int64() for n in names]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks)
        packer = Packer(context_sizes, step_tokens, TaskContext.get().partitionId())

        def ids(text: str | None) -> Iterator[bytes]:
            yield from encoder.chunks(text or "")
            yield end

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), ids(text.as_py()))
                if packer.tokens >= BLOCK_TOKENS:
                    packer.pack(last=False)
                    if rows := list(packer.rows()):
                        yield table(rows)
        packer.pack(last=True)
        if rows := list(packer.rows()):
            yield table(rows)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, PIECES)
