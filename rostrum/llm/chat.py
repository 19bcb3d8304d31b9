"""Chat formatting with one training example for each assistant turn.

A conversation is written once, turn after turn, with marks around each turn.  Every assistant turn
then becomes an example of its own: its context is the conversation's text up to that turn, and only
the reply is trained on.  Examples point into the shared text by character offsets, so a long
conversation takes space in proportion to its length, not to its square; ``example_texts`` writes
them out.

Control strings inside a text, such as the turn marks, are escaped by a word joiner after their first
character, and ``unescape`` restores the text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
JOINER = "\u2060"
# Control strings of common chat templates, without their first character.
CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
PLAIN = rf"([<\[])({JOINER}*){CONTROL}"
ESCAPED = re.compile(rf"([<\[]){JOINER}({JOINER}*){CONTROL}")
PIECE = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), PLAIN, f"$1$2{JOINER}")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def _role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = PIECE.fullmatch(piece).groups()
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, piece, start, loss_start, loss_end)`` for ``turns(conv_id, turn, role, text)``.

    The pieces of a conversation, joined in order of ``position``, are its formatted text; ``start``
    is a piece's place in it.  The loss covers the characters from ``loss_start`` to ``loss_end``,
    which are null unless an assistant speaks.

    Null roles and texts count as empty.  Turns with equal numbers follow by role, then text, and
    repeated rows are repeated turns.  Null is a conversation of its own.  Other columns are ignored;
    an empty table gives no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    written = turns.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        (F.col("role") == "assistant").alias("replies"),
        head.alias("head"),
        escape(F.col("text")).alias("body"),
    )
    written = written.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    written = written.withColumn("start", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)))
    loss_start = F.when(F.col("replies"), F.col("start") + F.length("head"))
    return written.select(
        "conv_id",
        "position",
        "piece",
        "start",
        loss_start.alias("loss_start"),
        (loss_start + F.length("body")).alias("loss_end"),
    )


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One example per assistant turn: context is the text before ``start``, the loss covers the reply."""
    return formatted.filter(F.col("loss_start").isNotNull()).select("conv_id", "position", "start", "loss_start", "loss_end")


def example_texts(formatted: DataFrame, examples: DataFrame) -> DataFrame:
    """``examples`` with their whole ``text``: all pieces up to and with the reply.

    Each example repeats its context, so choose the examples of very long conversations first.
    """
    pieces = formatted.select("conv_id", F.struct(F.col("position").alias("at"), "piece").alias("part"))
    joined = examples.join(pieces, "conv_id").filter(F.col("part.at") <= F.col("position"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["piece"]), "")
    return joined.groupBy(*examples.columns).agg(text.alias("text"))


def conversation_digests(formatted: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """What a reader gets back from the formatted text of each conversation.

    ``turns_sha256`` covers role, newline, text and newline of each turn, ``loss_sha256`` the text that
    the ``examples`` train on, by default one example per assistant turn.  Their offsets are looked up in
    the shared text, which is read in order as a stream; a conversation is never held whole.
    """
    examples = reply_examples(formatted) if examples is None else examples
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(rows: list[list]) -> pa.RecordBatch:
        rows = [(c, n, a.hexdigest(), k, b.hexdigest(), chars) for c, n, a, k, b, chars in rows]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        piece = ""
        for batch in batches:
            for conv_id, text_piece, start, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns)):
                if not rows or rows[-1][0] != conv_id:
                    if len(rows) >= 1000:
                        yield table(rows)
                        rows = []
                    rows.append([conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                now = rows[-1]
                if text_piece is None:
                    # An example, right behind the piece that it trains on.
                    trained = unescape(piece[loss_start - start : loss_end - start])
                    now[3] += len(trained)
                    now[4].update(trained.encode())
                    continue
                piece = text_piece
                role, text = read_piece(piece)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[5] += len(piece)
        if rows:
            yield table(rows)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    # The pieces keep all their columns: both sides then need the same ones, and share one shuffle of the texts.
    both = formatted.unionByName(examples, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "position", F.col("piece").isNull())
    return ordered.select(F.col("conv_id").cast("long"), "piece", "start", "loss_start", "loss_end").mapInArrow(run, schema)
