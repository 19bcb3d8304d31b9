"""Sentence-level translation through a stored translation memory.

A text is cut at every full stop, pieces are stripped and empty ones dropped; each piece is
replaced by its stored translation, untranslatable pieces are dropped, and the rest is joined
with '. '.  Instead of one call per sentence, every sentence of every translated column is laid
out as one long table, looked up with a single join, and regrouped per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rostrum.functions.text import UNICODE_WS_RUN, join_sentences, split_sentences
from rostrum.session import ensure_checkpoint_dir

TEXT_COLUMNS = ["motion", "topic_name", "post_type", "describe"]
ARRAY_COLUMNS = ["points_for", "points_against"]
# What it costs to leave a word untranslated.
UNTRANSLATED_COST = 10_000


def _units(text_cols: list[str], array_cols: list[str]) -> Column:
    """One struct per translatable text of a row: (column_name, element, sentences)."""
    parts = []
    for c in text_cols:
        parts.append(
            F.array(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(0).alias("element"),
                    split_sentences(F.col(c)).alias("sentences"),
                )
            )
        )
    for c in array_cols:
        parts.append(
            F.coalesce(
                F.transform(
                    F.col(c),
                    lambda x, i: F.struct(
                        F.lit(c).alias("column_name"),
                        i.alias("element"),
                        split_sentences(x).alias("sentences"),
                    ),
                ),
                F.array(),
            )
        )
    return F.concat(*parts)


def sentence_table(
    df: DataFrame, key: str = "id", text_cols: list[str] | None = None, array_cols: list[str] | None = None
) -> DataFrame:
    """``(key, column_name, element, position, sentence)``: one row per kept sentence piece.

    ``element`` is 0 for text columns and the 0-based index for array columns; ``position`` is the
    0-based place among the kept pieces of that text.  Null and empty texts give no rows.
    """
    text_cols = TEXT_COLUMNS if text_cols is None else text_cols
    array_cols = ARRAY_COLUMNS if array_cols is None else array_cols
    # Outer explodes plus null filters: an inner explode would make the optimizer copy the whole
    # sentence-splitting expression into an extra "non-empty array" filter.
    units = df.select(F.col(key), F.explode_outer(_units(text_cols, array_cols)).alias("u")).filter(
        F.col("u").isNotNull()
    )
    pieces = units.select(
        F.col(key),
        F.col("u.column_name").alias("column_name"),
        F.col("u.element").cast("int").alias("element"),
        F.posexplode_outer(F.col("u.sentences")).alias("position", "sentence"),
    )
    return pieces.filter(F.col("position").isNotNull()).withColumn("position", F.col("position").cast("int"))


def memory_lookup(memory: DataFrame, target: str = "vi") -> DataFrame:
    """``(sentence, translation)``: one usable translation per sentence for ``target``.

    Repeated memory rows carry the same translation, so any one of them is kept; rows with a null
    translation are unusable.  The aggregate combines repeats map-side.  Its result is checkpointed:
    a join then reads it through an exchange of its own, which lets adaptive execution split the
    partition of a very common sentence.
    """
    ensure_checkpoint_dir(memory.sparkSession)
    lookup = (
        memory.filter((F.col("target") == F.lit(target)) & F.col("translation").isNotNull())
        .groupBy("sentence")
        .agg(F.any_value("translation").alias("translation"))
    )
    return lookup.checkpoint()


def lookup_sentences(sentences: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sentences with their translation (null when the memory has none)."""
    return sentences.join(lookup, on="sentence", how="left")


def translate_rows(
    df: DataFrame,
    memory: DataFrame,
    target: str = "vi",
    key: str = "id",
    text_cols: list[str] | None = None,
    array_cols: list[str] | None = None,
    observation: Observation | None = None,
    on_missing: str = "drop",
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Replace the text and array columns of ``df`` by their sentence-by-sentence translation.

    Null or '' text gives ''; an array keeps its length and order (a null element gives ''),
    a null array stays null and [] stays [].  Other columns are copied.  ``key`` must identify
    rows (null-safe).  A sentence the memory cannot translate is dropped, or kept untranslated
    with ``on_missing="keep"``.  When ``observation`` is given it records ``sentences`` and
    ``missed`` (sentences with no translation) once an action runs.  ``lookup`` is the ``memory_lookup``
    of ``memory``, where it is known already.
    """
    text_cols = TEXT_COLUMNS if text_cols is None else text_cols
    array_cols = ARRAY_COLUMNS if array_cols is None else array_cols
    lookup = memory_lookup(memory, target) if lookup is None else lookup
    looked = lookup_sentences(sentence_table(df, key, text_cols, array_cols), lookup)
    if observation is not None:
        looked = looked.observe(
            observation,
            F.count(F.lit(1)).alias("sentences"),
            F.count_if(F.col("translation").isNull()).alias("missed"),
        )
    if on_missing == "keep":
        found = looked.withColumn("translation", F.coalesce(F.col("translation"), F.col("sentence")))
    elif on_missing == "drop":
        found = looked.filter(F.col("translation").isNotNull())
    else:
        raise ValueError(f"on_missing must be 'drop' or 'keep', not {on_missing!r}")
    # Each text is joined on its own, then the texts of a row meet, so a row takes time in proportion to
    # its pieces.  The key is split into a value and a null flag: dealing by these two serves both
    # groupings and the null-safe join with the rows.
    row_key = {"_key": F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)), "_no_key": F.col(key).isNull()}
    pieces = F.array_sort(F.collect_list(F.struct("position", "translation")))
    texts = found.withColumns(row_key).repartition(*row_key).groupBy(*row_key, "column_name", "element").agg(
        join_sentences(F.transform(pieces, lambda p: p["translation"])).alias("text")
    )
    mine = {c: F.col("column_name") == c for c in [*text_cols, *array_cols]}
    per_row = texts.groupBy(*row_key).agg(
        *[F.max(F.when(mine[c], F.col("text"))).alias(c) for c in text_cols],
        *[F.array_sort(F.collect_list(F.when(mine[c], F.struct("element", "text")))).alias(c) for c in array_cols],
    )

    # Of the translated columns, the rows bring only the lengths of the arrays.
    copied = [c for c in df.columns if c not in text_cols and c not in array_cols]
    rows = df.withColumns(row_key).select(*row_key, *copied, *[F.size(c).alias(c) for c in array_cols])
    joined = rows.alias("d").join(per_row.alias("t"), list(row_key), "left")
    out_cols = []
    for c in df.columns:
        if c in text_cols:
            expr = F.coalesce(F.col(f"t.{c}"), F.lit(""))
        elif c in array_cols:
            expr = _placed_texts(F.coalesce(F.col(f"t.{c}"), F.array()), F.col(f"d.{c}"))
        else:
            expr = F.col(f"d.{c}")
        out_cols.append(expr.alias(c))
    return joined.select(*out_cols)


def _placed_texts(texts: Column, size: Column) -> Column:
    """An array of ``size`` elements with each of ``texts`` (element, text), in order, at its place and ''
    elsewhere; null for a null size."""

    def with_gap(text: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(texts, i - 1)["element"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(""), text["element"] - before - 1), F.array(text["text"]))

    last = F.coalesce(F.get(texts, F.size(texts) - 1)["element"], F.lit(-1))
    return F.concat(F.flatten(F.transform(texts, with_gap)), F.array_repeat(F.lit(""), size - last - 1))


def missing_sentences(sentences: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sentence occurrences the lookup cannot translate."""
    return sentences.join(lookup.select("sentence"), on="sentence", how="left_anti")


def backfill_memory(
    memory: DataFrame,
    missing: DataFrame,
    backend: Callable[[pd.Series], pd.Series],
    target: str = "vi",
) -> DataFrame:
    """The translation memory plus machine translations of the ``missing`` sentences.

    Each distinct missing sentence is translated once by ``backend`` (a function from a pandas
    Series of sentences to a Series of translations, e.g. a model loaded once per Python
    worker), in Arrow batches spread over the cluster.  A null translation marks a failure and
    is kept as such, so the sentence stays a miss.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = backend(batch["sentence"])
            yield pd.DataFrame({"target": target, "sentence": batch["sentence"], "translation": out})

    distinct = missing.select("sentence").filter(F.col("sentence").isNotNull()).distinct()
    fresh = distinct.mapInPandas(run, "target string, sentence string, translation string")
    return memory.select("target", "sentence", "translation").unionByName(fresh)


def cheapest_translation(words: list[str], entries: dict[tuple[int, int], tuple[int, list[str]]]) -> str:
    """The translation with the lowest summed cost; among equal sums the smallest text.

    ``entries`` holds, by first word and number of words, a phrase's lowest cost and the translations
    at that cost.  A single word may stay as written.
    """
    longest = max((n for _, n in entries), default=1)
    by_start: dict[int, list[tuple[int, int, str]]] = {}
    for (start, n), (cost, texts) in entries.items():
        by_start.setdefault(start, []).extend((n, cost, text) for text in texts)
    # The best (cost, text) of the words from each place on, from the end; only the next few are needed.
    best = {len(words): (0, "")}
    for start in range(len(words) - 1, -1, -1):
        choices = [*by_start.get(start, []), (1, UNTRANSLATED_COST, words[start])]
        least = min(cost + best[start + n][0] for n, cost, _ in choices)
        best[start] = least, min(
            text if start + n == len(words) else f"{text} {best[start + n][1]}"
            for n, cost, text in choices
            if cost + best[start + n][0] == least
        )
        best.pop(start + longest, None)
    return best[0][1]


def translate_with_model(sentences: DataFrame, model: DataFrame, target: str = "vi") -> DataFrame:
    """``(sentence, translation)`` for each distinct non-null sentence, by a phrase model.

    ``model`` has the columns ``target, phrase, translation, cost``; a phrase is lower-case words joined
    by single spaces.  Only the entries whose phrase occurs in a sentence are joined.  The translation
    is the cheapest way to cut the sentence into phrases, see ``cheapest_translation``.
    """
    ensure_checkpoint_dir(sentences.sparkSession)
    words = F.filter(F.split("sentence", UNICODE_WS_RUN), lambda w: w != "")
    distinct = sentences.select("sentence").filter(F.col("sentence").isNotNull()).distinct()
    # Numbered, so that the phrases of a long sentence don't each carry it.
    numbered = distinct.select(F.monotonically_increasing_id().alias("number"), "sentence", words.alias("words")).checkpoint()
    model = model.filter(F.col("target") == target)
    lengths = sorted(r.n for r in model.select(F.size(F.split("phrase", " ")).alias("n")).distinct().collect())

    def phrases(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n)).otherwise(F.array().cast("array<int>"))
        text = lambda i: F.lower(F.array_join(F.slice("words", i + 1, n), " "))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(n).alias("n"), text(i).alias("phrase")))

    places = numbered.select("number", F.explode_outer(F.concat(*map(phrases, lengths or [1]))).alias("p"))
    places = places.select("number", "p.start", "p.n", "p.phrase").filter(F.col("phrase").isNotNull())
    found = model.join(places.select("phrase").distinct(), "phrase", "left_semi")
    # Checkpointed for the same reason as ``memory_lookup``: common phrases can be split.
    entries = found.groupBy("phrase", "cost").agg(F.collect_set("translation").alias("texts"))
    entries = entries.groupBy("phrase").agg(F.min(F.struct("cost", "texts")).alias("entry")).checkpoint()
    hits = places.join(entries, "phrase").groupBy("number").agg(F.collect_list(F.struct("start", "n", "entry")).alias("hits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for words, hits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                entries = {(h["start"], h["n"]): (h["entry"]["cost"], h["entry"]["texts"]) for h in hits or []}
                texts.append(cheapest_translation(words, entries))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["sentence", "translation"])

    joined = numbered.join(hits, "number", "left").select("sentence", "words", "hits")
    return joined.mapInArrow(run, "sentence string, translation string")


def merge_memory(memory: DataFrame, fresh: DataFrame, target: str = "vi") -> DataFrame:
    """The translation memory with the ``fresh`` translations, one row per target and sentence.

    ``fresh`` holds sentences the memory can't translate, so it only adds pairs or fills nulls.
    """
    added = fresh.select(F.lit(target).alias("target"), "sentence", "translation")
    both = memory.select("target", "sentence", "translation").unionByName(added)
    return both.groupBy("target", "sentence").agg(F.max("translation").alias("translation"))
