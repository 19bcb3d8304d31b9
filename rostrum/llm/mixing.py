"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a word budget.  Whole passes over the source come first; what is left of the budget
is filled by Efraimidis-Spirakis sampling: each document draws an exponential key divided by its
quality weight, and documents are taken in key order until their words fill the budget.

Only DataFrame functions run here.  No source is sorted as a whole: word counts are summed over
narrow key ranges, which shows the one range in which a source's budget ends, and only the rows of
that range are sorted and summed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.llm.common import checkpointed, stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2
SEED = 11
# Ranges of keys for each unit of the key's logarithm: few rows share one, whatever the weights are.
RANGES = 1024


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Sampling weight from 0.1 to 1: lower the more symbols other than letters and punctuation."""
    symbols = F.regexp_count(text, F.lit("[|%&$#*<>{}=~^_\\\\]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = SHARE) -> DataFrame:
    """Word targets for ``sizes(source, source_size)``: columns ``target`` and ``weight`` are added.

    Sources in code-point order, null last, take the ``weights`` in turn and split ``share`` times
    all words by them.  No target passes ``MOST_PASSES`` times its source's size; the excess goes to
    the other sources by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(MOST_PASSES)))
    # In order of most/weight, each source is full when the level of those from it on lies above it.
    level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    after = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))
    water = F.first(open_level, ignorenulls=True).over(level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = levels.withColumn("water", water)
    target = F.coalesce(F.least("most", F.col("water") * F.col("weight")), F.col("most"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _sized(row: DataFrame, id_column: str, text_column: str, source_column: str, seed: int, *keep: Column) -> DataFrame:
    """``keep`` with each row's source, size and sampling key; equal ids draw equal keys."""
    draw = (F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return row.select(
        *keep,
        F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"),
        (-F.log(draw) / quality_weight(F.col(text_column))).alias("key"),
    )


def _cuts(sized: DataFrame, weights: tuple, share: float) -> DataFrame:
    """One row per source: its target, whole passes, and the key at which the rest of its budget ends."""
    ranges = sized.groupBy("source", F.floor(F.log("key") * RANGES).alias("range"))
    ranges = checkpointed(ranges.agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn(
        "budget", F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    )
    targets = stored(targets.withColumnRenamed("source", "target_source").drop("weight"), "source-targets")

    # The range in which each budget ends, and what is left of the budget there.
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = ranges.withColumn("upto", F.sum("words").over(upto))
    last = last.join(targets, last["source"].eqNullSafe(targets["target_source"]))
    last = last.filter((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
    room = (F.col("budget") - F.col("upto") + F.col("words")).alias("room")
    last = stored(last.select(F.col("source").alias("end_source"), F.col("range").alias("end_range"), room), "budget-ranges")

    # Inside that range, the key at which the budget ends; equal keys are taken together.
    in_range = F.floor(F.log("key") * RANGES) == last["end_range"]
    inside = sized.join(last, sized["source"].eqNullSafe(last["end_source"]) & in_range)
    ties = inside.groupBy("end_source", "key").agg(F.sum("size").alias("tied"), F.first("room").alias("room"))
    by_key = Window.partitionBy("end_source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ties.withColumn("upto", F.sum("tied").over(by_key))
    ends = ends.filter((F.col("upto") > F.col("room")) & (F.col("upto") - F.col("tied") <= F.col("room")))
    part = (F.col("room") - F.col("upto") + F.col("tied")).alias("part")
    ends = ends.select("end_source", F.col("key").alias("end_key"), "tied", part)
    cuts = targets.join(ends, targets["target_source"].eqNullSafe(ends["end_source"]), "left")
    return stored(cuts.drop("end_source"), "source-cuts")


def _with_taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    extra = (
        F.when(F.col("end_key").isNull(), F.when(F.col("budget") > 0, F.col("size")).otherwise(0))
        .when(F.col("key") < F.col("end_key"), F.col("size"))
        .when(F.col("key") == F.col("end_key"), F.expr("size * part div tied"))
        .otherwise(0)
    )
    joined = sized.join(cuts, sized["source"].eqNullSafe(cuts["target_source"]))
    return joined.withColumn("taken", (F.col("passes") * F.col("size") + extra).cast("long"))


def mix_plan(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple = SOURCE_WEIGHTS,
    share: float = SHARE,
    seed: int = SEED,
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)``, one row per row of ``docs``.

    ``taken`` counts the words that the mix takes from the document, repeats included.  In each
    source it sums to the target; the last document taken may be taken in part.  Every run takes
    the same documents.

    A null text has size 0, and documents without words are never taken.  Null is a source of its
    own.  Rows with equal ids draw equal keys and are taken alike, so a repeated row at the end of
    the budget shares what is left.  Other columns are ignored; an empty table gives no rows.
    """
    sized = _sized(docs, id_column, text_column, source_column, seed, F.col(id_column).alias("doc_id"))
    sized = checkpointed(sized)
    taken = _with_taken(sized, _cuts(sized, weights, share))
    return taken.select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple = SOURCE_WEIGHTS,
    share: float = SHARE,
    seed: int = SEED,
) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as it is taken, with all its columns.

    Texts stay whole: a document that ``mix_plan`` takes in part is taken once more in full.
    """
    row = docs.select(F.struct("*").alias("row"))
    names = [f"row.{c}" for c in (id_column, text_column, source_column)]
    cuts = _cuts(checkpointed(_sized(row, *names, seed)), weights, share)
    taken = _with_taken(_sized(row, *names, seed, F.col("row")), cuts)
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return taken.filter("taken > 0").select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
