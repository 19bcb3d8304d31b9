"""Finding texts that share most of their rarer words."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.session import ensure_checkpoint_dir

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Sums of the same weights may differ by this much.
ROUNDING = 1e-9
# Words are put together until about so many texts should have them all.
FEW_TEXTS = 16
# Similarities at which the search for the most similar text stops for those that have one.
STAGES = (0.75, 0.6)


def word_set(text: Column) -> Column:
    """The distinct lower-cased words of ``text``, sorted and joined by spaces; '' without any."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def shared_beginnings(words: list[str], weights: list[float], least: float, selective: float) -> list[tuple[str, float]]:
    """How the words that a text shares with another may begin, in the order of ``words`` from rare to common,
    if they weigh ``least`` or more; each with the most that can be shared after such a beginning.

    A beginning ends once it weighs ``selective``.  Shared words that weigh less are given whole, marked by a dot.
    """
    onwards = list(accumulate(reversed(weights)))[::-1]
    found, open_ones = [], [(0, "", 0.0)]
    while open_ones:
        start, beginning, weight = open_ones.pop()
        for i in range(start, len(words)):
            most = weight + onwards[i]
            if most < least:
                break
            longer, heavier = f"{beginning} {words[i]}", weight + weights[i]
            if heavier >= selective:
                found.append((longer, most))
                continue
            if heavier >= least:
                found.append((f"{longer} .", heavier))
            open_ones.append((i + 1, longer, heavier))
    return found


def most_similar_sets(sets: DataFrame, others: DataFrame, least: float) -> DataFrame:
    """``(words, id, similarity)``: for each of ``sets`` the most similar one of ``others``, ties to the smallest
    id; none below ``least``.

    ``sets(words)`` and ``others(words, copies, id)`` hold distinct ``word_set`` values; ``copies`` says how
    many of the N texts share one.  A word that d of these texts contain weighs ln(1 + N / (1 + d)).
    The similarity is the weight of the words both have over that of the words either has.

    Equal sets need no search.  The rest meet on the rarest of the words they share, as many as it takes for
    few texts to have them all.  Each text lists every such combination that leaves enough weight to share,
    so no pair is missed.  Lists are short for high similarities, so these are tried first, and only texts
    that find nothing go on to lower ones.
    """
    ensure_checkpoint_dir(sets.sparkSession)
    numbered = lambda df: df.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    others = numbered(others)
    texts = others.agg(F.sum("copies")).first()[0] or 0
    others = others.filter("words <> ''")
    met = numbered(sets.join(others.select("words", "id"), "words", "left"))
    found = met.filter("id IS NOT NULL").select("words", "id", F.lit(1.0).alias("similarity"))
    sets = met.filter("id IS NULL AND words <> ''").select("number", "words")
    words_of = lambda df: df.withColumn("word", F.explode(F.split("words", " "))).drop("words")
    each = others.select("words", "copies").unionByName(sets.select("words", F.lit(0).alias("copies")))
    # Words that only one side has can't be shared: they count in the totals only.
    on_both_sides = (F.min("copies") == 0) & (F.max("copies") > 0)
    known = words_of(each).groupBy("word").agg(F.sum("copies").alias("texts"), on_both_sides.alias("shareable")).checkpoint()

    def weighed(df: DataFrame) -> DataFrame:
        weight = F.log(1 + F.lit(texts) / (1 + F.col("texts")))
        rows = words_of(df.select("number", "words")).join(known, "word").withColumn("weight", weight)
        shareable = F.collect_list(F.when(F.col("shareable"), F.struct((-F.col("weight")).alias("minus"), "word")))
        most = F.sum(F.when(F.col("shareable"), F.col("weight")))
        rows = rows.groupBy("number").agg(F.array_sort(shareable).alias("words"), F.sum("weight").alias("total"), most.alias("most"))
        # The rest is too little to be similar to anything.
        rows = rows.filter(F.col("most") >= (least - 3 * ROUNDING) * F.col("total") - ROUNDING)
        weights = F.transform("words.minus", lambda minus: -minus)
        return rows.select("number", F.col("words.word").alias("words"), weights.alias("weights"), "total").checkpoint()

    left, right = weighed(sets), weighed(others)
    for bound in [*(s for s in STAGES if s > least), least - ROUNDING]:
        pairs = _similar_pairs(left, right, bound - ROUNDING, math.log(1 + texts / FEW_TEXTS)).checkpoint()
        best = pairs.groupBy("number").agg(F.max("similarity").alias("best")).filter(F.col("best") >= bound)
        tied = pairs.join(best, "number").filter(F.col("similarity") >= F.col("best") - ROUNDING)
        chosen = tied.join(others.select(F.col("number").alias("other_number"), "id"), "other_number")
        chosen = chosen.groupBy("number").agg(F.min("id").alias("id"), F.max("best").alias("similarity"))
        found = found.unionByName(chosen.join(sets, "number").select("words", "id", "similarity"))
        left = left.join(best, "number", "left_anti")
    return found


def _similar_pairs(left: DataFrame, right: DataFrame, least: float, selective: float) -> DataFrame:
    """``(number, other_number, similarity)``: all pairs of weighed sets with a similarity of ``least`` or more."""
    beginnings = F.udf(shared_beginnings, "array<struct<beginning: string, most: double>>", useArrow=True)

    def meeting(df: DataFrame) -> DataFrame:
        ways = beginnings("words", "weights", least * F.col("total") - ROUNDING, F.lit(selective))
        rows = df.select("number", "total", F.explode(ways).alias("way"))
        return rows.select("number", "total", F.xxhash64("way.beginning").alias("beginning"), F.col("way.most").alias("most"))

    other = lambda df: df.withColumnsRenamed({c: f"other_{c}" for c in df.columns if c != "beginning"})
    # A similarity s needs s / (1 + s) of the weight of both sets together to be shared.
    needed = least / (1 + least) * (F.col("total") + F.col("other_total")) - ROUNDING
    pairs = meeting(left).join(other(meeting(right)), "beginning").filter(F.least("most", "other_most") >= needed)
    pairs = pairs.select("number", "other_number").distinct().join(other(right), "other_number").join(left, "number")
    if_shared = lambda word, weight: F.when(F.array_contains("other_words", word), weight).otherwise(0.0)
    pairs = pairs.withColumn("both", F.aggregate(F.zip_with("words", "weights", if_shared), F.lit(0.0), lambda a, b: a + b))
    similarity = F.col("both") / (F.col("total") + F.col("other_total") - F.col("both"))
    return pairs.select("number", "other_number", similarity.alias("similarity")).filter(F.col("similarity") >= least)
