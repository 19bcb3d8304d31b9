"""Tokens, n-grams and dictionary tagging of free text, all as JVM-side array expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Vietnamese function words dropped before forming n-grams.
VIETNAMESE_STOP_WORDS = [
    "và", "của", "là", "có", "trong", "với", "cho", "các",
    "về", "tại", "những", "một", "cái", "đã", "đến", "đi",
]

# Up to this many phrases ride along as one array value; larger dictionaries are joined.
IN_ROW_PHRASES = 50_000
# Phrases are joined on their first 8, 4, 2, 1 or 0 characters, whichever is the longest start they have.
START_LENGTHS = (8, 4, 2, 1, 0)


def tokenize(text: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Empty pieces between separators stay, trailing ones go: ``'A  b '`` gives ``['a', '', 'b']``
    and a blank text gives ``[]``; only the empty text gives one empty token.
    """
    body = F.regexp_replace(F.lower(text), r"\s+$", "")
    return F.when((body == "") & (text != ""), F.array().cast("array<string>")).otherwise(F.split(body, r"\s", -1))


def remove_stop_words(tokens: Column, words: list[str] | None = None) -> Column:
    """Drop every token equal to a stop word, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in (VIETNAMESE_STOP_WORDS if words is None else words)])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def ngrams(tokens: Column, n: int) -> Column:
    """Each run of ``n`` consecutive tokens joined by one space, in order; [] when too short."""
    starts = F.sequence(F.lit(1), F.size(tokens) - F.lit(n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def phrases_in_trigrams(tokens: Column, phrases: Column) -> Column:
    """The phrases whose lower-cased form is a substring of at least one trigram of ``tokens``.

    Tokens hold no spaces, so an occurrence of a phrase in the space-joined token text spans
    (spaces in the phrase + 1) tokens; it lies inside some trigram exactly when the text has at
    least three tokens and the phrase has at most two spaces.  Sorted by code point, distinct.
    """
    text = F.array_join(tokens, " ")

    def found(p: Column) -> Column:
        lp = F.lower(p)
        spaces = F.length(lp) - F.length(F.replace(lp, F.lit(" "), F.lit("")))
        return (F.size(tokens) >= 3) & (spaces <= 2) & F.contains(text, lp)

    return F.array_sort(F.array_distinct(F.filter(phrases, found)))


def match_phrases(rows: DataFrame, dictionary: DataFrame, key: str, in_row: int = IN_ROW_PHRASES) -> DataFrame:
    """``(key, phrases)``: the phrases of ``dictionary(phrase)`` found in each row's trigrams.

    ``rows`` holds ``key``, which identifies a row, and ``tokens``.  The rules are those of
    ``phrases_in_trigrams``.  A dictionary of up to ``in_row`` phrases is shipped with every task
    and looked through row by row; a larger one is joined with the texts.
    """
    phrases = dictionary.select("phrase").filter(F.col("phrase").isNotNull()).distinct()
    if phrases.limit(in_row + 1).count() > in_row:
        return _joined_phrases(rows, phrases, key)
    # The dictionary array is projected first: a subquery may not sit inside a lambda.
    shipped = phrases.agg(F.array_sort(F.collect_list("phrase"))).scalar()
    with_dict = rows.select(key, "tokens", shipped.alias("_phrases"))
    return with_dict.select(key, phrases_in_trigrams(F.col("tokens"), F.col("_phrases")).alias("phrases"))


def _joined_phrases(rows: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """Texts and phrases meet where a phrase's start occurs; the whole phrase is then looked for."""
    lowered = phrases.select("phrase", F.lower("phrase").alias("_low"))
    lowered = lowered.filter(F.length("_low") - F.length(F.replace("_low", F.lit(" "), F.lit(""))) <= 2)
    length = F.coalesce(*[F.when(F.length("_low") >= n, F.lit(n)) for n in START_LENGTHS])
    starts = lowered.withColumn("_start", F.substring("_low", F.lit(1), length))

    texts = rows.filter(F.size("tokens") >= 3).select(key, F.array_join("tokens", " ").alias("_text"))
    split = texts.select(key, F.split("_text", "").alias("_chars"))
    pieces = F.flatten(F.array(*[_pieces(F.col("_chars"), n) for n in START_LENGTHS]))
    # An outer explode and a null filter keep the optimizer from computing the pieces twice.
    pieces = split.select(key, F.explode_outer(F.array_distinct(pieces)).alias("_start"))
    met = pieces.filter(F.col("_start").isNotNull()).join(starts, "_start").select(key, "phrase", "_low")
    found = met.join(texts, key).filter(F.contains("_text", "_low"))
    found = found.groupBy(key).agg(F.array_sort(F.collect_set("phrase")).alias("phrases"))
    none = F.array().cast("array<string>")
    return rows.select(key).join(found, key, "left").select(key, F.coalesce("phrases", none).alias("phrases"))


def _pieces(chars: Column, n: int) -> Column:
    """Every run of ``n`` characters."""
    if n == 0:
        return F.array(F.lit(""))
    runs = F.transform(F.sequence(F.lit(1), F.size(chars) - n + 1), lambda i: F.array_join(F.slice(chars, i, n), ""))
    return F.when(F.size(chars) >= n, runs).otherwise(F.array().cast("array<string>"))


def dictionary_table(spark: SparkSession, mapping: dict[str, list[str]]) -> DataFrame:
    """A category -> phrases mapping as the ``(category, phrases)`` dictionary table."""
    return spark.createDataFrame(list(mapping.items()), "category string, phrases array<string>")
