"""Substring search for many keywords at once, over an index of short character runs.

The index holds, for each row, the runs of up to three characters that start anywhere in its searched
fields.  A keyword can only be in rows that have its rarest run, so keywords meet rows through an
equality join on runs, and only the rows found so are compared with the whole keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.operators.search import RESULT_LIMIT
from rostrum.session import fresh_dir
from rostrum.sources.sinks import write_overwrite

RUN_LENGTH = 3
# Every place in the text, with up to three characters from there on.
RUNS = rf"(?s)(?=(.{{1,{RUN_LENGTH}}}))"
# Stands for a null id in the index and in joins.
NO_ID = -1


def _row_key() -> Column:
    return F.coalesce("id", F.lit(NO_ID))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written and read back, so that its size is known: a few keywords are then sent to the index,
    where otherwise the whole index would be shuffled to meet them."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_overwrite(df, fresh_dir(spark, "keywords")))


def character_runs(table: DataFrame, fields: list[str]) -> DataFrame:
    """``(run, row)``: the distinct runs of each row's ``fields``, in lower case; ``row`` is its id."""
    texts = F.array(*(F.coalesce(F.lower(F.col(f)), F.lit("")) for f in fields))
    runs = F.flatten(F.transform(texts, lambda t: F.regexp_extract_all(t, F.lit(RUNS), F.lit(1))))
    return table.select(F.explode(F.array_distinct(runs)).alias("run"), _row_key().alias("row"))


def rarest_runs(index: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, run)``: of each keyword's runs, the one that the fewest rows have."""
    runs = F.array_distinct(F.regexp_extract_all("keyword", F.lit(RUNS), F.lit(1)))
    whole = F.filter(runs, lambda r: F.length(r) == F.least(F.length("keyword"), F.lit(RUN_LENGTH)))
    asked = keywords.select("keyword", F.explode(whole).alias("run"))
    rows = index.join(asked.select("run").distinct(), "run", "left_semi").groupBy("run").agg(F.count("*").alias("rows"))
    ranked = asked.join(rows, "run", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return ranked.groupBy("keyword").agg(F.min_by("run", F.struct("rows", "run")).alias("run"))


def search_many(
    table: DataFrame, index: DataFrame, keywords: DataFrame, fields: list[str], date_col: str, k: int = RESULT_LIMIT
) -> DataFrame:
    """``(keyword, rank, id, motion)``: for each of ``keywords``, its ``k`` newest hits in ``table``.

    A row is a hit when any of ``fields`` contains the keyword, ignoring case.  Null dates come last,
    ties go to the smaller id and a null id is last.  Null and empty keywords ask nothing, and
    repeated ones are answered once.  ``index`` is what ``character_runs`` gives for ``table``.
    """
    asked = _stored(keywords.select("keyword").filter("keyword <> ''").distinct())
    lower = asked.select(F.lower("keyword").alias("keyword")).distinct()
    length = F.length("keyword")
    # Runs of full length are looked up as they are, shorter keywords by the first characters of runs.
    rarest = _stored(rarest_runs(index, lower.filter(length >= RUN_LENGTH)))
    found = rarest.join(index, "run").select("keyword", "row")
    for size in range(1, RUN_LENGTH):
        starts = index.select(F.left("run", F.lit(size)).alias("keyword"), "row")
        found = found.unionByName(starts.join(lower.filter(length == size), "keyword").distinct())
    contains = [F.coalesce(F.contains(F.lower(F.col(f)), F.col("keyword")), F.lit(False)) for f in fields]
    rows = table.select(_row_key().alias("row"), "id", *dict.fromkeys([*fields, "motion", date_col]))
    hit = contains[0]
    for c in contains[1:]:
        hit = hit | c
    hits = rows.join(found, "row").filter(hit).select("keyword", "id", "motion", date_col)
    newest = Window.partitionBy("keyword").orderBy(F.col(date_col).desc_nulls_last(), F.col("id").asc_nulls_last())
    best = hits.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= k)
    best = best.select(F.col("keyword").alias("lower"), "rank", "id", "motion")
    return asked.join(best, F.lower(asked["keyword"]) == best["lower"]).select("keyword", "rank", "id", "motion")
