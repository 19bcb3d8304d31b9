"""The search endpoint: one table of answers for every language and kind, with and without a
keyword, as the web service would return them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.operators.search import (
    COMPETITION_SEARCH_FIELDS,
    MOTION_SEARCH_FIELDS,
    empty_if_null,
    newest_first,
    search,
)
from rostrum.functions.text import strip_whitespace
from rostrum.operators.text_index import character_runs, search_many
from rostrum.plans.competitions import (
    COMPETITION_DETAILS,
    COMPETITION_KEYWORD,
    load_competition_feed,
    newest_competitions,
)
from rostrum.plans.motions import (
    DETAIL_COLUMNS,
    ENGLISH_KEYWORD,
    VIETNAMESE_KEYWORD,
    motions_table,
    translated_motions,
    vietnamese_table,
)
from rostrum.schemas import COMPETITIONS, MOTIONS
from rostrum.session import ensure_checkpoint_dir, fresh_dir
from rostrum.sources.sinks import read_table, write_overwrite
from rostrum.sources.tables import read_input


def _search_fields(kind: str) -> list[str]:
    return COMPETITION_SEARCH_FIELDS if kind == "competition" else MOTION_SEARCH_FIELDS


def answer(table: DataFrame, kind: str, keyword: str | None, date_col: str) -> DataFrame:
    """Up to six ``(id, motion)`` rows: keyword hits newest first, or the newest rows when the
    keyword is None.  An empty keyword is a real keyword that matches every non-null field."""
    if keyword is None:
        return newest_first(table, date_col).select("id", "motion")
    return search(table, _search_fields(kind), keyword, date_col)


def search_endpoint(
    spark: SparkSession, base: str, keyword: str | None = None, lang: str = "vi", kind: str = "motion"
) -> DataFrame:
    """One search request as the web service answers it: ``kind`` 'motion' searches the English
    (``lang`` 'en') or Vietnamese table, 'competition' the competition table (``lang`` ignored);
    no keyword means the newest six rows.  Returns up to six ``(id, motion)`` rows."""
    searched = [*MOTION_SEARCH_FIELDS, "post_date"]
    if kind == "competition":
        return newest_competitions(read_input(spark, base, "feed_pages"), keyword).select("id", "motion")
    if kind != "motion":
        raise ValueError(f"unknown kind {kind!r}")
    table = motions_table(spark, base, searched) if lang == "en" else vietnamese_table(spark, base, searched)
    return answer(table, "motion", keyword, "posted_on")


def stored_table(spark: SparkSession, tables: str, lang: str = "vi", kind: str = "motion") -> DataFrame:
    """The written table that answers requests of ``kind`` and ``lang``, from the folder ``tables``."""
    names = {("motion", "en"): "motions", ("motion", "vi"): "motions_vi"}
    name = "competitions" if kind == "competition" else names[kind, lang]
    found = read_table(spark, f"{tables}/{name}", COMPETITIONS if kind == "competition" else MOTIONS)
    if found is None:
        raise FileNotFoundError(f"no table {name} in {tables}")
    return found


def stored_search(
    spark: SparkSession, tables: str, keyword: str | None = None, lang: str = "vi", kind: str = "motion"
) -> DataFrame:
    """As ``search_endpoint``, but over tables that the motion and feed jobs have written to ``tables``,
    so a request reads only the searched columns of one table."""
    return answer(stored_table(spark, tables, lang, kind), kind, keyword, "date" if kind == "competition" else "posted_on")


def stored_details(
    spark: SparkSession, tables: str, ids: list[int], lang: str = "vi", kind: str = "motion"
) -> DataFrame:
    """The detail rows of the requested ``ids`` from the written tables; unknown ids give no row."""
    table = stored_table(spark, tables, lang, kind).filter(F.col("id").isin(ids))
    if kind == "competition":
        return table.select(*COMPETITION_DETAILS).withColumn("types", empty_if_null(F.col("types")))
    return table.select(*DETAIL_COLUMNS)


def search_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Six requests answered at once, each row tagged with its request."""
    searched = [*MOTION_SEARCH_FIELDS, "post_date"]
    ensure_checkpoint_dir(spark)
    # Each table answers two requests; checkpointing it keeps its upstream work to one run.
    english = motions_table(spark, base, searched).checkpoint(eager=True)
    memory = read_input(spark, base, "translation_memory")
    vietnamese = translated_motions(english, memory).checkpoint(eager=True)
    feed = read_input(spark, base, "feed_pages")
    requests = [
        (f"motion/en/{ENGLISH_KEYWORD}", answer(english, "motion", ENGLISH_KEYWORD, "posted_on")),
        (f"motion/vi/{VIETNAMESE_KEYWORD}", answer(vietnamese, "motion", VIETNAMESE_KEYWORD, "posted_on")),
        (f"competition/{COMPETITION_KEYWORD}", newest_competitions(feed, COMPETITION_KEYWORD)),
        ("motion/en/none", answer(english, "motion", None, "posted_on")),
        ("motion/vi/none", answer(vietnamese, "motion", None, "posted_on")),
        ("competition/none", newest_competitions(feed)),
    ]
    out = None
    for tag, df in requests:
        tagged = df.select(F.lit(tag).alias("request"), "id", "motion")
        out = tagged if out is None else out.unionByName(tagged)
    return out


# Request source -> kind, language, written table, and the column whose values are asked for.
REQUEST_SOURCES = {
    "motion/en": ("motion", "en", "motions", "topic_name"),
    "motion/vi": ("motion", "vi", "motions_vi", "topic_name"),
    "competition": ("competition", "vi", "competitions", "country"),
}


def write_serving_tables(spark: SparkSession, base: str, tables: str) -> None:
    """Write the English and Vietnamese motions and the competitions to ``tables``, each with the index
    that answers its searches."""
    write_overwrite(motions_table(spark, base), f"{tables}/motions")
    english = stored_table(spark, tables, "en")
    write_overwrite(translated_motions(english, read_input(spark, base, "translation_memory")), f"{tables}/motions_vi")
    load_competition_feed(spark, base, f"{tables}/competitions")
    for kind, lang, name, _ in REQUEST_SOURCES.values():
        runs = character_runs(stored_table(spark, tables, lang, kind), _search_fields(kind))
        write_overwrite(runs, f"{tables}/{name}_runs")


def stored_searches(spark: SparkSession, tables: str, requests: DataFrame) -> DataFrame:
    """``(source, keyword, rank, id, motion)``: the answers to ``requests(source, keyword)`` from the
    tables and indexes that ``write_serving_tables`` wrote; sources are those of ``REQUEST_SOURCES``."""
    answers = None
    for source, (kind, lang, name, _) in REQUEST_SOURCES.items():
        found = search_many(
            stored_table(spark, tables, lang, kind),
            read_table(spark, f"{tables}/{name}_runs"),
            requests.filter(F.col("source") == source),
            _search_fields(kind),
            "date" if kind == "competition" else "posted_on",
        ).select(F.lit(source).alias("source"), "*")
        answers = found if answers is None else answers.unionByName(found)
    return answers


def answer_stored_searches(spark: SparkSession, base: str) -> DataFrame:
    """Write the serving tables once, then search each motion table for all its topics and the
    competitions for all their countries, as the search service would."""
    tables = fresh_dir(spark, "serving")
    write_serving_tables(spark, base, tables)
    requests = None
    for source, (kind, lang, _, column) in REQUEST_SOURCES.items():
        values = stored_table(spark, tables, lang, kind).select(F.lit(source).alias("source"), strip_whitespace(F.col(column)).alias("keyword"))
        requests = values if requests is None else requests.unionByName(values)
    return stored_searches(spark, tables, requests.distinct())
