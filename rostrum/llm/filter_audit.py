"""Which documents does each quality filter remove, for every order in which the filters can run?

Every document gets a mask with one bit for each filter that it fails.  Only the counts of documents
by part and mask matter from there on: at most one cell for each part and set of filters.  A recursive
query then extends sequences of filters by each letter not yet used, and says at every level what the
new filter does to each mask: keep, remove, or find already removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import stored

SPACE = r"[\x20\x09-\x0D]+"

# {cells} is a table and :filters the letters.  `applied` holds the bits of the filters before the step's own.
AUDIT = """
WITH RECURSIVE steps (sequence, step, bit, applied, mask) AS (
    SELECT DISTINCT '', 0, 0, 0, mask FROM {cells}
    UNION ALL
    SELECT concat(sequence, substring(:filters, place + 1, 1)), step + 1, shiftleft(1, place), applied | bit, mask
    FROM steps LATERAL VIEW explode(sequence(0, length(:filters) - 1)) AS place
    WHERE (applied | bit) & shiftleft(1, place) = 0
),
outcomes AS (
    SELECT part, sequence, step, bit,
        sum(if(mask & (applied | bit) = 0, docs, 0)) AS kept,
        sum(if(mask & bit <> 0 AND mask & applied = 0, docs, 0)) AS removed,
        sum(if(mask & bit <> 0 AND mask & applied <> 0, docs, 0)) AS redundant,
        sum(if(mask = bit, docs, 0)) AS unique_fails,
        sum(if(mask & bit <> 0 AND mask & applied = 0, good, 0)) AS good_lost,
        sum(if(mask & bit <> 0 AND mask & applied = 0, toxic, 0)) AS toxic_lost
    FROM steps JOIN {cells} USING (mask)
    WHERE step > 0
    GROUP BY part, sequence, step, bit
),
orders AS (
    SELECT filter_order, left(filter_order, step) AS sequence
    FROM (SELECT DISTINCT sequence AS filter_order, explode(sequence(1, step)) AS step
          FROM steps WHERE step = length(:filters))
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, bit) AS shapley
FROM outcomes JOIN orders USING (sequence)
"""


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone; each column is true for a text that fails."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text) * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: how many documents of each part fail the same filters.

    The filters A to D are those of ``text_failures``; E fails a text that a document with a smaller
    id has too, anywhere in the table.  Bit 0 of ``mask`` stands for A.  ``good`` and ``toxic`` count
    the documents labelled ``quality`` 1 and ``toxic`` 1; of repeated labels the larger counts.

    A null text counts as empty and a null part as the empty string.  Rows without an id neither fail
    E nor make others fail it; rows that share an id count once each and don't fail E because of each
    other.  Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    failures = text_failures(text)
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures.values())), F.lit(0))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        mask.alias("mask"),
    )
    marked = labels.groupBy(F.col("doc_id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marks = [F.coalesce(m, F.lit(False)).alias(m) for m in ("good", "toxic")]
    rows = rows.join(marked, "doc_id", "left").select("doc_id", "part", "digest", "mask", *marks)
    # Equal texts share their mask, so only counts and the smallest id of each text go on.
    same = ["digest", "mask", "part", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *same).count()
    has_id = F.col("doc_id").isNotNull()
    groups = by_id.groupBy(*same).agg(
        F.sum("count").alias("docs"),
        F.sum(F.when(has_id, 0).otherwise(F.col("count"))).alias("without_id"),
        F.min(F.when(has_id, F.struct("doc_id", "count"))).alias("first"),
    )
    smallest = groups.groupBy("digest").agg(F.min("first.doc_id").alias("smallest"))
    groups = groups.join(smallest, "digest")
    owns = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.count")).otherwise(0)
    copy_bit = 1 << len(failures)
    split = F.explode(
        F.array(
            F.struct(F.col("mask").alias("mask"), (F.col("without_id") + owns).alias("docs")),
            F.struct((F.col("mask") + copy_bit).alias("mask"), (F.col("docs") - F.col("without_id") - owns).alias("docs")),
        )
    )
    cells = groups.select("part", "good", "toxic", split.alias("cell")).filter("cell.docs > 0")
    return cells.groupBy("part", F.col("cell.mask").alias("mask")).agg(
        F.sum("cell.docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("cell.docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("cell.docs")).otherwise(0)).alias("toxic"),
    )


def audit_filter_orders(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at its place in every order of ``filters``, one row per part, order and step.

    ``cells`` are those of ``failure_cells``; letter i of ``filters`` names bit i of their masks.
    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant`` ones fail
    its filter but went earlier, and ``unique_fails`` fail no other filter.  ``shapley`` adds up what the
    filter removes over all orders; divided by their number it is the filter's fair share of the removals.
    """
    return cells.sparkSession.sql(AUDIT, {"filters": filters}, cells=stored(cells, "filter-cells"))
