"""Physical-plan checks: native work stays in the JVM, hot keys combine map-side, top-k stays
linear, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from rostrum.plans import competitions, listings, motions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [motions.motions_table, motions.vietnamese_table, motions.translation_miss_counts, listings.cleaned_listings,
     listings.match_amenities, competitions.feed_duplicate_records],
)
def test_native_jobs_run_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_latest_record_per_key_combines_map_side(spark, sf001):
    plan = plan_of(motions.motion_store_of(spark, sf001))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_top_k_is_take_ordered(spark, sf001):
    df = motions.latest_motions(spark, sf001)
    df.collect()
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan


def test_search_scan_reads_no_array_column(spark, sf001):
    df = motions.search_motions(spark, sf001)
    df.collect()
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("points_for" not in line and "bibliography" not in line for line in scan)


def test_forward_fill_has_no_global_window_over_rows(spark, sf001):
    df = listings.forward_fill_listings(spark, sf001)
    df.collect()
    plan = plan_of(df)
    # Every window is partitioned by post (keys this small never take the bucketed path).
    assert "Window [" in plan
    assert "hashpartitioning(post_id" in plan
