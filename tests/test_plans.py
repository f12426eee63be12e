"""Physical plans: pruning and pushdown reach the scan, and no Python runs in JVM-only jobs."""

from __future__ import annotations

from tapline.plans import cleaning, gold, listings, monitoring, quality, reports
from tests.conftest import tables_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_its_columns(spark):
    plan = physical(gold.gold_counts_clean(spark, tables_dir("sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<brewery_type:string,state:string,country:string>")
    assert "partial_count" in plan


def test_filters_reach_the_scan(spark):
    plan = physical(listings.duplicate_listing_ids(spark, tables_dir("sf0.001")))
    assert "DataFilters: [isnotnull(id" in plan


def test_no_python_in_jvm_only_jobs(spark):
    folder = tables_dir("sf0.001")
    for fn in (gold.gold_counts_standardized, cleaning.clean_silver, quality.quality_report,
               quality.quality_gate_per_run, reports.country_value_counts, monitoring.run_summary,
               listings.duplicate_listing_ids, listings.approx_distinct_listings_by_country):
        plan = physical(fn(spark, folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan
