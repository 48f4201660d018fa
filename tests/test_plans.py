"""Plan shape: filters reach the scan, columns are pruned, no Python evaluation in hot paths."""

from __future__ import annotations

from bytovka.markets import SALE
from bytovka.plans import dashboard, ingest, models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heatmap_filters_are_pushed_to_the_scan(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(dashboard.price_heatmap(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "IsNotNull(latitude)" in plan and "GreaterThanOrEqual(price_per_m2,50000.00)" in plan
    assert "ReadSchema: struct<hash_id:bigint,price_per_m2:decimal(10,2),latitude:decimal(10,7),longitude:decimal(10,7)>" in plan


def test_market_filter_reaches_the_landing_scan(spark, tables_dir):
    plan = _plan(ingest.classify_market(spark, tables_dir, SALE).classified)
    assert "EqualTo(market,sale)" in plan


def test_no_python_evaluation_in_dashboard_and_ingest_plans(spark, tables_dir):
    jobs = [dashboard.map_colours, dashboard.lift_search, dashboard.dashboard_features, ingest.flatten_list_pages,
            ingest.decode_detail_pages, ingest.quarantined_summaries, models.sale_training_features]
    for job in jobs:
        plan = _plan(job(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_k_per_market_uses_a_partial_group_limit(spark, tables_dir):
    plan = _plan(dashboard.newest_listings(spark, tables_dir))
    assert "WindowGroupLimit" in plan
