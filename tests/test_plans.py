"""Physical plans: pruning, pushdown, no shuffle or Python where none is needed."""

from __future__ import annotations

import os

from blotter.plans import analytics
from conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_scans_read_only_needed_columns(spark):
    main = spark.read.parquet(os.path.join(data_root(), "sf0.01", "incident_main.parquet"))
    plan = plan_of(analytics.cyber_by_area(main))
    assert "ReadSchema: struct<AREA_ID:int,CRIME_TYPE_ID:int>" in plan
    assert "PushedFilters: [In(CRIME_TYPE_ID" in plan


def test_top_k_is_a_distributed_take_ordered(spark):
    main = spark.read.parquet(os.path.join(data_root(), "sf0.01", "incident_main.parquet"))
    assert "TakeOrderedAndProject" in plan_of(analytics.premises_top_k(main))
    assert "TakeOrderedAndProject" in plan_of(analytics.location_hotspots(main))
