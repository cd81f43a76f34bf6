"""Physical plans: no Python evaluation, pruned scans and bounded broadcasts."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelhouse import jobs
from parcelhouse.operators import tracking
from parcelhouse.operators.facts import fact_rows, small_dimension_flags
from parcelhouse.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_shipments", "clean_customers", "clean_packages", "clean_payments"])
def test_cleaning_stays_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_reads_only_what_it_needs(spark, small_dir):
    wh = jobs.loaded_warehouse(spark, small_dir)
    plan = reports.revenue_by_service(wh.fact(), wh.dimension("dim_service"))._jdf.queryExecution() \
        .executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "total_amount" in line]
    assert read and "customer_key" not in read[0] and "shipment_id" not in read[0]
    assert "Broadcast" in plan


def test_fact_sized_dimensions_are_never_broadcast(spark, small_dir):
    wh = jobs.loaded_warehouse(spark, small_dir)
    dims = wh.dimensions()
    flags = small_dimension_flags(dims)
    assert set(flags) == {"dim_branch", "dim_service", "dim_status"}
    rows = fact_rows(wh.clean("shipments"), dims, flags,
                     wh.clean("packages").select("package_id", "weight"), None)
    logical = rows._jdf.queryExecution().optimizedPlan().toString()
    for line in logical.splitlines():
        if "broadcast" in line.lower():
            assert "package_key" not in line and "payment_key" not in line and "customer_key" not in line


def test_key_lookups_shuffle_only_the_ids(spark, small_dir):
    plan = jobs.resolve_shipment_keys(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    whole_row = next(line for line in lines if "awb_number" in line)
    assert "xxhash64(" in whole_row and sum("xxhash64(" in line for line in lines) == 1


def _shuffles_above(plan: str, column: str) -> int:
    """Number of exchanges that the rows of the scan with ``column`` pass."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and column in line)
    depth, found = lines[at].index("FileScan"), 0
    for line in reversed(lines[:at]):
        start = next((i for i, c in enumerate(line) if c.isalpha()), depth)
        if start < depth:
            depth, found = start, found + line[start:].startswith("Exchange")
    return found


def test_model_features_are_joined_once(spark, small_dir):
    features = jobs._features(jobs.loaded_warehouse(spark, small_dir))
    assert "Join" not in features._jdf.queryExecution().optimizedPlan().toString()


def test_milestones_shuffle_scans_once(spark, small_dir):
    plan = _plan(tracking.milestones(jobs._events(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning(shipment_id") == plan.count("Exchange") == 1
