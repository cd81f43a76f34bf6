"""Analyses without reference SQL, checked against brute force or exact counterparts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelhouse import jobs
from parcelhouse.plans.entities import customer_entity_resolution
from parcelhouse.schemas import CLEAN_SCHEMAS


def test_entity_resolution_matches_union_find(spark):
    # Made-up customers: a chain linked through alternating emails and phones, an id linked
    # only through a repeated row, contacts equal to 'Unknown' that must not link, a loner.
    rows = [
        ("C05", "a@x.test", "100"), ("C03", "a@x.test", "200"), ("C09", "b@x.test", "200"),
        ("C01", "b@x.test", "300"), ("C07", "c@x.test", "300"), ("C07", "d@x.test", "900"),
        ("C20", "d@x.test", "Unknown"), ("C30", "Unknown", "Unknown"), ("C31", "Unknown", "Unknown"),
        ("C40", "e@x.test", "400"),
    ]
    schema = CLEAN_SCHEMAS["customers"]
    full = [(cid, "N", "Individual", "Male", phone, email, "Bandung", "Jabar", None, True) for cid, email, phone in rows]
    df = spark.createDataFrame(full, schema)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_entity_resolution(df).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_contact = defaultdict(list)
    for cid, email, phone in rows:
        find(cid)
        for contact in (("e", email), ("p", phone)):
            if contact[1] != "Unknown":
                by_contact[contact].append(cid)
    for ids in by_contact.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for cid in parent:
        groups[find(cid)].add(cid)
    expected = {cid: (min(g), len(g)) for g in groups.values() for cid in g}
    assert got == expected
    assert got["C20"] == ("C01", 6) and got["C30"] == ("C30", 1)


@pytest.fixture(scope="module")
def fact(spark, medium_dir):
    return jobs.loaded_warehouse(spark, medium_dir).fact()


def test_approximate_distinct_within_ten_percent(spark, medium_dir):
    exact = {(r.year_number, r.month_number): r.active_customers
             for r in jobs.monthly_active_customers(spark, medium_dir).collect()}
    approx = {(r.year_number, r.month_number): r.approx_customers
              for r in jobs.approx_distinct_customers_by_month(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n, key


def test_delay_quantiles_respect_rank_bounds(spark, medium_dir, fact):
    services = jobs.loaded_warehouse(spark, medium_dir).dimension("dim_service").select("service_key", "service_code")
    values = defaultdict(list)
    for r in fact.where("delay_days IS NOT NULL").join(services, "service_key", "left").select(
            "service_code", "delay_days").collect():
        values[r.service_code].append(r.delay_days)
    for r in jobs.approx_delay_quantiles(spark, medium_dir).collect():
        xs = values[r.service_code]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            smaller = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert v in xs
            assert smaller <= (q + 0.01) * len(xs) and at_most >= (q - 0.01) * len(xs), (r.service_code, q)


def test_heavy_customers(spark, medium_dir, fact):
    ids = jobs.loaded_warehouse(spark, medium_dir).dimension("dim_customer").select("customer_key", "customer_id")
    n = fact.count()
    counts = {r.customer_id: r["count"] for r in fact.where("customer_key IS NOT NULL").join(ids, "customer_key")
              .groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.est_shipments for r in jobs.approx_heavy_customers(spark, medium_dir).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_cube_subtotals_add_up(spark, medium_dir):
    cube = jobs.cube_aggregate(spark, medium_dir)
    total = cube.where("grouping_level = 7").first()
    totals = jobs.revenue_totals(spark, medium_dir).first()
    assert (total.shipments, total.total_revenue) == (totals.total_fact_rows, totals.total_revenue)
    by_year = cube.where("grouping_level = 3").agg(F.sum("shipments"), F.sum("total_revenue")).first()
    assert tuple(by_year) == (total.shipments, total.total_revenue)
    levels = {r.grouping_level for r in cube.select("grouping_level").distinct().collect()}
    assert levels == set(range(8))


def test_forecast_covers_every_branch_for_four_weeks(spark, medium_dir, fact):
    out = jobs.daily_volume_forecast(spark, medium_dir)
    branches = fact.select("origin_branch_key").distinct().count()
    assert out.count() == branches * 28
    assert out.where("forecast_shipments < 0 OR forecast_shipments IS NULL").count() == 0


def test_latest_status_forecast_and_dashboard_run(spark, medium_dir):
    slices = {r.slice for r in jobs.cube_dashboard_queries(spark, medium_dir).select("slice").distinct().collect()}
    assert slices == {"total", "by_year", "by_service", "by_region", "year_by_service", "year_by_region"}


def test_models_beat_their_bars(spark):
    """Held-out quality at the scale where the holdout is large enough to measure."""
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    fact = jobs.loaded_warehouse(spark, folder).fact().where("delay_days IS NOT NULL").select(
        "shipment_id", "is_late", "actual_days", "estimated_days").dropDuplicates(["shipment_id"])
    late = jobs.late_delivery_model(spark, folder).where("is_holdout").join(fact, "shipment_id")
    assert late.count() >= 10_000
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(
        late.withColumn("label", F.col("is_late").cast("double")))
    assert auc >= 0.62
    days = jobs.delivery_days_model(spark, folder).where("is_holdout").join(fact, "shipment_id")
    r = days.select(
        F.avg((F.col("predicted_days") - F.col("actual_days")) ** 2).alias("model"),
        F.avg((F.col("estimated_days") - F.col("actual_days")) ** 2).alias("baseline"),
    ).first()
    assert math.sqrt(r.model) <= 0.9 * math.sqrt(r.baseline)
    assert days.where("predicted_days < 0").count() == 0


def test_branch_pair_lead_time_against_brute_force(spark, medium_dir, fact):
    branches = {r.branch_key: r.branch_id for r in
                jobs.loaded_warehouse(spark, medium_dir).dimension("dim_branch").collect()}
    groups = defaultdict(list)
    for r in fact.where("actual_days IS NOT NULL").select(
            "origin_branch_key", "destination_branch_key", "actual_days", "estimated_days").collect():
        groups[(branches.get(r.origin_branch_key), branches.get(r.destination_branch_key))].append(r)
    out = {(r.origin_branch_id, r.destination_branch_id): r for r in jobs.branch_pair_lead_time(spark, medium_dir).collect()}
    assert out.keys() == groups.keys()
    for key, rows in groups.items():
        got, days = out[key], [r.actual_days for r in rows]
        assert got.finished_shipments == len(rows)
        assert abs(got.avg_actual_days - sum(days) / len(days)) < 1e-9
        late = sum(1 for r in rows if r.estimated_days is not None and r.actual_days > r.estimated_days)
        assert abs(got.late_share - late / len(rows)) < 1e-12
        assert got.p90_actual_days in days
        assert sum(1 for x in days if x < got.p90_actual_days) <= 0.91 * len(days)
        assert sum(1 for x in days if x <= got.p90_actual_days) >= 0.89 * len(days)
