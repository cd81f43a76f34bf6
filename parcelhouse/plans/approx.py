"""Approximate analyses with bounded error, for fact tables too large to count exactly.

- distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
- delay quantiles per service: Greenwald-Khanna summaries (``percentile_approx``);
- heavy customers: a one-pass frequent-items summary (Karp, Schenker and Papadimitriou,
  via ``DataFrame.stat.freqItems``) proposes at most 1/support candidates, whose counts
  are then taken exactly with a filtered aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.plans.reports import bounded_broadcast

# Relative standard deviation of the distinct-count sketch; estimates stay well within
# 10% of the exact value (about five standard deviations).
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    """Exact shipments and approximate distinct customers per transaction month."""
    month = (F.col("transaction_date_key") / 100).cast("int")
    agg = fact.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("long").alias("approx_customers"),
    )
    return agg.select(
        (F.col("month") / 100).cast("int").alias("year_number"),
        (F.col("month") % 100).cast("int").alias("month_number"),
        "shipments",
        "approx_customers",
    )


def approx_delay_quantiles(fact: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of known delays per service code."""
    codes = bounded_broadcast(dim_service.select("service_key", "service_code"))
    known = fact.where(F.col("delay_days").isNotNull()).select("service_key", "delay_days")
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = known.join(codes, "service_key", "left").groupBy("service_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")
    )
    return agg.select(
        "service_code", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_customers(fact: DataFrame, dim_customer: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all fact rows, with their row counts.

    The frequent-items pass keeps every customer above half the share (plus possible
    false positives, never misses); the candidates, at most 2/share of them, are then
    counted exactly, so reported counts carry no estimation error.
    """
    keyed = fact.where(F.col("customer_key").isNotNull()).select("customer_key")
    items = keyed.stat.freqItems(["customer_key"], support=share / 2).first()
    candidates = [c for c in (items[0] if items else []) if c is not None]
    total = fact.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = (
        keyed.where(F.col("customer_key").isin(candidates))
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).cast("long").alias("est_shipments"))
        .where(F.col("est_shipments") >= F.lit(share) * total)
    )
    ids = dim_customer.select("customer_key", "customer_id")
    return counts.join(ids, "customer_key").select("customer_id", "est_shipments")
