"""Daily shipment volume forecast per origin branch.

For each branch, the forecast for a future day is the branch's weighted mean volume on
that weekday over all weeks of data (days without shipments count as zero). A week counts
half as much as one ``half_life_weeks`` later, so the level follows recent weeks. Everything
is one per-branch aggregate, which is robust to hot branches and easy to audit. The horizon starts
the day after the last transaction date in the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.plans.analytics import key_to_date
from parcelhouse.plans.reports import bounded_broadcast


def daily_volume_forecast(fact: DataFrame, dim_branch: DataFrame, horizon_days: int = 28,
                          half_life_weeks: float = 4.0) -> DataFrame:
    daily = fact.groupBy("origin_branch_key", "transaction_date_key").agg(F.count(F.lit(1)).alias("n"))
    daily = daily.select("origin_branch_key", key_to_date("transaction_date_key").alias("day"), "n")
    last = key_to_date(fact.select(F.max("transaction_date_key")).scalar())
    first = key_to_date(fact.select(F.min("transaction_date_key")).scalar())
    fade = 0.5 ** (1 / half_life_weeks)
    weeks = F.floor(F.datediff(last, first) / 7) + 1
    all_weights = (1 - F.pow(F.lit(fade), weeks)) / (1 - fade)
    weight = F.pow(F.lit(fade), F.floor(F.datediff(last, F.col("day")) / 7))
    per_weekday = daily.groupBy("origin_branch_key", F.dayofweek("day").alias("weekday")).agg(
        F.sum(F.col("n") * weight).alias("total")
    )
    branches = daily.select("origin_branch_key").distinct()
    horizon = branches.select(
        "origin_branch_key",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date"),
    )
    forecast = horizon.join(
        per_weekday, (horizon["origin_branch_key"].eqNullSafe(per_weekday["origin_branch_key"]))
        & (F.dayofweek("forecast_date") == per_weekday["weekday"]), "left"
    ).select(
        horizon["origin_branch_key"], "forecast_date",
        (F.coalesce(F.col("total"), F.lit(0)) / all_weights).cast("double").alias("forecast_shipments"),
    )
    names = bounded_broadcast(dim_branch.select(F.col("branch_key").alias("origin_branch_key"),
                                                F.col("branch_id").alias("origin_branch_id")))
    return forecast.join(names, "origin_branch_key", "left").select(
        "origin_branch_id", "forecast_date", "forecast_shipments"
    )
