"""Handheld scans: clean events, milestones, transit times, branch inventory and stalled parcels.

A parcel's events are ordered by time, at equal times by the usual course of a delivery, then by
branch with unnamed ones last. Exact repeats are merged before any ordering, so neither the
order of rows nor repeated uploads matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.functions import is_blank, norm, status_code_and_name

#: Status codes in the usual course of a delivery, with the column that holds when each was first reached.
MILESTONES = {"ONP": "on_process_at", "TRN": "in_transit_at", "OFD": "out_for_delivery_at", "FAIL": "failed_at",
              "RTR": "returned_at", "DLV": "delivered_at", "CANCEL": "cancelled_at"}
#: Statuses after which a parcel is no longer with a branch.
FINAL = ("DLV", "RTR", "CANCEL")

EVENT_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType(), True), T.StructField("status_code", T.StringType(), True),
    T.StructField("event_time", T.TimestampNTZType(), True), T.StructField("branch_id", T.StringType(), True)])
REJECTED_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in (
    "shipment_id", "status_code", "event_time", "branch_id", "reason")])

_EVENT_TIME = r"""try_cast(case
    when trim(event_time) rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z' then trim(event_time)
    when trim(event_time) rlike '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\\z' then
        regexp_replace(trim(event_time), '^(..)/(..)/(....) (.....)', '$3-$2-$1 $4:00')
    end as timestamp_ntz)"""


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw scans with their clean values in ``clean`` and, where they can't be used, a ``reason``."""
    status, _ = status_code_and_name("status_code")
    branch = F.when(~is_blank("branch_id"), norm("branch_id"))
    clean = F.struct(norm("shipment_id").alias("shipment_id"), status.alias("status_code"),
                     F.expr(_EVENT_TIME).alias("event_time"), branch.alias("branch_id"))
    return raw.withColumn("clean", clean).withColumn(
        "reason", F.when(is_blank("shipment_id"), F.lit("blank_shipment_id"))
        .when(F.col("clean.status_code") == "UNKNOWN", F.lit("unknown_status"))
        .when(F.col("clean.event_time").isNull(), F.lit("unreadable_time")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Scans that name a shipment, a known status and a readable time; repeats stay."""
    return with_reason(raw).where("reason is null").select("clean.*")


def rejected_events(raw: DataFrame) -> DataFrame:
    """The other scans as they came, with the reason."""
    return with_reason(raw).where("reason is not null").select(*REJECTED_EVENT_SCHEMA.fieldNames())


def course(status: str = "status_code") -> Column:
    """The place of a status in the usual course of a delivery."""
    return F.array_position(F.array(*map(F.lit, MILESTONES)), F.col(status))


def in_order() -> Window:
    return Window.partitionBy("shipment_id").orderBy("event_time", course(), F.asc_nulls_last("branch_id"))


def milestones(events: DataFrame) -> DataFrame:
    """One row per shipment: when it first reached each status, its latest event and its distinct events.

    Events are dealt out by shipment first. Repeats would otherwise be sought in whole input files, which hold
    many millions of scans each, and a second shuffle would follow.
    """
    distinct = events.select("shipment_id", "status_code", "event_time").repartition("shipment_id").distinct()
    return distinct.groupBy("shipment_id").agg(
        *[F.min(F.when(F.col("status_code") == code, F.col("event_time"))).alias(name) for code, name in MILESTONES.items()],
        F.max("event_time").alias("last_event_at"), F.count(F.lit(1)).alias("events"),
    ).select("shipment_id", "on_process_at", "in_transit_at", "out_for_delivery_at", "delivered_at", "failed_at",
             "returned_at", "cancelled_at", "last_event_at", "events")


def transit_times(events: DataFrame) -> DataFrame:
    """Stays in a status until a different one is reached, per branch where the stay began.

    The 90th percentile is one of the measured lengths, its rank accurate to a thousandth.
    """
    order = in_order()
    changes = events.distinct().withColumn("before", F.lag("status_code").over(order)).where(
        "before is null or before <> status_code")
    stays = changes.select(
        "branch_id", F.col("status_code").alias("from_status"), F.lead("status_code").over(order).alias("to_status"),
        (F.timestamp_diff("SECOND", "event_time", F.lead("event_time").over(order)) / 3600).alias("hours"))
    return stays.where("to_status is not null").groupBy("branch_id", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("hours").alias("avg_hours"),
        F.percentile_approx("hours", 0.9, 1000).alias("p90_hours"))


def branch_inventory(events: DataFrame) -> DataFrame:
    """Parcels that arrived at and left each branch by day, and how many were there at the day's end.

    A scan without a branch happened where the parcel was last seen.
    """
    order = in_order()
    known = F.last("branch_id", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = (events.distinct().withColumn("known", known)
             .withColumn("place", F.when(~F.col("status_code").isin(*FINAL), F.col("known")))
             .withColumn("left", F.lag("place").over(order)).where("not (place <=> left)"))
    changes = moves.select(F.to_date("event_time").alias("event_date"), F.explode(F.expr(
        "array(struct(place as branch_id, 1L as arrived, 0L as departed), struct(left as branch_id, 0L as arrived, 1L as departed))")).alias("change"),
    ).select("change.*", "event_date").where("branch_id is not null")
    by_day = changes.groupBy("branch_id", "event_date").agg(F.sum("arrived").alias("arrivals"),
                                                            F.sum("departed").alias("departures"))
    until_then = Window.partitionBy("branch_id").orderBy("event_date")
    return by_day.withColumn("on_hand", F.sum(F.col("arrivals") - F.col("departures")).over(until_then))


def last_events(events: DataFrame) -> DataFrame:
    """The last event of each shipment."""
    last = F.max(F.struct("event_time", course().alias("course"), F.col("branch_id").isNull().alias("unnamed"),
                          "branch_id", "status_code"))
    return events.groupBy("shipment_id").agg(last.alias("last")).select(
        "shipment_id", "last.status_code", "last.branch_id", F.col("last.event_time").alias("last_event_at"))


def stalled_shipments(events: DataFrame, min_days: int = 7) -> DataFrame:
    """Parcels under way whose last event lies at least ``min_days`` before the latest event of all."""
    idle = F.timestamp_diff("SECOND", "last_event_at", F.col("latest"))
    last = last_events(events)
    latest = events.select(F.max("event_time")).scalar()
    return (last.where(~F.col("status_code").isin(*FINAL)).withColumn("latest", latest)
            .withColumn("idle_days", F.floor(idle / 86400).cast("int")).where(F.col("idle_days") >= min_days).drop("latest"))


def status_findings(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Shipments whose last scan no booked row agrees with, or that only one side knows."""
    booked = shipments.select("shipment_id", F.col("status_code").alias("booked"), F.lit(None).cast("string").alias("scanned"),
                              F.lit(None).cast("timestamp_ntz").alias("scanned_at"))
    scans = last_events(events).select("shipment_id", F.lit(None).cast("string").alias("booked"),
                                       F.col("status_code").alias("scanned"), F.col("last_event_at").alias("scanned_at"))
    both = booked.unionByName(scans).groupBy("shipment_id").agg(
        F.sort_array(F.collect_set("booked")).alias("statuses"), F.max("scanned").alias("scanned_status"),
        F.max("scanned_at").alias("scanned_at"))
    finding = (F.when(F.size("statuses") == 0, F.lit("unbooked")).when(F.col("scanned_status").isNull(), F.lit("unscanned"))
               .when(~F.array_contains("statuses", F.col("scanned_status")), F.lit("differs")))
    return both.withColumn("finding", finding).where("finding is not null").select(
        "shipment_id", "finding", F.when(F.size("statuses") > 0, F.col("statuses")).alias("booked_statuses"),
        "scanned_status", "scanned_at")
