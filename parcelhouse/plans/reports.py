"""Star-schema reports over the stored fact and dimensions.

Every report aggregates the fact first on surrogate keys (map-side combined, so a hot
customer or service never lands whole in one task) and only then attaches labels from
the dimensions. Small dimensions (service, status, branch, date) are broadcast once
their size is checked; large ones are joined after aggregation, when the aggregated
side has at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.operators.facts import BROADCAST_MAX_ROWS, SMALL_DIMENSIONS, has_at_most, hot_ids, spread_join
from parcelhouse.schemas import DIMENSIONS, ROLE_KEYS

MONEY = ["shipping_fee", "insurance_fee", "discount_amount", "total_amount"]

CUBE_SCHEMA = T.StructType([
    T.StructField("grouping_level", T.IntegerType(), True),
    T.StructField("year_number", T.IntegerType(), True),
    T.StructField("service_code", T.StringType(), True),
    T.StructField("origin_region", T.StringType(), True),
    *[T.StructField(c, T.LongType(), True) for c in ("shipments", "delivered_shipments", "late_shipments")],
    *[T.StructField(c, T.DecimalType(28, 2), True) for c in (
        "total_shipping_fee", "total_insurance_fee", "total_discount_amount", "total_revenue")],
])


def _sum28(c: str) -> Column:
    return F.sum(c).cast("decimal(28,2)")


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when the row count is checked to be within ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def revenue_by_service(fact: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Shipments, fees, discounts, revenue and late shipments per service name.

    Aggregates per service_key first, then attaches names and re-aggregates by name,
    because several keys may share one name and unmatched keys form a NULL group.
    """
    per_key = fact.groupBy("service_key").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in MONEY],
        F.count_if(F.col("is_late")).alias("late"),
    )
    names = bounded_broadcast(dim_service.select("service_key", "service_name"))
    labelled = per_key.join(names, "service_key", "left")
    return (
        labelled.groupBy("service_name")
        .agg(
            F.sum("n").cast("long").alias("total_shipments"),
            _sum28("shipping_fee").alias("total_shipping_fee"),
            _sum28("insurance_fee").alias("total_insurance_fee"),
            _sum28("discount_amount").alias("total_discount_amount"),
            _sum28("total_amount").alias("total_revenue"),
            F.sum("late").cast("long").alias("total_late_shipments"),
        )
        .orderBy(F.desc("total_shipments"), F.asc_nulls_last("service_name"))
    )


def service_summary(fact: DataFrame, dim_service: DataFrame) -> DataFrame:
    return revenue_by_service(fact, dim_service).select(
        "service_name", "total_shipments", "total_revenue", "total_late_shipments"
    )


def revenue_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("total_fact_rows"),
        _sum28("shipping_fee").alias("total_shipping_fee"),
        _sum28("insurance_fee").alias("total_insurance_fee"),
        _sum28("discount_amount").alias("total_discount_amount"),
        _sum28("total_amount").alias("total_revenue"),
    )


def star_detail(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Each fact row with the labels of its nine dimension roles (left joins on keys)."""
    def label(table: str, key: str, attr: str, fact_key: str, alias: str) -> DataFrame:
        return dims[table].select(F.col(key).alias(fact_key), F.col(attr).alias(alias))

    out = fact.select(
        "shipment_id", "awb_number", "transaction_date_key", "customer_key", "origin_branch_key",
        "destination_branch_key", "service_key", "courier_key", "package_key", "payment_key",
        "status_key", "shipping_fee", "total_amount", "is_late",
    )
    dates = bounded_broadcast(dim_date.select(F.col("date_key").alias("transaction_date_key"),
                                              F.col("full_date").alias("transaction_date")))
    out = out.join(dates, "transaction_date_key", "left")
    joins = [
        ("dim_customer", "customer_key", "customer_name", "customer_key", "customer_name", False),
        ("dim_branch", "branch_key", "branch_name", "origin_branch_key", "origin_branch", True),
        ("dim_branch", "branch_key", "branch_name", "destination_branch_key", "destination_branch", True),
        ("dim_service", "service_key", "service_name", "service_key", "service_name", True),
        ("dim_courier", "courier_key", "courier_name", "courier_key", "courier_name", False),
        ("dim_package", "package_key", "package_type", "package_key", "package_type", False),
        ("dim_payment", "payment_key", "payment_method", "payment_key", "payment_method", False),
        ("dim_status", "status_key", "status_name", "status_key", "status_name", True),
    ]
    hot = hot_ids(fact, [fact_key for *_, fact_key, _, small in joins if not small])
    for table, key, attr, fact_key, alias, small in joins:
        lookup = label(table, key, attr, fact_key, alias)
        if small:
            out = out.join(bounded_broadcast(lookup), fact_key, "left")
        else:
            out = spread_join(out, lookup.withColumnRenamed(fact_key, "__bk"), fact_key, hot[fact_key])
    return out.select(
        "shipment_id", "awb_number", "transaction_date", "customer_name", "origin_branch",
        "destination_branch", "service_name", "courier_name", "package_type", "payment_method",
        "status_name", "shipping_fee", "total_amount", "is_late",
    )


def star_ids(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Each fact row with the business ids and codes that its keys name, NULL where they name none."""
    dates = bounded_broadcast(dim_date.select(F.col("date_key").alias("transaction_date_key"),
                                              F.col("full_date").alias("transaction_date")))
    out = fact.select("shipment_id", "transaction_date_key", *[key for key, _, _ in ROLE_KEYS], "total_amount")
    out = out.join(dates, "transaction_date_key", "left")
    large = [key for key, table, _ in ROLE_KEYS if table not in SMALL_DIMENSIONS]
    hot = hot_ids(fact, large)
    for key, table, name in ROLE_KEYS:
        lookup = dims[table].select(F.col(DIMENSIONS[table].surrogate_key).alias("__bk"),
                                    F.col(DIMENSIONS[table].business_key).alias(name))
        if key in large:
            out = spread_join(out, lookup, key, hot[key])
        else:
            out = out.join(bounded_broadcast(lookup), out[key] == F.col("__bk"), "left").drop("__bk")
    return out.select("shipment_id", "transaction_date", *[name for _, _, name in ROLE_KEYS], "total_amount")


def _with_calendar(fact: DataFrame, dim_date: DataFrame, parts: list[str]) -> DataFrame:
    cal = bounded_broadcast(dim_date.select(F.col("date_key").alias("transaction_date_key"), *parts))
    return fact.join(cal, "transaction_date_key", "left")


def shipment_performance(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly shipments with delivered, failed, returned and cancelled rates."""
    per_day = fact.groupBy("transaction_date_key").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c)).alias(c) for c in ("is_delivered", "is_failed", "is_returned", "is_cancelled")],
    )
    monthly = _with_calendar(per_day, dim_date, ["year_number", "month_number"]).groupBy(
        "year_number", "month_number"
    ).agg(
        F.sum("n").cast("long").alias("shipments"),
        *[F.sum(c).alias(c) for c in ("is_delivered", "is_failed", "is_returned", "is_cancelled")],
    )
    return monthly.select(
        "year_number", "month_number", "shipments",
        _rate(F.col("is_delivered"), F.col("shipments")).alias("delivered_rate"),
        _rate(F.col("is_failed"), F.col("shipments")).alias("failed_rate"),
        _rate(F.col("is_returned"), F.col("shipments")).alias("returned_rate"),
        _rate(F.col("is_cancelled"), F.col("shipments")).alias("cancelled_rate"),
    )


def revenue_by_period(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Money sums by year, quarter and month with quarter, year and grand subtotals."""
    per_day = fact.groupBy("transaction_date_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in MONEY]
    )
    cal = _with_calendar(per_day, dim_date, ["year_number", "quarter_number", "month_number"])
    return cal.rollup("year_number", "quarter_number", "month_number").agg(
        F.sum("n").cast("long").alias("shipments"),
        _sum28("shipping_fee").alias("total_shipping_fee"),
        _sum28("insurance_fee").alias("total_insurance_fee"),
        _sum28("discount_amount").alias("total_discount_amount"),
        _sum28("total_amount").alias("total_revenue"),
    )


def branch_performance(fact: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Shipments, revenue and late rate per branch key in its origin and destination roles."""
    names = bounded_broadcast(dim_branch.select("branch_key", "branch_id", "branch_name"))
    frames = []
    for role, key in (("origin", "origin_branch_key"), ("destination", "destination_branch_key")):
        agg = fact.groupBy(F.col(key).alias("branch_key")).agg(
            F.count(F.lit(1)).cast("long").alias("shipments"),
            _sum28("total_amount").alias("revenue"),
            F.count_if(F.col("is_late")).alias("late"),
            F.count("delay_days").alias("known"),
        )
        frames.append(agg.join(names, "branch_key", "left").select(
            F.lit(role).alias("role"), "branch_id", "branch_name", "shipments", "revenue",
            _rate(F.col("late"), F.col("known")).alias("late_rate"),
        ))
    return frames[0].unionByName(frames[1])


def courier_performance(fact: DataFrame, dim_courier: DataFrame) -> DataFrame:
    """Per courier key: shipments, delivered rate, late rate and mean delay."""
    agg = fact.groupBy("courier_key").agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.count_if(F.col("is_delivered")).alias("delivered"),
        F.count_if(F.col("is_late")).alias("late"),
        F.count("delay_days").alias("known"),
        F.avg("delay_days").alias("avg_delay_days"),
    )
    names = dim_courier.select("courier_key", "courier_id", "courier_name")
    return agg.join(names, "courier_key", "left").select(
        "courier_id", "courier_name", "shipments",
        _rate(F.col("delivered"), F.col("shipments")).alias("delivered_rate"),
        _rate(F.col("late"), F.col("known")).alias("late_rate"),
        F.col("avg_delay_days").cast("double").alias("avg_delay_days"),
    )


def delay_analysis(fact: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Shipments per service code and delay value; unknown (NULL) and on-time (0) differ."""
    agg = fact.groupBy("service_key", "delay_days").agg(F.count(F.lit(1)).alias("n"))
    codes = bounded_broadcast(dim_service.select("service_key", "service_code"))
    return agg.join(codes, "service_key", "left").groupBy("service_code", "delay_days").agg(
        F.sum("n").cast("long").alias("shipments")
    )


def clean_shipments_preview(clean: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` clean shipments by shipment id, for inspection (a distributed top-k)."""
    return clean.select(
        "shipment_id", "transaction_date", "service_code", "status_code", "total_amount", "is_late"
    ).orderBy("shipment_id").limit(n)


def cube_aggregate(fact: DataFrame, dim_date: DataFrame, dim_service: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Additive measures over year, service code and origin region with every subtotal.

    ``grouping_level`` is the bit mask of rolled-up dimensions (4 year, 2 service,
    1 region), so a NULL member is told apart from a subtotal. The fact is first
    aggregated on its keys, so the cube itself runs over a small input.
    """
    measures = [
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("is_delivered")).alias("delivered_shipments"),
        F.count_if(F.col("is_late")).alias("late_shipments"),
        *[F.sum(c).alias(c) for c in MONEY],
    ]
    per_key = fact.groupBy("transaction_date_key", "service_key", "origin_branch_key").agg(*measures)
    years = bounded_broadcast(dim_date.select(F.col("date_key").alias("transaction_date_key"), "year_number"))
    services = bounded_broadcast(dim_service.select("service_key", "service_code"))
    regions = bounded_broadcast(dim_branch.select(F.col("branch_key").alias("origin_branch_key"),
                                                  F.col("region").alias("origin_region")))
    labelled = (
        per_key.join(years, "transaction_date_key", "left")
        .join(services, "service_key", "left")
        .join(regions, "origin_branch_key", "left")
    )
    return labelled.cube("year_number", "service_code", "origin_region").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("shipments").cast("long").alias("shipments"),
        F.sum("delivered_shipments").cast("long").alias("delivered_shipments"),
        F.sum("late_shipments").cast("long").alias("late_shipments"),
        _sum28("shipping_fee").alias("total_shipping_fee"),
        _sum28("insurance_fee").alias("total_insurance_fee"),
        _sum28("discount_amount").alias("total_discount_amount"),
        _sum28("total_amount").alias("total_revenue"),
    ).select(
        "grouping_level", "year_number", "service_code", "origin_region", "shipments",
        "delivered_shipments", "late_shipments", "total_shipping_fee", "total_insurance_fee",
        "total_discount_amount", "total_revenue",
    )

