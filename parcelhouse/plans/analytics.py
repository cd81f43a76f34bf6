"""Customer, route, payment and package analyses over the star.

The fact is always aggregated on its keys before labels are joined, so hot keys are
combined map-side, and per-customer windows use rank filters that Spark pushes below
the shuffle (``WindowGroupLimit``). No analysis collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.plans.reports import _rate, _sum28, bounded_broadcast


def key_to_date(c: str | Column) -> Column:
    """yyyyMMdd integer key back to a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col.cast("string"), "yyyyMMdd")


def _month(key: str = "transaction_date_key") -> Column:
    """yyyyMM integer of a yyyyMMdd key."""
    return (F.col(key) / 100).cast("int")


def customer_shipment_profile(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer key: shipments, revenue, late count, first/last date and services used."""
    agg = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        _sum28("total_amount").alias("revenue"),
        F.count_if(F.col("is_late")).cast("long").alias("late_shipments"),
        F.min("transaction_date_key").alias("first_key"),
        F.max("transaction_date_key").alias("last_key"),
        F.countDistinct("service_key").cast("long").alias("distinct_services"),
    )
    labels = dim_customer.select("customer_key", "customer_id", "customer_name", "customer_type")
    return agg.join(labels, "customer_key", "left").select(
        "customer_id", "customer_name", "customer_type", "shipments", "revenue", "late_shipments",
        key_to_date("first_key").alias("first_transaction_date"),
        key_to_date("last_key").alias("last_transaction_date"),
        "distinct_services",
    )


def top_customers_by_revenue(fact: DataFrame, dim_customer: DataFrame, n: int = 100) -> DataFrame:
    """Customers ranked 1..n by revenue; ties at the cut are all kept.

    A distributed top-n finds the n-th largest revenue; every customer at or above it
    is kept, and ranks are computed over that small set only.
    """
    per_customer = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum28("total_amount").alias("revenue"), F.count(F.lit(1)).cast("long").alias("shipments")
    )
    cut = per_customer.select("revenue").orderBy(F.desc_nulls_last("revenue")).limit(n).agg(
        F.min("revenue").alias("cut")
    ).scalar()
    top = per_customer.where((F.col("revenue") >= cut) | cut.isNull())
    ranked = top.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("revenue"))).cast("int")
    ).where(F.col("revenue_rank") <= n)
    labels = dim_customer.select("customer_key", "customer_id", "customer_name")
    return ranked.join(labels, "customer_key", "left").select(
        "customer_id", "customer_name", "revenue", "shipments", "revenue_rank"
    )


def route_matrix(fact: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Shipments, revenue, mean delay and late rate between origin and destination regions."""
    per_pair = fact.groupBy("origin_branch_key", "destination_branch_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("revenue"),
        F.sum("delay_days").alias("delay_sum"),
        F.count("delay_days").alias("known"),
        F.count_if(F.col("is_late")).alias("late"),
    )
    regions = bounded_broadcast(dim_branch.select("branch_key", "region"))
    o = regions.select(F.col("branch_key").alias("origin_branch_key"), F.col("region").alias("origin_region"))
    d = regions.select(F.col("branch_key").alias("destination_branch_key"), F.col("region").alias("destination_region"))
    labelled = per_pair.join(o, "origin_branch_key", "left").join(d, "destination_branch_key", "left")
    agg = labelled.groupBy("origin_region", "destination_region").agg(
        F.sum("n").cast("long").alias("shipments"),
        _sum28("revenue").alias("revenue"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("known").alias("known"),
        F.sum("late").alias("late"),
    )
    return agg.select(
        "origin_region", "destination_region", "shipments", "revenue",
        _rate(F.col("delay_sum"), F.col("known")).alias("avg_delay_days"),
        _rate(F.col("late"), F.col("known")).alias("late_rate"),
    )


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_key, yyyyMM) pairs with a fact row; partial aggregation first."""
    return fact.where(F.col("customer_key").isNotNull()).select(
        "customer_key", _month().alias("month")
    ).distinct()


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Exact distinct active and new customers per transaction month."""
    shipments = fact.groupBy(_month().alias("month")).agg(F.count(F.lit(1)).cast("long").alias("shipments"))
    pairs = _customer_months(fact)
    active = pairs.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    first = pairs.groupBy("customer_key").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("new_customers"))
    out = shipments.join(active, "month", "left").join(new, "month", "left")
    return out.select(
        (F.col("month") / 100).cast("int").alias("year_number"),
        (F.col("month") % 100).cast("int").alias("month_number"),
        "shipments",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
    )


def _month_index(month: Column) -> Column:
    return (month / 100).cast("int") * 12 + month % 100


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first-shipment month, counted active in each later month."""
    pairs = _customer_months(fact)
    first = pairs.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    joined = pairs.join(first, "customer_key")
    active = joined.groupBy(
        "cohort_month",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    return active.join(bounded_broadcast(sizes), "cohort_month").select(
        F.col("cohort_month").cast("int").alias("cohort_month"), "months_since", "cohort_size", "active_customers"
    )


def payment_method_mix(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Monthly shipments and revenue per payment method, with COD and paid counts."""
    pay = dim_payment.select("payment_key", "payment_method", "is_cod", "payment_status")
    joined = fact.select("payment_key", "transaction_date_key", "total_amount").join(pay, "payment_key", "left")
    return joined.groupBy(
        (F.col("transaction_date_key") / 10000).cast("int").alias("year_number"),
        ((F.col("transaction_date_key") / 100).cast("int") % 100).cast("int").alias("month_number"),
        "payment_method",
    ).agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        _sum28("total_amount").alias("revenue"),
        F.count_if(F.col("is_cod")).cast("long").alias("cod_shipments"),
        F.count_if(F.col("payment_status") == "Paid").cast("long").alias("paid_shipments"),
    )


def cod_payment_reconciliation(fact: DataFrame, dim_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delivered cash-on-delivery shipments whose payment is not recorded as paid."""
    pay = dim_payment.where(F.col("is_cod") & (F.col("payment_status") != "Paid")).select(
        "payment_key", "payment_id", "payment_status"
    )
    delivered = fact.where(F.col("is_delivered")).select(
        "shipment_id", "payment_key", "total_amount", "delivery_date_key"
    )
    dates = bounded_broadcast(dim_date.select(F.col("date_key").alias("delivery_date_key"),
                                              F.col("full_date").alias("delivery_date")))
    return delivered.join(pay, "payment_key").join(dates, "delivery_date_key", "left").select(
        "shipment_id", "payment_id", "payment_status", "total_amount", "delivery_date"
    )


def overweight_shipments(fact: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Shipments whose package weight exceeds their service's maximum weight."""
    svc = bounded_broadcast(dim_service.select("service_key", "service_code", "max_weight"))
    return (
        fact.select("shipment_id", "service_key", "package_weight")
        .join(svc, "service_key")
        .where(F.col("package_weight").isNotNull() & F.col("max_weight").isNotNull()
               & (F.col("package_weight") > F.col("max_weight")))
        .select(
            "shipment_id", "service_code", "package_weight", "max_weight",
            (F.col("package_weight") - F.col("max_weight")).cast("decimal(11,2)").alias("excess_weight"),
        )
    )


def daily_revenue_running_total(fact: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Daily revenue per service code with its running total since the first day.

    The window partitions by service code over already aggregated days, so each
    window task holds at most one row per calendar day.
    """
    per_key = fact.groupBy("service_key", "transaction_date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")
    )
    codes = bounded_broadcast(dim_service.select("service_key", "service_code"))
    daily = per_key.join(codes, "service_key", "left").groupBy("service_code", "transaction_date_key").agg(
        F.sum("n").cast("long").alias("daily_shipments"), _sum28("revenue").alias("daily_revenue")
    )
    w = Window.partitionBy("service_code").orderBy("transaction_date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "service_code",
        key_to_date("transaction_date_key").alias("transaction_date"),
        "daily_shipments",
        "daily_revenue",
        F.sum("daily_revenue").over(w).cast("decimal(38,2)").alias("running_revenue"),
    )


def largest_shipments_per_customer(fact: DataFrame, dim_customer: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's n largest shipments by total amount, ties kept."""
    w = Window.partitionBy("customer_key").orderBy(F.desc_nulls_last("total_amount"))
    ranked = (
        fact.where(F.col("customer_key").isNotNull())
        .select("customer_key", "shipment_id", "total_amount")
        .withColumn("amount_rank", F.rank().over(w).cast("int"))
        .where(F.col("amount_rank") <= n)
    )
    ids = dim_customer.select("customer_key", "customer_id")
    return ranked.join(ids, "customer_key", "left").select("customer_id", "shipment_id", "total_amount", "amount_rank")


def branch_courier_workload(fact: DataFrame, dim_courier: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Per courier home branch: couriers, shipments, shipments per courier and home pickups."""
    per_pair = fact.where(F.col("courier_key").isNotNull()).groupBy("courier_key", "origin_branch_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    homes = dim_courier.select("courier_key", F.col("branch_id").alias("home_branch_id"))
    origins = bounded_broadcast(dim_branch.select(F.col("branch_key").alias("origin_branch_key"),
                                                  F.col("branch_id").alias("origin_branch_id")))
    joined = per_pair.join(homes, "courier_key").join(origins, "origin_branch_key", "left")
    agg = joined.groupBy("home_branch_id").agg(
        F.countDistinct("courier_key").cast("long").alias("couriers"),
        F.sum("n").cast("long").alias("shipments"),
        F.sum(F.when(F.col("origin_branch_id") == F.col("home_branch_id"), F.col("n")).otherwise(0))
        .cast("long").alias("home_pickups"),
    )
    return agg.select(
        "home_branch_id", "couriers", "shipments",
        _rate(F.col("shipments"), F.col("couriers")).alias("shipments_per_courier"), "home_pickups",
    )


def package_profile(fact: DataFrame, dim_package: DataFrame) -> DataFrame:
    """Shipments, mean fact weight and revenue per package weight category and type."""
    pkg = dim_package.select("package_key", "weight_category", "package_type")
    joined = fact.select("package_key", "package_weight", "total_amount").join(pkg, "package_key", "left")
    return joined.groupBy("weight_category", "package_type").agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.avg(F.col("package_weight").cast("double")).alias("avg_package_weight"),
        _sum28("total_amount").alias("revenue"),
    )


def branch_pair_lead_time(fact: DataFrame, dim_branch: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery lead time per origin and destination branch pair, over finished shipments.

    For shipments with a known actual day count: how many there are, their mean and
    approximate 90th percentile of actual days (rank error at most 1/accuracy of the
    pair's rows), and the share that took longer than estimated. Aggregated on branch
    keys with partial aggregation, then labelled from the branch dimension.
    """
    finished = fact.where(F.col("actual_days").isNotNull())
    per_pair = finished.groupBy("origin_branch_key", "destination_branch_key").agg(
        F.count(F.lit(1)).cast("long").alias("finished_shipments"),
        F.avg(F.col("actual_days").cast("double")).alias("avg_actual_days"),
        F.percentile_approx("actual_days", 0.9, accuracy).cast("int").alias("p90_actual_days"),
        _rate(F.count_if(F.col("actual_days") > F.col("estimated_days")), F.count(F.lit(1))).alias("late_share"),
    )
    ids = bounded_broadcast(dim_branch.select("branch_key", "branch_id"))
    o = ids.select(F.col("branch_key").alias("origin_branch_key"), F.col("branch_id").alias("origin_branch_id"))
    d = ids.select(F.col("branch_key").alias("destination_branch_key"),
                   F.col("branch_id").alias("destination_branch_id"))
    return per_pair.join(o, "origin_branch_key", "left").join(d, "destination_branch_key", "left").select(
        "origin_branch_id", "destination_branch_id", "finished_shipments", "avg_actual_days",
        "p90_actual_days", "late_share",
    )


def refund_on_delivered(fact: DataFrame, dim_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delivered shipments whose payment is marked refunded: a revenue-leak check.

    The payment dimension is filtered to refunded rows before the join, so only those
    payments meet the delivered fact rows; repeated fact rows appear repeatedly.
    """
    refunded = dim_payment.where(F.col("refund_status") == "Refunded").select(
        "payment_key", "payment_id", "payment_method", "refund_status"
    )
    delivered = fact.where(F.col("is_delivered")).select("shipment_id", "payment_key", "total_amount",
                                                           "delivery_date_key")
    dates = bounded_broadcast(dim_date.select(F.col("date_key").alias("delivery_date_key"),
                                              F.col("full_date").alias("delivery_date")))
    return delivered.join(refunded, "payment_key").join(dates, "delivery_date_key", "left").select(
        "shipment_id", "payment_id", "payment_method", "refund_status", "total_amount", "delivery_date"
    )


def customer_reactivation(fact: DataFrame, dim_customer: DataFrame, min_gap_months: int = 3) -> DataFrame:
    """Customers who came back after ``min_gap_months`` or more months without a shipment.

    Works on the distinct (customer, month) pairs, so the window that compares each
    active month with the previous one holds at most one row per calendar month per
    customer, however many shipments a customer sends.
    """
    pairs = _customer_months(fact)
    w = Window.partitionBy("customer_key").orderBy("month")
    gaps = pairs.select(
        "customer_key", "month", F.lag("month").over(w).alias("previous_month")
    ).where(F.col("previous_month").isNotNull()).select(
        "customer_key",
        F.col("previous_month").cast("int").alias("previous_month"),
        F.col("month").cast("int").alias("return_month"),
        (_month_index(F.col("month")) - _month_index(F.col("previous_month"))).cast("int").alias("gap_months"),
    ).where(F.col("gap_months") >= min_gap_months)
    ids = dim_customer.select("customer_key", "customer_id")
    return gaps.join(ids, "customer_key", "left").select("customer_id", "previous_month", "return_month", "gap_months")
