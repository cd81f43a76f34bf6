"""Data-quality audits over the clean layer and the star.

Counts are written as sums of 0/1 flags, so an empty input gives NULL rather than 0,
matching what an SQL ``SUM(CASE ...)`` profile reports. Every audit is one or two
aggregations with map-side combining; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.schemas import DATE_ROLE_KEYS, DIMENSIONS, ROLE_KEYS


def flag_sum(cond: Column) -> Column:
    """SUM(CASE WHEN cond THEN 1 ELSE 0 END) as a bigint: NULL on an empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _blank_id(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def audit_clean_shipments(clean: DataFrame) -> DataFrame:
    """One-row quality profile of clean shipments."""
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        flag_sum(F.col("transaction_date").isNull()).alias("missing_transaction_date"),
        flag_sum(_blank_id("customer_id")).alias("missing_customer_id"),
        flag_sum(_blank_id("service_code")).alias("missing_service_code"),
        flag_sum(_blank_id("package_id")).alias("missing_package_id"),
        flag_sum(_blank_id("payment_id")).alias("missing_payment_id"),
        flag_sum(F.col("courier_id") == "UNKNOWN").alias("unknown_courier"),
        flag_sum(F.col("status_code") == "UNKNOWN").alias("unknown_status"),
        flag_sum(F.col("estimated_days").isNull()).alias("missing_estimated_days"),
        flag_sum(F.col("delay_days") < 0).alias("negative_delay_days"),
        F.sum("total_amount").cast("decimal(28,2)").alias("transformed_total_revenue"),
    )


FACT_KEY_COLUMNS = ["transaction_date_key"] + [k for k, _, _ in ROLE_KEYS]


def audit_null_keys(fact: DataFrame) -> DataFrame:
    """One-row count of NULL dimension keys and negative delays in the fact."""
    return fact.agg(
        *[flag_sum(F.col(k).isNull()).alias(f"null_{k}") for k in FACT_KEY_COLUMNS],
        flag_sum(F.col("delay_days") < 0).alias("negative_delay_days"),
    )


def _per_id(fact: DataFrame) -> DataFrame:
    """Per shipment id: rows, revenue and rows with a NULL key (hot ids combine map-side)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FACT_KEY_COLUMNS])
    return fact.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.when(any_null, 1).otherwise(0)).alias("null_key_rows"),
    )


def audit_duplicates(fact: DataFrame) -> DataFrame:
    """Rows, exact distinct shipment ids, surplus rows and revenue of the fact."""
    return _per_id(fact).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count("shipment_id").cast("long").alias("distinct_shipments"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
    ).select(
        "fact_rows",
        "distinct_shipments",
        (F.col("fact_rows") - F.col("distinct_shipments")).alias("duplicate_shipment_rows"),
        "total_revenue",
    )


def load_audit_row(load_type: str, raw_shipments: DataFrame, clean_shipments: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """The audit row of one load: layer counts, duplicates, revenue and unresolved keys."""
    per_id = _per_id(fact)
    totals = per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count("shipment_id").cast("long").alias("distinct_shipments"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.coalesce(F.sum("null_key_rows"), F.lit(0)).cast("long").alias("rows_with_null_key"),
    )
    return totals.select(
        F.lit(load_type).alias("load_type"),
        raw_shipments.select(F.count(F.lit(1))).scalar().cast("long").alias("raw_shipments"),
        clean_shipments.select(F.count(F.lit(1))).scalar().cast("long").alias("clean_shipments"),
        "fact_rows",
        "distinct_shipments",
        (F.col("fact_rows") - F.col("distinct_shipments")).alias("duplicate_shipment_rows"),
        "total_revenue",
        "rows_with_null_key",
    )


def reconcile_layers(raw: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Shipment row counts of the raw, clean and fact layers side by side."""
    return raw.agg(F.count(F.lit(1)).cast("long").alias("total_raw_shipments")).select(
        "total_raw_shipments",
        clean.select(F.count(F.lit(1))).scalar().cast("long").alias("total_transformed_shipments"),
        fact.select(F.count(F.lit(1))).scalar().cast("long").alias("total_loaded_fact_shipments"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows) for each named table, combined with UNION ALL."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def audit_constraints(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Violations of the star's declared primary-key, not-null and foreign-key rules.

    pk_<table>: rows whose surrogate key is NULL or shared; nn_<table>: NULL business
    keys; fk_<column>: non-NULL fact keys that match no dimension row.
    """
    keyed = {"dim_date": (dim_date, "date_key", "full_date")}
    for table, spec in DIMENSIONS.items():
        keyed[table] = (dims[table], spec.surrogate_key, spec.business_key)
    keyed["fact_shipment"] = (fact, "shipment_key", None)

    checks = []
    for table, (df, pk, _) in keyed.items():
        per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.where(F.col(pk).isNull() | (F.col("n") > 1)).agg(F.sum("n").alias("v"))
        checks.append(bad.select(F.lit(f"pk_{table}").alias("constraint_name"), F.coalesce("v", F.lit(0)).cast("long").alias("violations")))
    for table, (df, _, bk) in keyed.items():
        if bk is None:
            continue
        checks.append(df.agg(F.count(F.when(F.col(bk).isNull(), 1)).cast("long").alias("violations"))
                      .select(F.lit(f"nn_{table}").alias("constraint_name"), "violations"))
    # One pass counts the fact's rows by key; only these counts meet the dimensions.
    targets = [(k, "dim_date", "date_key") for k, _ in DATE_ROLE_KEYS] + [
        (k, t, DIMENSIONS[t].surrogate_key) for k, t, _ in ROLE_KEYS
    ]
    used = fact.select(F.explode(F.array(*[
        F.struct(F.lit(f"fk_{column}").alias("constraint_name"), F.col(column).cast("long").alias("key"))
        for column, _, _ in targets])).alias("used")).select("used.*").groupBy("constraint_name", "key").agg(
        F.count(F.lit(1)).alias("n"))
    known = reduce(DataFrame.unionByName, [
        keyed[table][0].select(F.lit(f"fk_{column}").alias("constraint_name"), F.col(target).cast("long").alias("key"),
                               F.lit(True).alias("known")).distinct() for column, table, target in targets])
    broken = used.join(known, ["constraint_name", "key"], "left").groupBy("constraint_name").agg(
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("violations"))
    names = fact.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f"fk_{column}") for column, _, _ in targets]))
                                              .alias("constraint_name"))
    checks.append(names.join(broken, "constraint_name", "left").select(
        "constraint_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
    return reduce(DataFrame.unionByName, checks)


def warehouse_audit(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Row counts of the nine star tables, repeated shipments, revenue and missing keys, one row per metric."""
    metrics = {f"rows_{table}": df for table, df in {"dim_date": dim_date, **dims}.items()}
    counts = [df.agg(F.count(F.lit(1)).cast("decimal(28,2)").alias("value")).select(F.lit(name).alias("metric"), "value")
              for name, df in metrics.items()]
    per_id = fact.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"),
        *[flag_sum(F.col(k).isNull()).alias(k) for k in FACT_KEY_COLUMNS])
    totals = per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_fact_shipment"),
        F.count("shipment_id").alias("distinct_shipments"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.count("shipment_id")).alias("duplicate_shipment_rows"),
        F.sum("revenue").alias("total_revenue"),
        *[F.sum(k).alias(f"null_{k}") for k in FACT_KEY_COLUMNS])
    values = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(28,2)").alias("value")) for c in totals.columns
    ])).alias("m")).select("m.*")
    return reduce(DataFrame.unionByName, [*counts, values])


# Shipment references checked against the clean masters: (reference, id column, feed, key).
REFERENCES = [
    ("customer", "customer_id", "customers", "customer_id"),
    ("origin_branch", "origin_branch_id", "branches", "branch_id"),
    ("destination_branch", "destination_branch_id", "branches", "branch_id"),
    ("service", "service_code", "services", "service_code"),
    ("courier", "courier_id", "couriers", "courier_id"),
    ("package", "package_id", "packages", "package_id"),
    ("payment", "payment_id", "payments", "payment_id"),
]


def orphan_references(shipments: DataFrame, clean: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows and distinct ids naming no clean master row, and blank rows.

    Each reference is first reduced to (id, rows) so the anti join against the master
    moves one row per distinct id, and a hot id is combined map-side.
    """
    frames = []
    for ref, col, feed, key in REFERENCES:
        per_id = shipments.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        blank = per_id.where(F.col("id").isNull() | (F.col("id") == "")).agg(F.sum("n").alias("b"))
        masters = clean[feed].select(F.col(key).alias("id")).distinct()
        orphans = per_id.where(F.col("id").isNotNull() & (F.col("id") != "")).join(masters, "id", "left_anti")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).cast("long").alias("orphan_ids"),
            ).select(
                F.lit(ref).alias("reference"), "orphan_rows", "orphan_ids",
                F.coalesce(blank.select("b").scalar(), F.lit(0)).cast("long").alias("blank_rows"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


MASTER_KEYS = [
    ("customers", "customer_id"),
    ("branches", "branch_id"),
    ("services", "service_code"),
    ("couriers", "courier_id"),
    ("packages", "package_id"),
    ("payments", "payment_id"),
    ("shipment_status", "status_code"),
]


def key_conflicts(clean: dict[str, DataFrame]) -> DataFrame:
    """Business keys of the clean masters that still carry two or more versions."""
    frames = [
        clean[feed].groupBy(F.col(key).alias("business_key")).agg(F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("versions") > 1)
        .select(F.lit(feed).alias("table_name"), "business_key", "versions")
        for feed, key in MASTER_KEYS
    ]
    return reduce(DataFrame.unionByName, frames)


def feed_quality_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed and column: rows, NULLs, blank texts and exact repeated rows.

    One aggregation per feed computes every column's counts together; repeats are
    rows minus distinct rows (NULLs equal), counted with a grouped aggregation.
    """
    frames = []
    for feed, df in raw.items():
        counts = df.agg(
            F.count(F.lit(1)).cast("long").alias("__rows"),
            *[F.count_if(F.col(c).isNull()).cast("long").alias(f"n_{i}") for i, c in enumerate(df.columns)],
            *[F.count_if(F.col(c).isNotNull() & (F.trim(F.col(c)) == "")).cast("long").alias(f"b_{i}")
              for i, c in enumerate(df.columns)],
        )
        distinct = df.groupBy(*df.columns).agg(F.lit(1).alias("__one")).select(F.count(F.lit(1))).scalar()
        stacked = counts.select(
            "__rows",
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_values"),
                         F.col(f"b_{i}").alias("blank_values"))
                for i, c in enumerate(df.columns)
            ])).alias("c"),
        )
        frames.append(stacked.select(
            F.lit(feed).alias("table_name"), "c.column_name", F.col("__rows").alias("total_rows"),
            "c.null_values", "c.blank_values",
            (F.col("__rows") - distinct.cast("long")).alias("repeated_rows"),
        ))
    return reduce(DataFrame.unionByName, frames)
