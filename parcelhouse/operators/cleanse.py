"""Entity cleaning jobs: one raw feed in, one typed clean table out.

Each job drops rows whose business id is blank, trims and upper-cases ids, maps
bilingual labels to one vocabulary, parses dates, numbers and flags, and (for the
master feeds) collapses rows that are equal after cleaning. They are pure projections
plus at most one aggregation, so Spark runs them as a single scan with map-side
combining and no Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse import rules
from parcelhouse.functions import (
    blank_to_null,
    clean_email,
    clean_phone,
    id_or_default,
    is_blank,
    map_aliases,
    map_vocabulary,
    norm,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    parse_money,
    parse_weight,
    status_code_and_name,
    text_or_default,
)
from parcelhouse.operators.dedup import collapse_equal_rows, collapse_repeated_rows
from parcelhouse.schemas import CLEAN_SCHEMAS


def _typed(df: DataFrame, feed: str) -> DataFrame:
    """Selects the clean table's columns, in order, with their declared types."""
    return df.selectExpr(*[
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in CLEAN_SCHEMAS[feed].fields
    ])


def add_missing_member(df: DataFrame, key: str, row: dict) -> DataFrame:
    """Adds ``row`` unless a row with the same key value already exists.

    The existence check reads at most one matching row, so the small side of the
    anti join is bounded by construction and is broadcast.
    """
    schema = df.schema
    member = df.sparkSession.createDataFrame([tuple(row[c] for c in df.columns)], schema)
    present = df.where(F.col(key) == F.lit(row[key])).select(key).limit(1)
    return df.unionByName(member.join(F.broadcast(present), key, "left_anti"))


# -- shipments --------------------------------------------------------------
def estimated_days_default(service_code: Column) -> Column:
    """Delivery-day estimate implied by the service code; NULL for other codes."""
    expr = None
    for code, days in rules.DEFAULT_ESTIMATED_DAYS.items():
        cond = service_code == F.lit(code)
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    return expr


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Types and cleans raw shipments; keeps every row with a non-blank id (no dedup)."""
    status_code, status_name = status_code_and_name("status_code")
    base = raw.where(~is_blank("shipment_id")).select(
        norm("shipment_id").alias("shipment_id"),
        norm("awb_number").alias("awb_number"),
        parse_date("transaction_date").alias("transaction_date"),
        parse_date("pickup_date").alias("pickup_date"),
        parse_date("delivery_date").alias("delivery_date"),
        norm("customer_id").alias("customer_id"),
        norm("origin_branch_id").alias("origin_branch_id"),
        norm("destination_branch_id").alias("destination_branch_id"),
        norm("service_code").alias("service_code"),
        id_or_default("courier_id").alias("courier_id"),
        norm("package_id").alias("package_id"),
        norm("payment_id").alias("payment_id"),
        status_code.alias("status_code"),
        status_name.alias("status_name"),
        parse_int("estimated_days").alias("raw_estimated_days"),
        parse_int("actual_days").alias("actual_days"),
        F.coalesce(parse_money("shipping_fee"), F.lit(0)).cast("decimal(18,2)").alias("shipping_fee"),
        F.coalesce(parse_money("insurance_fee"), F.lit(0)).cast("decimal(18,2)").alias("insurance_fee"),
        F.coalesce(parse_money("discount_amount"), F.lit(0)).cast("decimal(18,2)").alias("discount_amount"),
    )
    est = F.coalesce(F.col("raw_estimated_days"), estimated_days_default(F.col("service_code")))
    act = F.col("actual_days")
    out = base.withColumn("estimated_days", est).select(
        "*",
        F.when(act > F.col("estimated_days"), F.try_subtract(act, F.col("estimated_days")))
        .when(act <= F.col("estimated_days"), F.lit(0))
        .alias("delay_days"),
        (F.col("shipping_fee") + F.col("insurance_fee") - F.col("discount_amount"))
        .try_cast("decimal(18,2)")
        .alias("total_amount"),
        (F.col("status_code") == "DLV").alias("is_delivered"),
        F.coalesce(act > F.col("estimated_days"), F.lit(False)).alias("is_late"),
        (F.col("status_code") == "FAIL").alias("is_failed"),
        (F.col("status_code") == "RTR").alias("is_returned"),
        (F.col("status_code") == "CANCEL").alias("is_cancelled"),
    )
    return _typed(out, "shipments")


# -- masters ----------------------------------------------------------------
def clean_customers(raw: DataFrame) -> DataFrame:
    out = raw.where(~is_blank("customer_id")).select(
        norm("customer_id").alias("customer_id"),
        text_or_default("customer_name", upper=True).alias("customer_name"),
        map_vocabulary("customer_type", rules.CUSTOMER_TYPE).alias("customer_type"),
        map_vocabulary("gender", rules.GENDER).alias("gender"),
        clean_phone("phone").alias("phone"),
        clean_email("email").alias("email"),
        map_aliases("city", rules.CITY_ALIASES).alias("city"),
        text_or_default("province").alias("province"),
        parse_date("registration_date").alias("registration_date"),
        parse_flag("status").alias("is_active"),
    )
    return collapse_equal_rows(_typed(out, "customers"))


def clean_branches(raw: DataFrame) -> DataFrame:
    out = raw.where(~is_blank("branch_id")).select(
        norm("branch_id").alias("branch_id"),
        map_aliases("branch_name", rules.BRANCH_NAME_ALIASES).alias("branch_name"),
        map_vocabulary("branch_type", rules.BRANCH_TYPE).alias("branch_type"),
        text_or_default("address").alias("address"),
        map_aliases("city", rules.CITY_ALIASES).alias("city"),
        text_or_default("province").alias("province"),
        text_or_default("region").alias("region"),
        text_or_default("manager_name", upper=True).alias("manager_name"),
        parse_date("opening_date").alias("opening_date"),
        parse_flag("is_active").alias("is_active"),
    )
    return collapse_equal_rows(_typed(out, "branches"))


def clean_services(raw: DataFrame) -> DataFrame:
    out = raw.where(~is_blank("service_code")).select(
        norm("service_code").alias("service_code"),
        text_or_default("service_name").alias("service_name"),
        map_vocabulary("service_category", rules.SERVICE_CATEGORY).alias("service_category"),
        text_or_default("delivery_estimation").alias("delivery_estimation"),
        parse_weight("max_weight").alias("max_weight"),
        parse_flag("cod_available", rules.COD_AVAILABLE_TRUE_TOKENS).alias("is_cod_available"),
        parse_flag("status").alias("is_active"),
    )
    return collapse_equal_rows(_typed(out, "services"))


def clean_couriers(raw: DataFrame) -> DataFrame:
    """Cleans the courier master and adds the unknown courier that blank references point at."""
    out = raw.where(~is_blank("courier_id")).select(
        norm("courier_id").alias("courier_id"),
        text_or_default("courier_name", "Unknown Courier", upper=True).alias("courier_name"),
        map_vocabulary("gender", rules.GENDER).alias("gender"),
        clean_phone("phone").alias("phone"),
        id_or_default("branch_id").alias("branch_id"),
        map_vocabulary("vehicle_type", rules.VEHICLE_TYPE).alias("vehicle_type"),
        parse_date("hire_date").alias("hire_date"),
        map_vocabulary("employee_status", rules.EMPLOYEE_STATUS).alias("employee_status"),
        parse_flag("is_active").alias("is_active"),
    )
    collapsed = collapse_equal_rows(_typed(out, "couriers"))
    return add_missing_member(collapsed, "courier_id", rules.UNKNOWN_COURIER_ROW)


def weight_category(weight: Column) -> Column:
    """Unknown when NULL, Light up to 1, Medium up to 10, else Heavy (bounds inclusive)."""
    return (
        F.when(weight.isNull(), F.lit(rules.UNKNOWN_LABEL))
        .when(weight <= 1, F.lit("Light"))
        .when(weight <= 10, F.lit("Medium"))
        .otherwise(F.lit("Heavy"))
    )


def clean_packages(raw: DataFrame) -> DataFrame:
    out = raw.where(~is_blank("package_id")).select(
        norm("package_id").alias("package_id"),
        map_vocabulary("package_type", rules.PACKAGE_TYPE).alias("package_type"),
        map_vocabulary("package_category", rules.PACKAGE_CATEGORY).alias("package_category"),
        parse_weight("weight").alias("weight"),
        parse_decimal("length_cm").alias("length_cm"),
        parse_decimal("width_cm").alias("width_cm"),
        parse_decimal("height_cm").alias("height_cm"),
        parse_flag("fragile_flag").alias("is_fragile"),
        parse_flag("insured_flag").alias("is_insured"),
        text_or_default("item_description").alias("item_description"),
    )
    collapsed = collapse_repeated_rows(out)
    volume = F.round(F.col("length_cm") * F.col("width_cm") * F.col("height_cm"), 2)
    return _typed(
        collapsed.select(
            "*",
            weight_category(F.col("weight")).alias("weight_category"),
            volume.try_cast("decimal(18,2)").alias("volume_cm3"),
        ),
        "packages",
    )


def impute_bank_name(bank: Column, method: Column) -> Column:
    """A given bank name upper-cased; otherwise a label implied by the cleaned method."""
    implied = None
    for m, label in rules.BANK_BY_METHOD.items():
        cond = method == F.lit(m)
        implied = F.when(cond, F.lit(label)) if implied is None else implied.when(cond, F.lit(label))
    return F.coalesce(bank, implied.otherwise(F.lit(rules.UNKNOWN_LABEL)))


def clean_payments(raw: DataFrame) -> DataFrame:
    out = raw.where(~is_blank("payment_id")).select(
        norm("payment_id").alias("payment_id"),
        map_vocabulary("payment_method", rules.PAYMENT_METHOD).alias("payment_method"),
        map_vocabulary("payment_channel", rules.PAYMENT_CHANNEL).alias("payment_channel"),
        F.upper(blank_to_null("bank_name")).alias("bank_name"),
        parse_date("payment_date").alias("payment_date"),
        map_vocabulary("payment_status", rules.PAYMENT_STATUS).alias("payment_status"),
        parse_flag("is_cod").alias("is_cod"),
        map_vocabulary("refund_status", rules.REFUND_STATUS).alias("refund_status"),
    )
    collapsed = collapse_repeated_rows(out)
    return _typed(
        collapsed.withColumn("bank_name", impute_bank_name(F.col("bank_name"), F.col("payment_method"))),
        "payments",
    )


def clean_statuses(raw: DataFrame) -> DataFrame:
    """Cleans the status master with no text defaults and adds the unknown status."""
    out = raw.where(~is_blank("status_code")).select(
        norm("status_code").alias("status_code"),
        F.trim("status_name").alias("status_name"),
        F.trim("status_category").alias("status_category"),
        F.trim("status_description").alias("status_description"),
    )
    collapsed = collapse_equal_rows(_typed(out, "shipment_status"))
    return add_missing_member(collapsed, "status_code", rules.UNKNOWN_STATUS_ROW)


CLEANERS = {
    "shipments": clean_shipments,
    "customers": clean_customers,
    "branches": clean_branches,
    "services": clean_services,
    "couriers": clean_couriers,
    "packages": clean_packages,
    "payments": clean_payments,
    "shipment_status": clean_statuses,
}


def clean_feed(feed: str, raw: DataFrame) -> DataFrame:
    return CLEANERS[feed](raw)
