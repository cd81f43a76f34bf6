"""Declared schemas of the three layers: raw feeds, clean tables and the star."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Raw feeds: every column is nullable text, bound by name and position.
RAW_COLUMNS = {
    "shipments": [
        "shipment_id", "awb_number", "transaction_date", "pickup_date", "delivery_date",
        "customer_id", "origin_branch_id", "destination_branch_id", "service_code",
        "courier_id", "package_id", "payment_id", "status_code", "estimated_days",
        "actual_days", "shipping_fee", "insurance_fee", "discount_amount", "total_amount",
    ],
    "customers": [
        "customer_id", "customer_name", "customer_type", "gender", "phone", "email",
        "city", "province", "registration_date", "status",
    ],
    "branches": [
        "branch_id", "branch_name", "branch_type", "address", "city", "province",
        "region", "manager_name", "opening_date", "is_active",
    ],
    "services": [
        "service_code", "service_name", "service_category", "delivery_estimation",
        "max_weight", "cod_available", "status",
    ],
    "couriers": [
        "courier_id", "courier_name", "gender", "phone", "branch_id", "vehicle_type",
        "hire_date", "employee_status", "is_active",
    ],
    "packages": [
        "package_id", "package_type", "package_category", "weight", "weight_unit",
        "length_cm", "width_cm", "height_cm", "fragile_flag", "insured_flag",
        "item_description",
    ],
    "payments": [
        "payment_id", "payment_method", "payment_channel", "bank_name", "payment_date",
        "payment_status", "is_cod", "refund_status",
    ],
    "shipment_status": ["status_code", "status_name", "status_category", "status_description"],
}

FEEDS = list(RAW_COLUMNS)
# Scans arrive by themselves; no load reads them.
RAW_COLUMNS["tracking_events"] = ["shipment_id", "status_code", "event_time", "branch_id"]
# Feeds that a later batch replaces with a ``<feed>_delta`` table.
DELTA_FEEDS = ["shipments", "customers", "packages", "payments"]


def raw_schema(feed: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[feed]])


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(ddl: str) -> T.StructType:
    """Builds a nullable StructType from 'name type, ...' text (no Spark session needed)."""
    fields = []
    for part in re.split(r",\s*(?![0-9]+\))", ddl):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(typ.strip()), True))
    return T.StructType(fields)


CLEAN_DDL = {
    "shipments": (
        "shipment_id string, awb_number string, transaction_date date, pickup_date date, "
        "delivery_date date, customer_id string, origin_branch_id string, "
        "destination_branch_id string, service_code string, courier_id string, "
        "package_id string, payment_id string, status_code string, status_name string, "
        "estimated_days int, actual_days int, delay_days int, shipping_fee decimal(18,2), "
        "insurance_fee decimal(18,2), discount_amount decimal(18,2), total_amount decimal(18,2), "
        "is_delivered boolean, is_late boolean, is_failed boolean, is_returned boolean, "
        "is_cancelled boolean"
    ),
    "customers": (
        "customer_id string, customer_name string, customer_type string, gender string, "
        "phone string, email string, city string, province string, registration_date date, "
        "is_active boolean"
    ),
    "branches": (
        "branch_id string, branch_name string, branch_type string, address string, city string, "
        "province string, region string, manager_name string, opening_date date, is_active boolean"
    ),
    "services": (
        "service_code string, service_name string, service_category string, "
        "delivery_estimation string, max_weight decimal(10,2), is_cod_available boolean, "
        "is_active boolean"
    ),
    "couriers": (
        "courier_id string, courier_name string, gender string, phone string, branch_id string, "
        "vehicle_type string, hire_date date, employee_status string, is_active boolean"
    ),
    "packages": (
        "package_id string, package_type string, package_category string, weight decimal(10,2), "
        "weight_category string, length_cm decimal(10,2), width_cm decimal(10,2), "
        "height_cm decimal(10,2), volume_cm3 decimal(18,2), is_fragile boolean, "
        "is_insured boolean, item_description string"
    ),
    "payments": (
        "payment_id string, payment_method string, payment_channel string, bank_name string, "
        "payment_date date, payment_status string, is_cod boolean, refund_status string"
    ),
    "shipment_status": (
        "status_code string, status_name string, status_category string, status_description string"
    ),
}
CLEAN_SCHEMAS = {feed: _schema(ddl) for feed, ddl in CLEAN_DDL.items()}


class DimSpec:
    """How one entity dimension is keyed: table, source feed and key columns."""

    def __init__(self, table: str, feed: str, surrogate_key: str, business_key: str):
        self.table = table
        self.feed = feed
        self.surrogate_key = surrogate_key
        self.business_key = business_key

    @property
    def attributes(self) -> list[str]:
        return [c for c in CLEAN_SCHEMAS[self.feed].fieldNames() if c != self.business_key]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.business_key, *self.attributes]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.surrogate_key, T.LongType(), True), *CLEAN_SCHEMAS[self.feed].fields]
        )


DIMENSIONS = {
    "dim_customer": DimSpec("dim_customer", "customers", "customer_key", "customer_id"),
    "dim_branch": DimSpec("dim_branch", "branches", "branch_key", "branch_id"),
    "dim_service": DimSpec("dim_service", "services", "service_key", "service_code"),
    "dim_courier": DimSpec("dim_courier", "couriers", "courier_key", "courier_id"),
    "dim_package": DimSpec("dim_package", "packages", "package_key", "package_id"),
    "dim_payment": DimSpec("dim_payment", "payments", "payment_key", "payment_id"),
    "dim_status": DimSpec("dim_status", "shipment_status", "status_key", "status_code"),
}

DIM_DATE_SCHEMA = _schema(
    "date_key int, full_date date, day_number int, day_name string, month_number int, "
    "month_name string, quarter_number int, year_number int, is_weekend boolean"
)

# Fact role keys: (fact key column, dimension table, shipment business-id column).
ROLE_KEYS = [
    ("customer_key", "dim_customer", "customer_id"),
    ("origin_branch_key", "dim_branch", "origin_branch_id"),
    ("destination_branch_key", "dim_branch", "destination_branch_id"),
    ("service_key", "dim_service", "service_code"),
    ("courier_key", "dim_courier", "courier_id"),
    ("package_key", "dim_package", "package_id"),
    ("payment_key", "dim_payment", "payment_id"),
    ("status_key", "dim_status", "status_code"),
]
DATE_ROLE_KEYS = [
    ("transaction_date_key", "transaction_date"),
    ("pickup_date_key", "pickup_date"),
    ("delivery_date_key", "delivery_date"),
]

FACT_SCHEMA = _schema(
    "shipment_key bigint, shipment_id string, awb_number string, transaction_date_key int, "
    "pickup_date_key int, delivery_date_key int, customer_key bigint, origin_branch_key bigint, "
    "destination_branch_key bigint, service_key bigint, courier_key bigint, package_key bigint, "
    "payment_key bigint, status_key bigint, total_shipment int, estimated_days int, "
    "actual_days int, delay_days int, package_weight decimal(10,2), shipping_fee decimal(18,2), "
    "insurance_fee decimal(18,2), discount_amount decimal(18,2), total_amount decimal(18,2), "
    "is_delivered boolean, is_late boolean, is_failed boolean, is_returned boolean, "
    "is_cancelled boolean, created_at timestamp"
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
# Stored fact tables carry one extra partition column, the transaction month.
FACT_PARTITION_COLUMN = "transaction_month"

LOAD_AUDIT_SCHEMA = _schema(
    "load_type string, raw_shipments bigint, clean_shipments bigint, fact_rows bigint, "
    "distinct_shipments bigint, duplicate_shipment_rows bigint, total_revenue decimal(28,2), "
    "rows_with_null_key bigint"
)
