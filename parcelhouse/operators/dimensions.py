"""Dimension building: the calendar, keyed entity dimensions and Type 1 upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions import calendar_columns
from parcelhouse.operators.dedup import one_row_per_key
from parcelhouse.operators.surrogate import assign_surrogate_keys
from parcelhouse.schemas import DimSpec

# Clean table and date column pairs that feed the calendar dimension.
DATE_SOURCES = [
    ("shipments", "transaction_date"),
    ("shipments", "pickup_date"),
    ("shipments", "delivery_date"),
    ("customers", "registration_date"),
    ("branches", "opening_date"),
    ("couriers", "hire_date"),
    ("payments", "payment_date"),
]


def observed_dates(clean: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL dates of the seven business date columns of the clean tables."""
    frames = []
    for feed in dict.fromkeys(f for f, _ in DATE_SOURCES):
        cols = [c for f, c in DATE_SOURCES if f == feed]
        if len(cols) == 1:
            frames.append(clean[feed].select(F.col(cols[0]).alias("full_date")))
        else:
            frames.append(clean[feed].select(F.explode(F.array(*cols)).alias("full_date")))
    dates = reduce(DataFrame.unionByName, frames)
    return dates.where(F.col("full_date").isNotNull()).distinct()


def build_dim_date(dates: DataFrame) -> DataFrame:
    """Calendar attributes for each observed date; no gaps are filled."""
    return dates.select(*calendar_columns(F.col("full_date")))


def append_dates(dim_date: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar rows of the dates whose key is not in ``dim_date`` yet (rows to append)."""
    return build_dim_date(dates).join(dim_date.select("date_key"), "date_key", "left_anti")


def build_dimension(spec: DimSpec, clean: DataFrame) -> DataFrame:
    """One keyed row per business key."""
    rows = one_row_per_key(clean, spec.business_key)
    keyed = assign_surrogate_keys(rows, spec.surrogate_key)
    return keyed.select(*spec.columns)


def overwrite_attributes(spec: DimSpec, dim: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``dim``, with every attribute taken from ``batch`` (unique keys) where it has the key.

    The side is chosen by a presence marker, not by per-column ``coalesce``, so a NULL batch value
    does overwrite.
    """
    key = spec.business_key
    updates = batch.select(
        key, *[F.col(c).alias(f"__new_{c}") for c in spec.attributes], F.lit(True).alias("__in_batch"))
    in_batch = F.col("__in_batch").isNotNull()
    return dim.select(*spec.columns).join(updates, key, "left").select(
        spec.surrogate_key, key,
        *[F.when(in_batch, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in spec.attributes])


def overwrite_in_ranges(spec: DimSpec, dim: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``overwrite_attributes`` in ranges of the business key, for large dimensions.

    Both tables go through one shuffle, by range, and meet in a grouping that needs no other.
    """
    key, sk = spec.business_key, spec.surrogate_key
    row = F.struct(*spec.attributes).alias("__row")
    both = dim.select(key, sk, row, F.lit(False).alias("__newer")).unionByName(
        batch.select(key, F.lit(None).cast("long").alias(sk), row, F.lit(True).alias("__newer")))
    merged = both.repartitionByRange(key).groupBy(key).agg(F.max(sk).alias(sk), F.max_by("__row", "__newer").alias("__row"))
    return merged.where(F.col(sk).isNotNull()).select(sk, key, "__row.*")


def upsert_type1(spec: DimSpec, dim: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """Type 1 upsert: matched keys keep their surrogate key and take every batch attribute.

    Keys only in ``dim`` stay unchanged; keys only in the batch get new surrogate keys
    above the current maximum. The old table is shuffled once with all its columns (left join to
    the batch) and once more as keys only (to find the batch's new keys).
    """
    key = spec.business_key
    batch = one_row_per_key(batch_clean, key)
    added = batch.join(dim.select(key), key, "left_anti").select(key, *spec.attributes)
    start = dim.select(F.max(F.col(spec.surrogate_key))).scalar()
    keyed = assign_surrogate_keys(added, spec.surrogate_key, start=start)
    return overwrite_attributes(spec, dim, batch).unionByName(keyed.select(*spec.columns))
