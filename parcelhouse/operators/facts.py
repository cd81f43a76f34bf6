"""Fact building: dimension-key lookups, the shipment fact rows and the append gate."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions import date_key, month_key
from parcelhouse.operators.dedup import latest_row_per_key
from parcelhouse.operators.surrogate import assign_surrogate_keys
from parcelhouse.schemas import (
    DATE_ROLE_KEYS,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_PARTITION_COLUMN,
    ROLE_KEYS,
)

# Dimensions that stay small whatever the data volume; they are broadcast once their
# row count has been checked against BROADCAST_MAX_ROWS.
SMALL_DIMENSIONS = ("dim_branch", "dim_service", "dim_status")
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_dimension_flags(dims: dict[str, DataFrame]) -> dict[str, bool]:
    """Which of the normally small dimensions are actually within the broadcast bound."""
    return {t: has_at_most(dims[t], BROADCAST_MAX_ROWS) for t in SMALL_DIMENSIONS if t in dims}


# Ids holding at least this share of the rows are spread over several shuffle partitions.
HOT_SHARE = 0.01
ROW_SALT = "__salt_"


def hot_ids(df: DataFrame, cols: list[str], share: float = HOT_SHARE) -> dict[str, list]:
    """Ids that may hold ``share`` or more of the rows, per column, from one pass.

    The frequent-items summary never misses such an id; it may add a few that are
    not hot, which only costs a little duplication. Each list holds at most about
    1/share values, so the lists are a bounded result.
    """
    if not cols:
        return {}
    row = df.stat.freqItems(cols, support=share).first()
    return {c: sorted(v for v in (row[f"{c}_freqItems"] or []) if v is not None) for c in cols}


def spread_join(left: DataFrame, lookup: DataFrame, column: str, hot: list) -> DataFrame:
    """Left join on ``column`` to the column ``__bk`` of ``lookup``, with no frequent value in one task.

    Rows with a hot value, or with none, get a salt from their own content (stable across
    retries); the lookup row of a hot value is repeated once per salt. Other values keep salt 0.
    The salt column stays, so that further joins on ``column`` can share the shuffle.
    """
    salt = f"__salt_{column}"
    buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if ROW_SALT not in left.columns:
        # Taken once, before the first join, so that later shuffles need not carry every column for it.
        left = left.withColumn(ROW_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)).cast("int"))
    if salt not in left.columns:
        frequent = F.col(column).isNull() | F.col(column).isin(hot) if hot else F.col(column).isNull()
        left = left.withColumn(salt, F.when(frequent, F.col(ROW_SALT)).otherwise(0))
    if hot:
        copies = F.when(F.col("__bk").isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        lookup = lookup.withColumn("__lookup_salt", F.explode(copies))
    else:
        lookup = lookup.withColumn("__lookup_salt", F.lit(0))
    same = (left[column] == lookup["__bk"]) & (left[salt] == lookup["__lookup_salt"])
    return left.join(lookup, same, "left").drop("__bk", "__lookup_salt")


def resolve_keys(df: DataFrame, dims: dict[str, DataFrame], bounded: dict[str, bool],
                 extra_package_cols: dict[str, str] | None = None,
                 hot: dict[str, list[str]] | None = None) -> DataFrame:
    """Adds the role key of each cleaned business id that ``df`` has, by left equi-joins.

    No match, or a NULL id, gives a NULL key. Dimension keys are unique, so rows never
    multiply. Small dimensions are broadcast after a size check. The large ones are
    shuffle joins; ids found hot by ``hot_ids`` are salted so that one customer or
    courier holding a large share of all shipments is split over many tasks.
    ``extra_package_cols`` copies further package-dimension columns (for example the
    weight) in the same join.
    """
    out = df
    roles = [r for r in ROLE_KEYS if r[2] in df.columns]
    large = [(k, t, c) for k, t, c in roles if not bounded.get(t, False)]
    if hot is None:
        hot = hot_ids(df, sorted({c for _, _, c in large}))
    # Broadcast joins first, so that their ids are not shuffled; then package, so that it shares
    # the shuffle of a preceding join on package_id.
    ordered = sorted(roles, key=lambda r: (not bounded.get(r[1], False), r[1] != "dim_package"))
    for key_col, table, id_col in ordered:
        spec = DIMENSIONS[table]
        lookup = dims[table].select(
            F.col(spec.business_key).alias("__bk"),
            F.col(spec.surrogate_key).alias(key_col),
            *[F.col(src).alias(dst) for dst, src in (extra_package_cols or {}).items() if table == "dim_package"],
        )
        if bounded.get(table, False):
            out = out.join(F.broadcast(lookup), out[id_col] == lookup["__bk"], "left").drop("__bk")
            continue
        out = spread_join(out, lookup, id_col, hot.get(id_col, []))
    return out.drop(*[c for c in out.columns if c.startswith("__salt_")])


def missing_key_count(cols: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int")


def fact_rows(
    shipments: DataFrame,
    dims: dict[str, DataFrame],
    bounded: dict[str, bool],
    package_weights: DataFrame | None,
    load_ts: dt.datetime,
) -> DataFrame:
    """Fact rows (without ``shipment_key``) for dated clean shipments.

    With ``package_weights`` (clean packages: package_id, weight) every matching clean
    package row yields one fact row, as a full load does; without it the weight comes
    from the package dimension, as an incremental append does.
    """
    dated = shipments.where(F.col("transaction_date").isNotNull())
    large = sorted({c for _, t, c in ROLE_KEYS if not bounded.get(t, False)})
    hot = hot_ids(dated, large)
    if package_weights is not None:
        weights = package_weights.select(F.col("package_id").alias("__bk"), F.col("weight").alias("package_weight"))
        dated = spread_join(dated, weights, "package_id", hot.get("package_id", []))
        resolved = resolve_keys(dated, dims, bounded, hot=hot)
    else:
        resolved = resolve_keys(dated, dims, bounded, {"package_weight": "weight"}, hot=hot)
    return resolved.select(
        "*",
        *[date_key(F.col(d)).alias(k) for k, d in DATE_ROLE_KEYS],
        F.lit(1).alias("total_shipment"),
        F.lit(load_ts).cast("timestamp").alias("created_at"),
        month_key(F.col("transaction_date")).alias(FACT_PARTITION_COLUMN),
    )


#: Where a stored row lies; no two rows of a table share both.
PLACE = ["file", "row_index"]
#: Neighbouring rows that stay together when stored shipments are shuffled, which compresses better.
_BLOCK = 4096


def stored_fact_rows(
    shipments: DataFrame,
    dims: dict[str, DataFrame],
    bounded: dict[str, bool],
    package_weights: DataFrame | None,
    load_ts: dt.datetime,
) -> DataFrame:
    """The stored columns of ``fact_rows``, gathered by transaction month, for shipments with their ``PLACE``.

    Keys of large dimensions are looked up with nothing but an id and its place. A whole
    shipment is shuffled once, to the task that writes its month, where it meets its keys. Large
    months are split over several tasks.
    """
    dated = shipments.where(F.col("transaction_date").isNotNull())
    large = sorted({c for _, t, c in ROLE_KEYS if not bounded.get(t, False)})
    hot = hot_ids(dated, large)
    slices = max(1, int(dated.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    dated = dated.withColumn(FACT_PARTITION_COLUMN, month_key(F.col("transaction_date"))).withColumn(
        "slice", F.expr(f"cast(pmod(xxhash64(file, row_index div {_BLOCK}), {slices}) as int)"))
    place = [FACT_PARTITION_COLUMN, "slice", *PLACE]

    whole = resolve_keys(dated.drop(*large), dims, bounded, hot={}).withColumns(
        {k: date_key(F.col(d)) for k, d in DATE_ROLE_KEYS})
    own = [c for c in FACT_COLUMNS if c in whole.columns]
    parts, keys = [whole.select(*place, F.struct(*own).alias("whole"))], []
    for key, table, column in ROLE_KEYS:
        if column not in large:
            continue
        ids, extra = dated.where(F.col(column).isNotNull()).select(*place, column), None
        if table == "dim_package" and package_weights is None:
            extra = {"package_weight": "weight"}
        elif table == "dim_package":
            weights = package_weights.select(F.col("package_id").alias("__bk"), F.col("weight").alias("package_weight"))
            ids = spread_join(ids, weights, column, hot.get(column, []))
        found = resolve_keys(ids, dims, bounded, extra, hot)
        weight = [F.struct("package_weight").alias("package")] if table == "dim_package" else []
        parts.append(found.select(*place, key, *weight))
        keys.append(key)
    together = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    # Grouping by more columns than those of the shuffle needs no other one.
    rows = together.repartition(FACT_PARTITION_COLUMN, "slice").groupBy(*place).agg(
        F.first("whole", ignorenulls=True).alias("whole"), *[F.max(k).alias(k) for k in keys],
        F.collect_list("package").alias("packages"))
    return rows.select(FACT_PARTITION_COLUMN, "whole.*", *keys, F.explode_outer("packages").alias("package")).select(
        "*", "package.package_weight", F.lit(1).alias("total_shipment"), F.lit(load_ts).cast("timestamp").alias("created_at"))


def key_fact_rows(rows: DataFrame, start: int | Column = 0, gathered: bool = False) -> DataFrame:
    """Assigns ``shipment_key`` above ``start`` and keeps the stored columns.

    Unless they are ``gathered``, rows are gathered by transaction month first, with large months
    split over several tasks, so that the month-partitioned write produces few, large files.
    """
    rows = rows if gathered else rows.hint("rebalance", FACT_PARTITION_COLUMN)
    keyed = assign_surrogate_keys(rows, "shipment_key", start=start)
    cols = [F.col(c).cast("decimal(10,2)").alias(c) if c == "package_weight" else F.col(c) for c in FACT_COLUMNS]
    return keyed.select(*cols, FACT_PARTITION_COLUMN)


def select_new_shipments(batch: DataFrame, fact: DataFrame) -> DataFrame:
    """Dated batch shipments whose id is nowhere in the fact, latest transaction date per id."""
    dated = batch.where(F.col("transaction_date").isNotNull())
    fresh = dated.join(fact.select("shipment_id"), "shipment_id", "left_anti")
    return latest_row_per_key(fresh, "shipment_id", "transaction_date")


ROLE_NAMES = [
    ("customer_key", "customer"),
    ("origin_branch_key", "origin_branch"),
    ("destination_branch_key", "destination_branch"),
    ("service_key", "service"),
    ("courier_key", "courier"),
    ("package_key", "package"),
    ("payment_key", "payment"),
    ("status_key", "status"),
]


def unmapped_references(resolved: DataFrame) -> DataFrame:
    """New shipments with at least one unresolved reference, naming them in role order."""
    missing = F.filter(
        F.array(*[F.when(F.col(k).isNull(), F.lit(name)) for k, name in ROLE_NAMES]),
        lambda x: x.isNotNull(),
    )
    return (
        resolved.select("shipment_id", missing.alias("missing_references"))
        .where(F.size("missing_references") > 0)
    )
