"""Deduplication operators, all built on partial (map-side) aggregation.

Grouping with ``min``/``max`` of a struct keeps one whole row per group and lets
Spark combine rows before the shuffle, so a group that holds a large share of the
data (a hot key, or many exact copies of one row) never lands whole in one task.
The choice of survivor is deterministic: the smallest (or latest) row in Spark's
struct ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.session import ensure_checkpoint_dir

_ROW = "__row"
#: Up to so many hashes of repeated rows (8 bytes each) are broadcast.
MAX_REPEATED = 2_000_000


def _folded(df: DataFrame) -> list[str]:
    return [f"upper(`{f.name}`)" if isinstance(f.dataType, T.StringType) else f"`{f.name}`" for f in df.schema.fields]


def collapse_equal_rows(df: DataFrame) -> DataFrame:
    """Collapses rows that are equal after cleaning, ignoring letter case.

    Rows that share only their key all survive. Of a case-insensitive group, the
    spelling that sorts first is kept; NULLs compare equal.
    """
    keys = [f"{k} AS __k{i}" for i, k in enumerate(_folded(df))]
    row = "struct(" + ", ".join(f"`{c}`" for c in df.columns) + f") AS {_ROW}"
    keyed = df.selectExpr(*keys, row)
    return keyed.groupBy(*[f"__k{i}" for i in range(len(keys))]).agg(F.expr(f"min({_ROW})").alias(_ROW)).select(
        f"{_ROW}.*")


def set_apart(df: DataFrame, columns: list[str], max_repeated: int = MAX_REPEATED) -> tuple[DataFrame, DataFrame]:
    """Rows that no other row equals in ``columns`` (expressions), and all rows that may have an equal.

    Only a hash of each row is shuffled, at once. When more than ``max_repeated`` hashes repeat,
    all rows are in the second table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    hashed = df.withColumn("__hash", F.expr(f"xxhash64({', '.join(columns)})"))
    repeated = hashed.groupBy("__hash").count().where("count > 1").select("__hash").checkpoint()
    if repeated.count() > max_repeated:
        return df.where(F.lit(False)), df
    return (hashed.join(F.broadcast(repeated), "__hash", "left_anti").select(*df.columns),
            hashed.join(F.broadcast(repeated), "__hash", "left_semi").select(*df.columns))


def collapse_repeated_rows(df: DataFrame, max_repeated: int = MAX_REPEATED) -> DataFrame:
    """The rows of ``collapse_equal_rows``, for large tables in which most rows stand alone.

    Those rows stay where they are; only the others are shuffled whole.
    """
    alone, others = set_apart(df, _folded(df), max_repeated)
    return alone.unionByName(collapse_equal_rows(others))


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keeps one whole row per non-NULL key (the smallest by the remaining columns)."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.where(F.col(key).isNotNull()).distinct()
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*others)).alias(_ROW))
        .select(key, *[F.col(f"{_ROW}.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def latest_row_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keeps, per non-NULL key, the row with the greatest ``order_col`` (NULLs lose).

    Ties on ``order_col`` are broken by the remaining columns, greatest first.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias(_ROW))
        .select(key, *[F.col(f"{_ROW}.{c}").alias(c) for c in [order_col, *others]])
        .select(*df.columns)
    )
