"""Surrogate keys, assigned by the tasks that write the rows.

Keys are distinct and positive but neither dense nor in any order, so tables of every size
are numbered without a shuffle, a count or a stored copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_surrogate_keys(df: DataFrame, key_col: str, start: int | Column = 0) -> DataFrame:
    """Adds ``key_col`` as the first column, with distinct keys above ``start``.

    ``start`` may be a scalar-subquery column, such as the largest existing key of a
    table (``dim.select(max(key)).scalar()``); NULL counts as 0. The result must be written
    as it is: a shuffle after the numbering could give a row another key when a lost task
    runs again.
    """
    first = F.coalesce((start if isinstance(start, Column) else F.lit(start)).cast("long"), F.lit(0))
    return df.select((first + F.monotonically_increasing_id() + 1).alias(key_col),
                     *[c for c in df.columns if c != key_col])
