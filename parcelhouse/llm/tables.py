"""Reading the text tables and picking names that no input column uses."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.session import workspace

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read back, so that it is computed once."""
    path = workspace(df.sparkSession, f"text-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hands whole texts to Python workers in batches of so many rows, which bounds the memory of both sides."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that the table does not have yet, ignoring case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def text_values(column: pd.Series) -> Iterator[str]:
    """The texts of an Arrow batch, with NULL as the empty text."""
    return (t if isinstance(t, str) else "" for t in column)
