"""Reading the carrier's raw feeds with their declared all-text schemas.

A feed is read as text only: no trimming, typing or filtering happens here. Its
columns must match the declared names and order, otherwise the read fails before any
staging table is written. Parquet and CSV feeds are supported; CSV is read with a
header, standard quoting (a quote inside a quoted text is doubled, and line breaks may
stand there) and ``FAILFAST`` so that a malformed line stops the job. Such files cannot be
split, so a large CSV feed should come as a folder of many files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.schemas import DELTA_FEEDS, FEEDS, RAW_COLUMNS, raw_schema


class FeedSchemaError(ValueError):
    """A feed is missing or its columns differ from the declared schema."""


@dataclass(frozen=True)
class FeedSet:
    """Where the eight feeds of one batch live.

    ``root`` holds one ``<name>.<format>`` file or folder per feed. ``names`` maps a
    feed to another file name, which is how a later batch swaps in its delta tables.
    """

    root: str
    fmt: str = "parquet"
    names: dict[str, str] = field(default_factory=dict)

    def name(self, feed: str) -> str:
        return self.names.get(feed, feed)

    def path(self, feed: str) -> str:
        suffix = {"parquet": ".parquet", "csv": ".csv"}.get(self.fmt, "")
        return f"{self.root.rstrip('/')}/{self.name(feed)}{suffix}"

    def delta(self) -> "FeedSet":
        """The later batch beside the base feeds: ``<feed>_delta`` for the changing feeds."""
        return FeedSet(self.root, self.fmt, {f: f"{f}_delta" for f in DELTA_FEEDS})


def read_feed(spark: SparkSession, feeds: FeedSet, feed: str) -> DataFrame:
    """One raw feed with every declared column as text, in declared order."""
    path = feeds.path(feed)
    expected = RAW_COLUMNS[feed]
    try:
        if feeds.fmt == "csv":
            df = (
                spark.read.schema(raw_schema(feed))
                .option("header", True)
                .option("enforceSchema", False)
                .option("mode", "FAILFAST")
                .option("encoding", "UTF-8")
                .option("escape", '"')
                .option("multiLine", True)
                .csv(path)
            )
        else:
            df = spark.read.format(feeds.fmt).load(path)
    except Exception as exc:
        raise FeedSchemaError(f"feed {feed!r} could not be read from {path}: {exc}") from exc
    if df.columns != expected:
        raise FeedSchemaError(f"feed {feed!r} at {path} has columns {df.columns}, expected {expected}")
    bad = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    if bad:
        raise FeedSchemaError(f"feed {feed!r} at {path} has non-text columns {bad}")
    return df.select(*[F.col(c) for c in expected])


def read_feeds(spark: SparkSession, feeds: FeedSet, names: list[str] | None = None) -> dict[str, DataFrame]:
    """All feeds of a batch, each validated before any is used."""
    return {feed: read_feed(spark, feeds, feed) for feed in (names or FEEDS)}
