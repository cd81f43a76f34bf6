"""Feed reading and writing: declared schemas, CSV input and an exact round trip."""

from __future__ import annotations

import tempfile

import pytest

from parcelhouse.operators.cleanse import clean_feed
from parcelhouse.schemas import FEEDS
from parcelhouse.sources.export import export_raw_feed
from parcelhouse.sources.feeds import FeedSchemaError, FeedSet, read_feed


def _rows(df):
    # CSV reads an empty text back as NULL, so empty texts are compared as NULL.
    return sorted((tuple(None if v == "" else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("feed", FEEDS)
def test_clean_export_clean_round_trip(spark, odd_dir, feed):
    clean = clean_feed(feed, read_feed(spark, FeedSet(odd_dir), feed)).cache()
    folder = tempfile.mkdtemp(prefix="export-")
    export_raw_feed(feed, clean, f"{folder}/{feed}.csv")
    again = clean_feed(feed, read_feed(spark, FeedSet(folder, fmt="csv"), feed))
    assert _rows(again) == _rows(clean)


def test_csv_with_wrong_header_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/services.csv", "w") as f:
        f.write("code,name\nREG,Regular\n")
    with pytest.raises(Exception):
        read_feed(spark, FeedSet(folder, fmt="csv"), "services").collect()


def test_parquet_with_missing_columns_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    spark.createDataFrame([("REG", "Regular")], "service_code string, service_name string").write.parquet(
        f"{folder}/services.parquet")
    with pytest.raises(FeedSchemaError):
        read_feed(spark, FeedSet(folder), "services")
