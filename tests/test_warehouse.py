"""Loads end to end: keys, Type 1 upserts, the gate, replays and restarts."""

from __future__ import annotations

import tempfile

import pytest
from feeds import shipment, write_feeds
from pyspark.sql import functions as F

from parcelhouse import jobs
from parcelhouse.operators.dimensions import build_dimension, upsert_type1
from parcelhouse.operators.surrogate import assign_surrogate_keys
from parcelhouse.plans.warehouse import (
    LoadInterrupted,
    UnmappedReferenceError,
    Warehouse,
    full_load,
    incremental_load,
)
from parcelhouse.schemas import DIMENSIONS
from parcelhouse.sources.feeds import FeedSet

FIXED_COLUMNS = [
    "shipment_id", "awb_number", "transaction_date_key", "customer_key", "origin_branch_key",
    "destination_branch_key", "service_key", "courier_key", "package_key", "payment_key", "status_key",
    "total_amount", "is_late", "package_weight",
]

# Made-up base and later batches.
BASE = [
    shipment("S1", "2025-01-05", "REG", "CR1", "DLV", "3", "5", "35000", "0", "0"),
    shipment("S2", "2025-01-06", "EXP", "", "TRN", "", "", "20000", "0", "0"),
    shipment("S2", "2025-01-06", "EXP", "", "TRN", "", "", "20000", "0", "0"),
]
LATER = [
    shipment("S2", "2025-02-01", "EXP", "CR1", "DLV", "1", "1", "20000", "0", "0"),
    shipment("S3", "2025-02-02", "REG", "CR1", "DLV", "3", "3", "15000", "0", "0", customer="C2"),
    shipment("S3", "2025-02-03", "REG", "CR1", "TRN", "3", "", "16000", "0", "0", customer="C2"),
]
NEW_CUSTOMER = ("C2", "budi", "Corporate", "M", "0811", "b@x.test", "JKT", "DKI", "2025-01-01", "Y")
CHANGED_C1 = ("C1", "ana", "Corporate", "F", "0812", "a@x.test", "Bandung", "Jawa Barat", "2024-01-01", "Y")


def _base(spark):
    folder = write_feeds(spark, BASE)
    write_feeds(spark, LATER, folder=folder, suffix="_delta",
                extra={"customers": [CHANGED_C1, NEW_CUSTOMER]})
    return folder


@pytest.fixture(scope="module")
def feeds_dir(spark):
    return _base(spark)


def _loaded(spark, feeds_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    full_load(spark, FeedSet(feeds_dir), wh)
    return wh


@pytest.fixture(scope="module")
def base_load(spark, feeds_dir):
    """One full load shared by the tests; each test works on its own fork of it."""
    return _loaded(spark, feeds_dir)


@pytest.fixture(scope="module")
def incremented(spark, feeds_dir, base_load):
    wh = base_load.fork(tempfile.mkdtemp(prefix="wh-inc-"))
    incremental_load(spark, FeedSet(feeds_dir).delta(), wh)
    return wh


def test_full_load_keeps_repeats_and_keys_are_distinct(base_load):
    wh = base_load
    fact = wh.fact()
    assert fact.count() == 3
    keys = {r[0] for r in fact.select("shipment_key").collect()}
    assert len(keys) == 3 and min(keys) > 0
    assert sorted(r.courier_id for r in wh.dimension("dim_courier").collect()) == ["CR1", "UNKNOWN"]
    assert fact.where(F.col("courier_key").isNull()).count() == 0


@pytest.mark.parametrize("partitions", [1, 11])
def test_keys_are_distinct_and_above_the_start(spark, partitions):
    df = spark.range(3000).repartition(partitions)
    keys = [r.key for r in assign_surrogate_keys(df, "key", start=100).collect()]
    assert len(set(keys)) == 3000 and min(keys) > 100


def test_keys_start_above_zero_in_an_empty_table(spark):
    largest = spark.createDataFrame([], "key long").select(F.max("key")).scalar()
    assert min(r.key for r in assign_surrogate_keys(spark.range(5), "key", start=largest).collect()) > 0


def test_type1_upsert(spark):
    spec = DIMENSIONS["dim_customer"]
    old_rows = [("C1", "ANA", "Individual", "Female", "0812", "a@x.test", "Bandung", "Jawa Barat", None, True),
                ("C9", "ZED", "Individual", "Male", "0819", "z@x.test", "Bandung", "Jawa Barat", None, True)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields[1:])
    old = build_dimension(spec, spark.createDataFrame(old_rows, schema))
    batch = spark.createDataFrame(
        [("C1", "ANA", "Corporate", "Female", "Unknown", "Unknown", "Bandung", "Jawa Barat", None, False),
         ("C5", "EVA", "Individual", "Female", "0815", "e@x.test", "Bandung", "Jawa Barat", None, True)], schema)
    old = spark.createDataFrame(old.collect(), spec.schema)
    keys = {r.customer_id: r.customer_key for r in old.collect()}
    first = {r.customer_id: r for r in upsert_type1(spec, old, batch).collect()}
    assert first["C1"].customer_key == keys["C1"] and first["C1"].customer_type == "Corporate"
    assert first["C1"].phone == "Unknown" and first["C1"].is_active is False
    assert first["C9"].customer_key == keys["C9"] and first["C9"].customer_type == "Individual"
    assert first["C5"].customer_key > max(keys.values())
    again = {r.customer_id: tuple(r) for r in upsert_type1(
        spec, spark.createDataFrame(list(first.values()), spec.schema), batch).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_incremental_load_and_replay(spark, feeds_dir, base_load, incremented):
    before = {r.shipment_id: tuple(r) for r in base_load.fact().select(*FIXED_COLUMNS, "shipment_key").collect()}
    wh = incremented.fork(tempfile.mkdtemp(prefix="wh-replay-"))
    fact = wh.fact()
    rows = fact.select(*FIXED_COLUMNS, "shipment_key").collect()
    assert len(rows) == 4
    s3 = [r for r in rows if r.shipment_id == "S3"]
    assert len(s3) == 1 and s3[0].transaction_date_key == 20250203 and s3[0].shipment_key > max(r[-1] for r in before.values())
    assert {r.shipment_id: tuple(r) for r in rows if r.shipment_id != "S3"} == before
    customers = {r.customer_id: r for r in wh.dimension("dim_customer").collect()}
    old_key = base_load.dimension("dim_customer").where("customer_id = 'C1'").first().customer_key
    assert customers["C1"].customer_type == "Corporate" and customers["C1"].customer_key == old_key
    assert customers["C2"].customer_key > old_key
    audit = {r.load_type: r for r in wh.load_audit().collect()}
    assert audit["incremental"].fact_rows == 4 and audit["incremental"].duplicate_shipment_rows == 1

    snapshot = {t: sorted(map(tuple, wh.dimension(t).collect())) for t in [*DIMENSIONS, "dim_date"]}
    incremental_load(spark, FeedSet(feeds_dir).delta(), wh)
    assert sorted(map(tuple, wh.fact().select(*FIXED_COLUMNS, "shipment_key").collect())) == sorted(map(tuple, rows))
    assert {t: sorted(map(tuple, wh.dimension(t).collect())) for t in snapshot} == snapshot


def test_gate_refuses_the_whole_append(spark):
    folder = write_feeds(spark, BASE)
    orphan = [shipment("S7", "2025-03-01", "REG", "CR1", "DLV", "3", "3", "1000", "0", "0", customer="C404"),
              shipment("S8", "2025-03-01", "REG", "CR1", "DLV", "3", "3", "1000", "0", "0", customer="C1")]
    write_feeds(spark, orphan, folder=folder, suffix="_delta",
                extra={"customers": [CHANGED_C1]})
    wh = _loaded(spark, folder)
    with pytest.raises(UnmappedReferenceError) as err:
        incremental_load(spark, FeedSet(folder).delta(), wh)
    assert [tuple(r) for r in err.value.rejected.collect()] == [("S7", ["customer"])]
    assert wh.fact().count() == 3
    assert {r.customer_id: r.customer_type for r in wh.dimension("dim_customer").collect()}["C1"] == "Corporate"
    assert {r.load_type: r.fact_rows for r in wh.load_audit().collect()}["incremental"] == 3


@pytest.mark.parametrize("stop_after", ["clean_customers", "fact_shipment"])
def test_full_load_restart(spark, feeds_dir, base_load, stop_after):
    expected = sorted(map(tuple, base_load.fact().select(*FIXED_COLUMNS).collect()))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with pytest.raises(LoadInterrupted):
        full_load(spark, FeedSet(feeds_dir), wh, stop_after=stop_after)
    full_load(spark, FeedSet(feeds_dir), wh)
    assert sorted(map(tuple, wh.fact().select(*FIXED_COLUMNS).collect())) == expected


@pytest.mark.parametrize("stop_after", ["dim_package", "fact_shipment"])
def test_incremental_restart(spark, feeds_dir, base_load, incremented, stop_after):
    expected = sorted(map(tuple, incremented.fact().select(*FIXED_COLUMNS).collect()))
    wh = base_load.fork(tempfile.mkdtemp(prefix="wh-restart-"))
    with pytest.raises(LoadInterrupted):
        incremental_load(spark, FeedSet(feeds_dir).delta(), wh, stop_after=stop_after)
    incremental_load(spark, FeedSet(feeds_dir).delta(), wh)
    assert wh.load_audit().where("load_type = 'incremental'").count() == 1
    assert sorted(map(tuple, wh.fact().select(*FIXED_COLUMNS).collect())) == expected


def test_a_refused_batch_is_refused_again_and_changes_nothing_more(spark):
    first = [shipment("S1", "2025-01-05", "REG", "CR1", "DLV", "3", "3", "1000", "0", "0")]
    # Made-up batch: S2 names no customer, so the gate refuses it.
    later = [shipment("S2", "2025-01-06", "REG", "CR1", "DLV", "3", "3", "1000", "0", "0", customer="")]
    folder = write_feeds(spark, first)
    write_feeds(spark, later, folder=folder, suffix="_delta")
    with pytest.raises(UnmappedReferenceError):
        jobs.incremental_load_job(spark, folder)
    counts = {r.table_name: r.total_rows for r in jobs.incremental_replay(spark, folder).collect()}
    assert counts["fact_shipment"] == 1 and counts["dim_package"] == 2 and counts["dim_payment"] == 2
