"""Loads that show all at once, merges that keep files, and the removal of old files. All feeds are made up."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile

import pytest
from feeds import masters, shipment, write_feeds
from pyspark.sql import functions as F

from parcelhouse.operators import audits
from parcelhouse.plans import reports, warehouse
from parcelhouse.plans.warehouse import CHANGE_LOG, LoadInterrupted, Warehouse, full_load, incremental_load
from parcelhouse.schemas import DIM_DATE_SCHEMA, DIMENSIONS, FACT_SCHEMA, FEEDS, RAW_COLUMNS
from parcelhouse.sources.feeds import FeedSet

BASE = [shipment(f"S{i}", f"2025-01-{i + 1:02d}", "REG", "CR1", "DLV", "3", "5", "1000", "0", "0", customer=f"C{i % 3 + 1}")
        for i in range(6)]
LATER = [shipment("S9", "2025-02-02", "REG", "CR1", "DLV", "3", "3", "7000", "0", "0", customer="C2", package="PKGS1")]


def customer(number, name, kind="Individual"):
    return f"C{number}", name, kind, "F", "0812", "a@x.test", "Bandung", "Jawa Barat", "2024-01-01", "Y"


@pytest.fixture(scope="module")
def feeds_dir(spark):
    folder = write_feeds(spark, BASE, extra={"customers": [customer(i, n) for i, n in ((1, "ana"), (2, "budi"), (3, "citra"))]})
    # The later feed lacks the first customer and lists the others the other way round.
    return write_feeds(spark, LATER, folder=folder, suffix="_delta", extra={
        "customers": [customer(3, "citra"), customer(2, "BUDI", "Corporate")],
        "packages": [("PKGS1", "Parcel", "Small", None, "kg", "10", "10", "10", "N", "N", "box")],
    })


@pytest.fixture(scope="module")
def loaded(spark, feeds_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    full_load(spark, FeedSet(feeds_dir), wh)
    return wh


def fork_of(wh):
    return wh.fork(tempfile.mkdtemp(prefix="wh-fork-"))


def labels(wh):
    now = wh.view()
    rows = reports.star_detail(now.fact(), now.dimensions(), now.dimension("dim_date"))
    return sorted((r.shipment_id, r.customer_name, r.origin_branch, r.package_type) for r in rows.collect())


def test_readers_keep_the_old_star_wherever_a_reload_stops(spark, feeds_dir, loaded):
    wh, old = fork_of(loaded), labels(loaded)
    assert [r[1] for r in old] == ["ANA", "BUDI", "CITRA"] * 2
    for table in ["dim_date", *DIMENSIONS, "fact_shipment"]:
        with pytest.raises(LoadInterrupted):
            full_load(spark, FeedSet(feeds_dir).delta(), wh, stop_after=table)
        assert labels(wh) == old
    before = wh.view()
    full_load(spark, FeedSet(feeds_dir).delta(), wh)
    assert [r[:2] for r in labels(wh)] == [("S9", "BUDI")]
    assert labels(before) == old


def test_a_load_writes_nothing_after_the_table_at_which_it_stops(spark, feeds_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with pytest.raises(LoadInterrupted):
        full_load(spark, FeedSet(feeds_dir), wh, stop_after="stg_customers")
    assert wh.store._list_names(wh.root) == ["stg_customers", "stg_shipments"] and not wh.store.tables()


def test_a_wrong_header_leaves_all_staging_tables_alone(spark):
    folder = tempfile.mkdtemp(prefix="csv-")

    def write(name, header):
        with open(f"{folder}/{name}.csv", "w", newline="") as f:
            csv.writer(f).writerows([header, *tables[name]])

    tables = {**masters(BASE), "shipments": BASE}
    for name in FEEDS:
        write(name, RAW_COLUMNS[name])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    warehouse.stage_feeds(spark, FeedSet(folder, "csv"), wh)
    before = wh.store.tables()
    write("shipment_status", [*RAW_COLUMNS["shipment_status"][1:], "colour"])
    with pytest.raises(Exception):
        warehouse.stage_feeds(spark, FeedSet(folder, "csv"), wh)
    assert wh.store.tables() == before and wh.staging("shipments").count() == len(BASE)


def test_purge_deletes_exactly_what_nothing_needs(spark, feeds_dir, loaded):
    wh = fork_of(loaded)
    full_load(spark, FeedSet(feeds_dir), wh)
    with pytest.raises(LoadInterrupted):
        full_load(spark, FeedSet(feeds_dir), wh, stop_after="dim_branch")
    fork = fork_of(wh)
    full_load(spark, FeedSet(feeds_dir), wh)
    forked, now = labels(fork), labels(wh)
    first, second = wh.store.purge(), wh.store.purge()
    assert first["dim_branch"].deleted_files == 1 and first["stg_customers"].deleted_files >= 1
    assert all(p == (0, 0) for p in second.values())
    assert labels(wh) == now and labels(fork) == forked
    full_load(spark, FeedSet(feeds_dir), fork)
    assert wh.store.purge()["fact_shipment"].deleted_files > 0


def test_change_log_leads_from_old_to_new_values(spark, feeds_dir, loaded):
    wh = fork_of(loaded)
    incremental_load(spark, FeedSet(feeds_dir).delta(), wh, log_changes=True)
    log = {tuple(r) for r in wh.change_log().collect()}
    assert log == {("dim_customer", "C2", "customer_type", "Individual", "Corporate"),
                   ("dim_package", "PKGS1", "weight", "1.50", None), ("dim_package", "PKGS1", "weight_category", "Medium", "Unknown")}
    incremental_load(spark, FeedSet(feeds_dir).delta(), wh, log_changes=True)
    assert wh.change_log().count() == len(log) and wh.store.exists(CHANGE_LOG)
    metrics = {r.metric: r.value for r in audits.warehouse_audit(
        wh.fact(), wh.dimensions(), wh.dimension("dim_date")).collect()}
    assert len(metrics) == 21 and metrics["rows_fact_shipment"] == metrics["distinct_shipments"] == 7
    assert (metrics["total_revenue"], metrics["duplicate_shipment_rows"], metrics["null_customer_key"]) == (13000, 0, 0)


def test_repeated_feeds_do_not_repeat_facts(spark):
    twice = [*BASE, *BASE, shipment("S0", "2025-03-01", "REG", "CR1", "TRN", "3", "", "5000", "0", "0")]
    folder = write_feeds(spark, twice, extra={"packages": [
        ("PKGS0", "Parcel", "Small", w, "kg", "10", "10", "10", "N", "N", "box") for w in ("1", "2", "2")]})
    fact = full_load(spark, FeedSet(folder), Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), unique=True)
    rows = {r.shipment_id: r for r in fact.collect()}
    assert fact.count() == len(rows) == 6 and rows["S0"].transaction_date_key == 20250301
    assert rows["S0"].package_weight in (1, 2) and rows["S1"].package_weight is None


def test_constraint_audit_counts_every_kind_of_violation(spark):
    def table(schema, *rows):
        return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)

    dims = {t: table(spec.schema, {spec.surrogate_key: 1, spec.business_key: "A"}) for t, spec in DIMENSIONS.items()}
    dims["dim_branch"] = table(DIMENSIONS["dim_branch"].schema, *[{"branch_key": k} for k in (1, 1, None)])
    dates = table(DIM_DATE_SCHEMA, {"date_key": 20250101, "full_date": dt.date(2025, 1, 1)})
    fact = table(FACT_SCHEMA, {"shipment_key": 1, "transaction_date_key": 20250101, "origin_branch_key": 1, "customer_key": 7},
                 {"shipment_key": 2, "transaction_date_key": 20250102, "customer_key": 7})
    found = {r.constraint_name: r.violations for r in audits.audit_constraints(fact, dims, dates).collect() if r.violations}
    assert found == {"pk_dim_branch": 3, "nn_dim_branch": 3, "fk_transaction_date_key": 1, "fk_customer_key": 2}
