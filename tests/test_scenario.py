"""A worked batch of six raw shipments, cleaned, loaded and reported, with hand-computed results."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from feeds import shipment, write_feeds
from pyspark.sql import functions as F

from parcelhouse.operators.audits import reconcile_layers
from parcelhouse.operators.cleanse import clean_shipments
from parcelhouse.plans import reports
from parcelhouse.plans.warehouse import Warehouse, full_load
from parcelhouse.schemas import raw_schema
from parcelhouse.sources.feeds import FeedSet

# Made-up shipments; the sender's own total is always 999 to show that it is ignored.
BATCH = [
    shipment("S1", "2025-01-05", "REG", "CR1", "TERKIRIM", "3", "5", "Rp35000", "2.000", "0"),
    shipment("s2", "05/01/2025", "exp", "", "In Transit", "", "", "120.000", "", "Rp 5000"),
    shipment("S3", "Jan 7 2025", "REG", "CR1", "BATAL", "", "4", "abc", "0", "3000"),
    shipment("S4", "31/02/2025", "REG", "CR1", "DLV", "3", "2", "18000", "0", "0"),
    shipment("S5", "15-03-2025", "SDS", "CR1", "lost", "", "0", "20000", "0", "0"),
    shipment("  ", "2025-01-06", "REG", "CR1", "DLV", "3", "3", "1000", "0", "0"),
]


@pytest.fixture(scope="module")
def loaded(spark):
    folder = write_feeds(spark, BATCH)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    full_load(spark, FeedSet(folder), wh)
    return wh


def test_clean_rows(spark):
    raw = spark.createDataFrame(BATCH, raw_schema("shipments"))
    rows = {r.shipment_id: r for r in clean_shipments(raw).collect()}
    assert set(rows) == {"S1", "S2", "S3", "S4", "S5"}
    expect = {
        "S1": ("CR1", "DLV", 3, 2, True, "37000.00"),
        "S2": ("UNKNOWN", "TRN", 1, None, False, "115000.00"),
        "S3": ("CR1", "CANCEL", 3, 1, True, "-3000.00"),
        "S4": ("CR1", "DLV", 3, 0, False, "18000.00"),
        "S5": ("CR1", "UNKNOWN", 0, 0, False, "20000.00"),
    }
    for sid, (courier, status, est, delay, late, total) in expect.items():
        r = rows[sid]
        assert (r.courier_id, r.status_code, r.estimated_days, r.delay_days, r.is_late, r.total_amount) == (
            courier, status, est, delay, late, Decimal(total)), sid
    assert rows["S4"].transaction_date is None


def test_layer_counts_and_revenue(loaded):
    assert reconcile_layers(loaded.staging("shipments"), loaded.clean("shipments"), loaded.fact()).first()[:] == (6, 5, 4)
    assert loaded.clean("shipments").agg(F.sum("total_amount")).first()[0] == Decimal("187000.00")
    assert loaded.fact().agg(F.sum("total_amount")).first()[0] == Decimal("169000.00")


def test_revenue_by_service(loaded):
    got = {r.service_name: tuple(r)[1:] for r in reports.revenue_by_service(
        loaded.fact(), loaded.dimension("dim_service")).collect()}
    d = Decimal
    assert got == {
        "Service REG": (2, d("35000.00"), d("2000.00"), d("3000.00"), d("34000.00"), 2),
        "Service EXP": (1, d("120000.00"), d("0.00"), d("5000.00"), d("115000.00"), 0),
        "Service SDS": (1, d("20000.00"), d("0.00"), d("0.00"), d("20000.00"), 0),
    }


def test_report_is_ordered_by_shipments(loaded):
    names = [r.service_name for r in reports.revenue_by_service(loaded.fact(), loaded.dimension("dim_service")).collect()]
    assert names[0] == "Service REG"
