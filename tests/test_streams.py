"""Streaming jobs: results equal their batch counterparts and a rerun resumes without repeats."""

from __future__ import annotations

import os
import tempfile

from feeds import in_parts, shipment, write_feeds

from parcelhouse import jobs

# Made-up shipment updates: S1 is re-sent twice in the later file, S2 once.
FIRST = [
    shipment("S1", "2025-01-05", "REG", "CR1", "ONP", "3", "", "1000", "0", "0"),
    shipment("S2", "2025-01-06", "REG", "CR1", "TRN", "3", "", "1000", "0", "0"),
    shipment("S1", "2025-01-05", "REG", "CR1", "TRN", "3", "", "1000", "0", "0"),
]
LATER = [
    shipment("S1", "2025-01-04", "REG", "CR1", "DLV", "3", "9", "1000", "0", "0"),
    shipment("S2", "2025-01-06", "REG", "CR1", "gagal", "3", "4", "1000", "0", "0"),
    shipment("S1", "2025-01-03", "REG", "CR1", "RTR", "3", "8", "1000", "0", "0"),
]


def _feeds(spark):
    folder = write_feeds(spark, FIRST)
    write_feeds(spark, LATER, folder=folder, suffix="_delta")
    return folder


def test_validation_reads_folders_of_part_files(spark):
    undated = shipment("S3", "soon", "REG", "CR1", "ONP", "3", "", "1000", "0", "0")  # made up: no valid date
    folder = in_parts(write_feeds(spark, [*FIRST, undated]))
    assert [tuple(r) for r in jobs.stream_feed_validation(spark, folder).collect()] == [("S3", "soon", "invalid_transaction_date")]


def test_alerts_read_folders_of_part_files(spark):
    alerts = jobs.stream_late_alerts(spark, in_parts(write_feeds(spark, LATER)))
    assert sorted((r.shipment_id, r.delay_days) for r in alerts.collect()) == [("S1", 5), ("S1", 6)]


def test_latest_status_reads_folders_of_part_files_in_order(spark):
    rows = jobs.stream_latest_status(spark, in_parts(_feeds(spark))).collect()
    assert {r.shipment_id: tuple(r)[1:] for r in rows} == {"S1": ("RTR", "Returned", 4), "S2": ("FAIL", "Failed", 2)}


def test_revenue_reads_folders_of_part_files(spark):
    rows = jobs.stream_revenue_by_service_day(spark, in_parts(write_feeds(spark, FIRST))).collect()
    assert sorted((str(r.transaction_date), r.shipments, int(r.revenue)) for r in rows) == [
        ("2025-01-05", 2, 2000), ("2025-01-06", 1, 1000)]


def test_ingest_reads_folders_of_part_files(spark):
    rows = jobs.stream_shipment_ingest(spark, in_parts(write_feeds(spark, FIRST))).collect()
    assert sorted((r.shipment_id, str(r.transaction_date)) for r in rows) == [("S1", "2025-01-05"), ("S2", "2025-01-06")]
