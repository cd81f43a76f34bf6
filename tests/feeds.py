"""Builds small raw feed folders for tests (all values are made up for the tests)."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelhouse.schemas import DELTA_FEEDS, RAW_COLUMNS, raw_schema

SHIPMENT_COLUMNS = RAW_COLUMNS["shipments"]


def shipment(sid, date, service, courier, status, est, act, ship, ins, disc, customer="C1", package=None,
             payment=None, origin="BR1", destination="BR2"):
    package = package if package is not None else f"PKG{sid}"
    payment = payment if payment is not None else f"PAY{sid}"
    return (sid, f"AWB{sid}", date, None, None, customer, origin, destination, service, courier,
            package, payment, status, est, act, ship, ins, disc, "999")


def masters(shipments, extra_customers=()):
    """Master feeds that resolve every reference of ``shipments``."""
    ids = {r[0] for r in shipments if r[0] and r[0].strip()}
    packages = sorted({r[10] for r in shipments if r[10]})
    payments = sorted({r[11] for r in shipments if r[11]})
    services = sorted({(r[8] or "").strip().upper() for r in shipments if r[8] and r[8].strip()})
    return {
        "customers": [("C1", "ana", "Individual", "F", "0812", "a@x.test", "Bandung", "Jawa Barat", "2024-01-01", "Y"),
                      *extra_customers],
        "branches": [("BR1", "Hub One", "Outlet", "Jl. A", "JKT", "DKI", "Jabodetabek", "budi", "2020-01-01", "Y"),
                     ("BR2", "Hub Two", "Warehouse", "Jl. B", "Bandung", "Jabar", "Jawa", "citra", "2020-01-02", "Y")],
        "services": [(s, f"Service {s}", "Regular", "2 Days", "30", "Y", "Y") for s in services],
        "couriers": [("CR1", "dodi", "M", "0813", "BR1", "Motor", "2021-01-01", "Tetap", "Y")],
        "packages": [(p, "Parcel", "Small", "1.5", "kg", "10", "10", "10", "N", "N", "box") for p in packages],
        "payments": [(p, "Cash", "Outlet", None, "2025-01-01", "Paid", "N", "No") for p in payments],
        "shipment_status": [("DLV", "Delivered", "Success", "Handed over"), ("TRN", "In Transit", "Process", "Moving")],
        "_ids": ids,
    }


def write_feeds(spark, shipments, extra=None, folder=None, suffix=""):
    """Writes the eight feeds (plus ``extra`` overrides) as single Parquet files; returns the folder.

    With ``suffix`` only the four feeds that a later batch replaces are written, named
    ``<feed><suffix>``, beside the base feeds in ``folder``.
    """
    folder = folder or tempfile.mkdtemp(prefix="feeds-")
    tables = masters(shipments)
    tables.pop("_ids")
    tables["shipments"] = shipments
    tables.update(extra or {})
    for feed, rows in tables.items():
        if suffix and feed not in DELTA_FEEDS:
            continue
        name = feed + suffix
        columns = raw_schema(feed).fieldNames()
        table = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(columns)})
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def in_parts(folder):
    """The same feeds in a new folder, each as a folder of part files with one row each."""
    parts = tempfile.mkdtemp(prefix="parts-")
    for feed in Path(folder).glob("*.parquet"):
        table, target = pq.read_table(feed), Path(parts, feed.name)
        target.mkdir()
        for i in range(table.num_rows):
            pq.write_table(table.slice(i, 1), target / f"part-{i:03d}.parquet")
    return parts
