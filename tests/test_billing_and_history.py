"""Customer history and corporate invoices against plain loops over whole feeds; small cases are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from parcelhouse import jobs
from parcelhouse.plans import history, invoices
from parcelhouse.sources.feeds import FeedSet

FIRST, LATER = dt.date(2025, 1, 1), dt.date(2026, 6, 25)


def folded(row):
    return tuple((v is None, "" if v is None else v.upper() if isinstance(v, str) else v) for v in row[1:])


def counted(rows):
    found = {}
    for row in rows:
        found[row[0]] = min(found.get(row[0], folded(row)), folded(row))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_a_loop(spark, small_dir, odd_dir, scale):
    folder = odd_dir if scale == "odd" else small_dir
    base = counted(jobs.clean_customers(spark, folder).collect())
    batch = counted(jobs._clean(spark, folder, "customers", FeedSet(folder).delta()).collect())
    expected = {}
    for key in base.keys() | batch.keys():
        changed = key in batch and batch[key] != base.get(key)
        if key in base:
            expected[key, FIRST] = (base[key], LATER - dt.timedelta(1) if changed else None, not changed)
        if changed:
            expected[key, LATER] = (batch[key], None, True)
    rows = jobs.customer_history_load(spark, folder).collect()
    assert len({r.customer_key for r in rows}) == len(rows) == len(expected)
    assert {(r.customer_id, r.effective_start_date): (folded(r[1:11]), r.effective_end_date, r.is_current) for r in rows} == expected


def test_invoices_equal_a_loop(spark, medium_dir):
    shipments, customers, payments = (jobs._clean(spark, medium_dir, f) for f in ("shipments", "customers", "payments"))
    paid, versions = defaultdict(list), defaultdict(list)
    for r in payments.collect():
        paid[r.payment_id].append((r.payment_method, r.payment_status))
    for r in shipments.where("transaction_date is not null").collect():
        versions[r.shipment_id].append(r)
    names = {r.customer_id for r in customers.collect()}
    expected, held_back = defaultdict(lambda: [0, Decimal(0), Decimal(0)]), set()
    for key, rows in versions.items():
        day = max(r.transaction_date for r in rows)
        rows = [r for r in rows if r.transaction_date == day]
        found = [p for r in rows for p in paid[r.payment_id]]
        agreed = {(r.customer_id, r.payment_id, r.total_amount) for r in rows}
        if (len(agreed) == 1 and rows[0].customer_id in names and not any(r.is_cancelled for r in rows)
                and len(set(found)) == 1 and found[0][0] == invoices.CORPORATE):
            invoice = expected[rows[0].customer_id, day.replace(day=1)]
            invoice[0] += 1
            invoice[1] += rows[0].total_amount
            invoice[2] += 0 if found[0][1] == "Paid" else rows[0].total_amount
        elif any(method == invoices.CORPORATE for method, _ in found):
            held_back.add(key)
    lines = invoices.billing_lines(shipments.unionAll(shipments.limit(300)), customers, payments)
    assert {r.shipment_id for r in lines.where("reason is not null").collect()} == held_back
    assert expected and {tuple(r)[:2]: list(r)[2:] for r in jobs.corporate_invoices(spark, medium_dir).collect()} == expected
