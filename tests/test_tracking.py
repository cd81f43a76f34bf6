"""Scan reports and follow-up lists against plain replays, on whole feeds and in any row order."""

from __future__ import annotations

import datetime as dt
import math
import re
import tempfile
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from parcelhouse import jobs
from parcelhouse.operators import tracking
from parcelhouse.rules import SHIPMENT_STATUS
from parcelhouse.schemas import raw_schema
from parcelhouse.streaming.tracking import rejected_scans, repeat_failures

COURSE = ["ONP", "TRN", "OFD", "FAIL", "RTR", "DLV", "CANCEL"]
CODES = {name: code for code, label, synonyms in SHIPMENT_STATUS for name in (*synonyms, label.upper())}


def read_time(text):
    for shape, form in ((r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", "%Y-%m-%d %H:%M:%S"), (r"\d\d/\d\d/\d{4} \d\d:\d\d", "%d/%m/%Y %H:%M")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, form)
            except ValueError:
                pass
    return None


def replayed(raw):
    """Distinct usable events of each shipment, in order."""
    found = defaultdict(set)
    for shipment, status, time, branch in raw:
        key, code = (shipment or "").strip(" ").upper(), CODES.get((status or "").strip(" ").upper())
        when = read_time((time or "").strip(" "))
        if key and code in COURSE and when:
            found[key].add((when, COURSE.index(code), (branch or "").strip(" ").upper() or "\U0010ffff"))
    return {key: [(when, COURSE[step], None if branch == "\U0010ffff" else branch) for when, step, branch in sorted(events)]
            for key, events in found.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scans(spark, medium_dir, odd_dir, request):
    raw = spark.read.parquet(f"{medium_dir if request.param == 'sf0.01' else odd_dir}/tracking_events.parquet")
    shuffled = raw.unionAll(raw.limit(500)).orderBy(F.xxhash64(*raw.columns))
    return tracking.clean_events(shuffled), replayed(map(tuple, raw.collect()))


def test_milestones(scans):
    events, replay = scans
    rows = {r.shipment_id: r for r in tracking.milestones(events).collect()}
    assert rows.keys() == replay.keys()
    for key, seen in replay.items():
        first = {status: min(t for t, s, _ in seen if s == status) for status in {s for _, s, _ in seen}}
        assert [rows[key][column] for column in tracking.MILESTONES.values()] == [first.get(s) for s in tracking.MILESTONES]
        assert (rows[key].last_event_at, rows[key].events) == (seen[-1][0], len({e[:2] for e in seen}))


def test_transit_times(scans):
    events, replay = scans
    stays = defaultdict(list)
    for seen in replay.values():
        starts = [next(run) for _, run in groupby(seen, key=lambda e: e[1])]
        for (began, status, branch), (ended, following, _) in zip(starts, starts[1:]):
            stays[branch, status, following].append((ended - began).total_seconds() / 3600)
    rows = {(r.branch_id, r.from_status, r.to_status): r for r in tracking.transit_times(events).collect()}
    assert {k: r.transitions for k, r in rows.items()} == {k: len(v) for k, v in stays.items()}
    for key, hours in stays.items():
        assert math.isclose(rows[key].avg_hours, sum(hours) / len(hours), abs_tol=1e-9)
        p90 = rows[key].p90_hours
        assert sum(h < p90 for h in hours) <= 0.91 * len(hours) and sum(h <= p90 for h in hours) >= 0.89 * len(hours)


def test_branch_inventory(scans):
    events, replay = scans
    moves = Counter()
    for seen in replay.values():
        place = named = None
        for when, status, branch in seen:
            named = branch or named
            there = None if status in tracking.FINAL else named
            if there != place:
                moves[place, when.date(), "departures"] += 1
                moves[there, when.date(), "arrivals"] += 1
            place = there
    rows = tracking.branch_inventory(events).orderBy("branch_id", "event_date").collect()
    assert {(r.branch_id, r.event_date) for r in rows} == {k[:2] for k in moves if k[0]}
    on_hand = Counter()
    for r in rows:
        assert (r.arrivals, r.departures) == tuple(moves[r.branch_id, r.event_date, m] for m in ("arrivals", "departures"))
        on_hand[r.branch_id] += r.arrivals - r.departures
        assert r.on_hand == on_hand[r.branch_id] >= 0


def test_stalled_shipments(scans):
    events, replay = scans
    latest = max(seen[-1][0] for seen in replay.values())
    expected = {key: (seen[-1][1], seen[-1][2], seen[-1][0], (latest - seen[-1][0]).days) for key, seen in replay.items()
                if seen[-1][1] not in tracking.FINAL and (latest - seen[-1][0]).days >= 7}
    assert {r.shipment_id: tuple(r)[1:] for r in tracking.stalled_shipments(events).collect()} == expected


def test_status_findings(spark, scans):
    events, replay = scans
    keys = sorted(replay)[:400]
    booked = [(key, replay[key][-1][1] if i % 2 else "UNKNOWN") for i, key in enumerate(keys)] + [("X1", "TRN"), ("X1", "DLV")]
    rows = {r.shipment_id: tuple(r)[1:] for r in tracking.status_findings(
        spark.createDataFrame(booked, "shipment_id string, status_code string"), events).collect()}
    assert rows.pop("X1") == ("unscanned", ["DLV", "TRN"], None, None)
    assert rows == {key: (*(("differs", ["UNKNOWN"]) if key in keys else ("unbooked", None)), seen[-1][1], seen[-1][0])
                    for key, seen in replay.items() if key not in keys[1::2]}


def test_rejected_scans_carry_their_reason(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/tracking_events.parquet")
    rejected = tracking.rejected_events(raw)
    assert rejected.count() + tracking.clean_events(raw).count() == raw.count()
    made_up = spark.createDataFrame([(" ", "DLV", "2025-01-01 10:00:00", "B"), ("S", "?", "x", None), ("S", "DLV", "31/02/2025 08:00", None),
                                     ("S", "DLV", "2025-1-01 10:00:00", None)], raw_schema("tracking_events"))
    assert [r.reason for r in tracking.rejected_events(made_up).collect()] == [
        "blank_shipment_id", "unknown_status", "unreadable_time", "unreadable_time"]


def test_second_failures_alert_once(spark, medium_dir):
    folder, root = tempfile.mkdtemp(prefix="scans-"), tempfile.mkdtemp(prefix="stream-")
    raw = spark.read.parquet(f"{medium_dir}/tracking_events.parquet")
    # Later scans arrive first, some of them twice.
    raw.where("event_time >= '2025-09'").coalesce(1).write.parquet(f"{folder}/a.parquet")
    expected = {key: times for key, seen in replayed(map(tuple, raw.collect())).items()
                if len(times := {t for t, s, _ in seen if s == "FAIL"}) > 1}
    for part in ("a", "b", "b"):
        if part == "b":
            raw.where("event_time < '2025-12'").coalesce(1).write.mode("overwrite").parquet(f"{folder}/b.parquet")
        alerts = repeat_failures(spark, (f"{folder}/*.parquet", "*.parquet"), root)
    rows = alerts.collect()
    assert len(rows) == len(expected) and {r.shipment_id for r in rows} <= expected.keys()
    assert all(r.first_failed_at < r.second_failed_at and {r[1], r[2]} <= expected[r.shipment_id] for r in rows)
    assert rejected_scans(spark, root).count() > 0


def test_repeated_failures_are_found_in_folders_of_part_files(spark):
    columns = raw_schema("tracking_events").fieldNames()
    # Made-up scans: A fails twice, B once.
    scans = [dict(shipment_id=s, status_code="FAIL", event_time=t) for s, t in (
        ("A", "2025-01-01 08:00:00"), ("B", "2025-01-01 08:00:00"), ("A", "2025-01-02 08:00:00"))]
    folder = tempfile.mkdtemp(prefix="scans-")
    rows = [tuple(scan.get(c) for c in columns) for scan in scans]
    spark.createDataFrame(rows, raw_schema("tracking_events")).write.parquet(f"{folder}/tracking_events.parquet")
    assert [r.shipment_id for r in jobs.stream_repeat_failures(spark, folder).collect()] == ["A"]
