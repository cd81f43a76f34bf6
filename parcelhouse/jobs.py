"""Runnable jobs: each takes a Spark session and the folder of raw feeds.

A job that reports on "the loaded warehouse" first makes sure a warehouse built by
``full_load`` from exactly these feeds exists. Warehouses live under the session's
shared checkpoint folder, named by a fingerprint of the feed files (paths, sizes and
modification times), so reports over unchanged feeds reuse one load instead of
rebuilding it. Jobs that change a warehouse (incremental loads, upserts, restart
drills) work on a fork, leaving the shared base untouched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.operators import audits, cleanse, tracking
from parcelhouse.plans import analytics, approx, entities, followup, forecast, history, invoices, models, reports, warehouse
from parcelhouse.plans.warehouse import (
    AUDIT_TABLE,
    DATE_FEEDS,
    DATE_TABLE,
    FACT_TABLE,
    LoadInterrupted,
    UnmappedReferenceError,
    Warehouse,
    full_load,
    incremental_load,
)
from parcelhouse.schemas import DIMENSIONS, FEEDS
from parcelhouse.session import ensure_checkpoint_dir, workspace
from parcelhouse.sources.feeds import FeedSet, read_feed
from parcelhouse.streaming import shipments as streams
from parcelhouse.streaming import tracking as tracking_streams


def _code_fingerprint() -> str:
    """Hash of the library's own source, so a warehouse built by other code is not reused."""
    digest = hashlib.sha1()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


CODE_FINGERPRINT = _code_fingerprint()


# -- warehouses ---------------------------------------------------------------
def feeds_fingerprint(spark: SparkSession, feeds: FeedSet, names: list[str]) -> str:
    """Hash of the feed files' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for feed in names:
        path = jvm.org.apache.hadoop.fs.Path(feeds.path(feed))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            parts.append([str(status.getPath()), status.getLen(), status.getModificationTime()])
    return hashlib.sha1(json.dumps(sorted(parts)).encode()).hexdigest()[:16]


def _completed(wh: Warehouse, load_type: str) -> bool:
    if not wh.store.exists(AUDIT_TABLE):
        return False
    return not wh.load_audit().where(F.col("load_type") == load_type).isEmpty()


def loaded_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The warehouse fully loaded from the base feeds in ``feeds_dir`` (built once, then reused)."""
    ensure_checkpoint_dir(spark)
    feeds = FeedSet(feeds_dir)
    fp = feeds_fingerprint(spark, feeds, FEEDS)
    wh = Warehouse(spark, workspace(spark, f"warehouse-{fp}-{CODE_FINGERPRINT}"))
    if not _completed(wh, "full"):
        full_load(spark, feeds, wh)
    return wh


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, workspace(spark, f"{label}-{uuid.uuid4().hex}"))


def incremented_warehouse(spark: SparkSession, feeds_dir: str) -> tuple[Warehouse, UnmappedReferenceError | None]:
    """A fork of the loaded warehouse with the delta batch applied (built once, then reused).

    Returns the warehouse and, when the gate refused the fact append, the gate's error.
    """
    base = loaded_warehouse(spark, feeds_dir)
    delta = FeedSet(feeds_dir).delta()
    fp = feeds_fingerprint(spark, delta, FEEDS)
    root = f"{base.root}-incremental-{fp}"
    wh = Warehouse(spark, root)
    if not wh.has_fact():
        wh = base.fork(root)
    if not _completed(wh, "incremental"):
        try:
            incremental_load(spark, delta, wh)
        except UnmappedReferenceError as err:
            return wh, err
    rejected = wh.gate_rejections()
    if rejected.isEmpty():
        return wh, None
    return wh, UnmappedReferenceError("the fact append was refused", rejected)


# -- layers ------------------------------------------------------------------
def stage_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stages the eight base feeds in a fresh warehouse and counts the staged rows."""
    wh = _fresh_warehouse(spark, "staging")
    staged = warehouse.stage_feeds(spark, FeedSet(feeds_dir), wh)
    return audits.table_row_counts(staged)


def clean_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stages and cleans the eight base feeds, profiles the clean shipments and counts the rows of each clean table."""
    wh = _fresh_warehouse(spark, "clean")
    warehouse.stage_feeds(spark, FeedSet(feeds_dir), wh)
    cleaned = warehouse.clean_feeds(wh)
    wh.store.replace("clean_shipments_profile", audits.audit_clean_shipments(cleaned["shipments"]))
    return audits.table_row_counts(cleaned)


def _clean(spark: SparkSession, feeds_dir: str, feed: str, feeds: FeedSet | None = None) -> DataFrame:
    return cleanse.clean_feed(feed, read_feed(spark, feeds or FeedSet(feeds_dir), feed))


def clean_shipments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "shipments")


def clean_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "customers")


def clean_branches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "branches")


def clean_services(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "services")


def clean_couriers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "couriers")


def clean_packages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "packages")


def clean_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "payments")


def clean_statuses(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "shipment_status")


def clean_shipments_preview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.clean_shipments_preview(clean_shipments(spark, feeds_dir))


def audit_clean_shipments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audits.audit_clean_shipments(clean_shipments(spark, feeds_dir))


# -- full load and the star ------------------------------------------------------
def full_load_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs a full load into a fresh warehouse and returns the stored fact."""
    wh = _fresh_warehouse(spark, "full-load")
    return full_load(spark, FeedSet(feeds_dir), wh)


def full_load_restart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stops a full load after the customer dimension is written, then reruns it to the end."""
    wh = _fresh_warehouse(spark, "full-load-restart")
    feeds = FeedSet(feeds_dir)
    try:
        full_load(spark, feeds, wh, stop_after="dim_customer")
    except LoadInterrupted:
        pass
    return full_load(spark, feeds, wh)


def _cleaned(spark: SparkSession, feeds: FeedSet, wh: Warehouse, tables: Sequence[str]) -> None:
    """Stages and cleans the feeds that some dimensions are made of, and no others."""
    names = {feed for t in tables for feed in (DATE_FEEDS if t == DATE_TABLE else [DIMENSIONS[t].feed])}
    warehouse.stage_feeds(spark, feeds, wh, names=sorted(names))
    warehouse.clean_feeds(wh, names=sorted(names))


def _dimensions(spark: SparkSession, feeds_dir: str, tables: Sequence[str]) -> Warehouse:
    """A fresh warehouse that holds just these dimensions."""
    ensure_checkpoint_dir(spark)
    wh = _fresh_warehouse(spark, "dimensions")
    _cleaned(spark, FeedSet(feeds_dir), wh, tables)
    warehouse.load_dimensions(wh, tables=tables)
    return wh


def _dim_job(table: str):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return _dimensions(spark, feeds_dir, [table]).dimension(table)

    job.__name__ = table
    job.__doc__ = f"Builds and stores the {table} table from the base feeds that it needs."
    return job


dim_date = _dim_job(DATE_TABLE)
dim_customer = _dim_job("dim_customer")
dim_branch = _dim_job("dim_branch")
dim_service = _dim_job("dim_service")
dim_courier = _dim_job("dim_courier")
dim_package = _dim_job("dim_package")
dim_payment = _dim_job("dim_payment")
dim_status = _dim_job("dim_status")


def resolve_shipment_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every clean shipment with its eight dimension keys, NULL when unmatched."""
    from parcelhouse.operators.facts import ROLE_NAMES, missing_key_count, resolve_keys, small_dimension_flags

    wh = loaded_warehouse(spark, feeds_dir)
    dims = wh.dimensions()
    resolved = resolve_keys(wh.clean("shipments"), dims, small_dimension_flags(dims))
    keys = [k for k, _ in ROLE_NAMES]
    return resolved.select("shipment_id", *keys, missing_key_count(keys).alias("missing_keys"))


def _fact_report(fn):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return fn(loaded_warehouse(spark, feeds_dir).view())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


@_fact_report
def revenue_by_service(wh: Warehouse) -> DataFrame:
    """Shipments, fees, discounts, revenue and late shipments per service name."""
    return reports.revenue_by_service(wh.fact(), wh.dimension("dim_service"))


@_fact_report
def service_summary(wh: Warehouse) -> DataFrame:
    """Shipments, revenue and late shipments per service name."""
    return reports.service_summary(wh.fact(), wh.dimension("dim_service"))


@_fact_report
def revenue_totals(wh: Warehouse) -> DataFrame:
    """Row count and the four money sums of the fact."""
    return reports.revenue_totals(wh.fact())


@_fact_report
def star_detail(wh: Warehouse) -> DataFrame:
    """Each fact row with the labels of its nine dimension roles."""
    return reports.star_detail(wh.fact(), wh.dimensions(), wh.dimension(DATE_TABLE))


@_fact_report
def shipment_performance(wh: Warehouse) -> DataFrame:
    """Monthly shipments with delivered, failed, returned and cancelled rates."""
    return reports.shipment_performance(wh.fact(), wh.dimension(DATE_TABLE))


@_fact_report
def revenue_by_period(wh: Warehouse) -> DataFrame:
    """Money sums by year, quarter and month with subtotals."""
    return reports.revenue_by_period(wh.fact(), wh.dimension(DATE_TABLE))


@_fact_report
def branch_performance(wh: Warehouse) -> DataFrame:
    """Shipments, revenue and late rate per branch and role."""
    return reports.branch_performance(wh.fact(), wh.dimension("dim_branch"))


@_fact_report
def courier_performance(wh: Warehouse) -> DataFrame:
    """Shipments, delivered rate, late rate and mean delay per courier."""
    return reports.courier_performance(wh.fact(), wh.dimension("dim_courier"))


@_fact_report
def delay_analysis(wh: Warehouse) -> DataFrame:
    """Shipments per service code and delay value."""
    return reports.delay_analysis(wh.fact(), wh.dimension("dim_service"))


@_fact_report
def cube_aggregate(wh: Warehouse) -> DataFrame:
    """Additive measures over year, service and origin region with all subtotals, stored for dashboards."""
    cube = reports.cube_aggregate(
        wh.fact(), wh.dimension(DATE_TABLE), wh.dimension("dim_service"), wh.dimension("dim_branch")
    )
    wh.store.replace("cube_aggregate", cube.coalesce(1))
    wh.store.publish()
    return wh.store.read("cube_aggregate", cube.schema)


# -- audits --------------------------------------------------------------------
@_fact_report
def audit_null_keys(wh: Warehouse) -> DataFrame:
    """NULL dimension keys and negative delays in the fact."""
    return audits.audit_null_keys(wh.fact())


@_fact_report
def audit_duplicates(wh: Warehouse) -> DataFrame:
    """Rows, distinct shipment ids, surplus rows and revenue of the fact."""
    return audits.audit_duplicates(wh.fact())


@_fact_report
def reconcile_layers(wh: Warehouse) -> DataFrame:
    """Shipment rows in the raw, clean and fact layers."""
    return audits.reconcile_layers(wh.staging("shipments"), wh.clean("shipments"), wh.fact())


@_fact_report
def audit_constraints(wh: Warehouse) -> DataFrame:
    """Violations of the star's primary-key, not-null and foreign-key rules."""
    return audits.audit_constraints(wh.fact(), wh.dimensions(), wh.dimension(DATE_TABLE))


@_fact_report
def layer_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the 25 staging, clean and warehouse tables after a full load."""
    tables = {f"stg_{f}": wh.staging(f) for f in FEEDS}
    tables.update({f"clean_{f}": wh.clean(f) for f in FEEDS})
    tables[DATE_TABLE] = wh.dimension(DATE_TABLE)
    tables.update({t: wh.dimension(t) for t in DIMENSIONS})
    tables[FACT_TABLE] = wh.fact()
    return audits.table_row_counts(tables)


@_fact_report
def cube_dashboard_queries(wh: Warehouse) -> DataFrame:
    """Dashboard slices served from the stored cube: each slice is a filter on grouping_level.

    Slices: grand total, per year, per service, per origin region, year by service and
    year by region. Reading the pre-aggregated table keeps dashboards off the fact.
    """
    if not wh.store.exists("cube_aggregate"):
        cube = reports.cube_aggregate(
            wh.fact(), wh.dimension(DATE_TABLE), wh.dimension("dim_service"), wh.dimension("dim_branch")
        )
        wh.store.replace("cube_aggregate", cube.coalesce(1))
        wh.store.publish()
    cube = wh.store.read("cube_aggregate", reports.CUBE_SCHEMA)
    slices = {"total": 7, "by_year": 3, "by_service": 5, "by_region": 6, "year_by_service": 1, "year_by_region": 2}
    level_to_slice = F.create_map(*[x for name, lvl in slices.items() for x in (F.lit(lvl), F.lit(name))])
    return cube.where(F.col("grouping_level").isin(list(slices.values()))).select(
        F.try_element_at(level_to_slice, F.col("grouping_level")).alias("slice"),
        "year_number", "service_code", "origin_region", "shipments", "delivered_shipments",
        "late_shipments", "total_revenue",
        reports._rate(F.col("late_shipments"), F.col("shipments")).alias("late_share"),
    )


# -- analyses -------------------------------------------------------------------


@_fact_report
def customer_shipment_profile(wh: Warehouse) -> DataFrame:
    """Per customer: shipments, revenue, late shipments, first/last date, services used."""
    return analytics.customer_shipment_profile(wh.fact(), wh.dimension("dim_customer"))


@_fact_report
def top_customers_by_revenue(wh: Warehouse) -> DataFrame:
    """The 100 customers with the highest revenue, ties at the cut kept."""
    return analytics.top_customers_by_revenue(wh.fact(), wh.dimension("dim_customer"))


@_fact_report
def route_matrix(wh: Warehouse) -> DataFrame:
    """Shipments, revenue, mean delay and late rate between origin and destination regions."""
    return analytics.route_matrix(wh.fact(), wh.dimension("dim_branch"))


@_fact_report
def monthly_active_customers(wh: Warehouse) -> DataFrame:
    """Exact distinct active and new customers per transaction month."""
    return analytics.monthly_active_customers(wh.fact())


@_fact_report
def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Customers by first shipment month, counted active in each later month."""
    return analytics.customer_cohort_retention(wh.fact())


@_fact_report
def payment_method_mix(wh: Warehouse) -> DataFrame:
    """Monthly shipments and revenue per payment method with COD and paid counts."""
    return analytics.payment_method_mix(wh.fact(), wh.dimension("dim_payment"))


@_fact_report
def cod_payment_reconciliation(wh: Warehouse) -> DataFrame:
    """Delivered cash-on-delivery shipments whose payment is not recorded as paid."""
    return analytics.cod_payment_reconciliation(wh.fact(), wh.dimension("dim_payment"), wh.dimension(DATE_TABLE))


@_fact_report
def overweight_shipments(wh: Warehouse) -> DataFrame:
    """Shipments whose package weight exceeds their service's maximum weight."""
    return analytics.overweight_shipments(wh.fact(), wh.dimension("dim_service"))


@_fact_report
def daily_revenue_running_total(wh: Warehouse) -> DataFrame:
    """Daily revenue per service with its running total."""
    return analytics.daily_revenue_running_total(wh.fact(), wh.dimension("dim_service"))


@_fact_report
def largest_shipments_per_customer(wh: Warehouse) -> DataFrame:
    """Each customer's three largest shipments by total amount, ties kept."""
    return analytics.largest_shipments_per_customer(wh.fact(), wh.dimension("dim_customer"))


@_fact_report
def branch_courier_workload(wh: Warehouse) -> DataFrame:
    """Per courier home branch: couriers, shipments and home pickups."""
    return analytics.branch_courier_workload(wh.fact(), wh.dimension("dim_courier"), wh.dimension("dim_branch"))


@_fact_report
def package_profile(wh: Warehouse) -> DataFrame:
    """Shipments, mean weight and revenue per weight category and package type."""
    return analytics.package_profile(wh.fact(), wh.dimension("dim_package"))


@_fact_report
def approx_distinct_customers_by_month(wh: Warehouse) -> DataFrame:
    """Approximate distinct active customers per month."""
    return approx.approx_distinct_customers_by_month(wh.fact())


@_fact_report
def approx_delay_quantiles(wh: Warehouse) -> DataFrame:
    """Approximate delay percentiles per service."""
    return approx.approx_delay_quantiles(wh.fact(), wh.dimension("dim_service"))


@_fact_report
def approx_heavy_customers(wh: Warehouse) -> DataFrame:
    """Customers holding at least one percent of all shipments."""
    return approx.approx_heavy_customers(wh.fact(), wh.dimension("dim_customer"))


@_fact_report
def daily_volume_forecast(wh: Warehouse) -> DataFrame:
    """Daily shipment volume forecast per origin branch for the next four weeks."""
    return forecast.daily_volume_forecast(wh.fact(), wh.dimension("dim_branch"))


def customer_entity_resolution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer ids grouped into entities by shared email or phone, transitively."""
    return entities.customer_entity_resolution(clean_customers(spark, feeds_dir))


def _features(wh: Warehouse) -> DataFrame:
    """The booking features, stored first: training reads them many times and would join them anew each time."""
    features = models.booking_features(wh.fact(), wh.dimensions(), wh.dimension(DATE_TABLE))
    path = wh.store.write("booking_features", features)
    return wh.store.scan([path], features.schema).select(*features.columns)


@_fact_report
def late_delivery_model(wh: Warehouse) -> DataFrame:
    """Lateness probabilities for the holdout and for shipments still in progress."""
    return models.late_delivery_model(_features(wh), model_dir=f"{wh.root}/models/late_delivery")


@_fact_report
def delivery_days_model(wh: Warehouse) -> DataFrame:
    """Predicted delivery days for the holdout and for shipments still in progress."""
    return models.delivery_days_model(_features(wh), model_dir=f"{wh.root}/models/delivery_days")


def rejected_shipments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw shipments that never reach the fact, with the reason, written to a quarantine table."""
    from parcelhouse.streaming.shipments import QUARANTINE_SCHEMA
    from parcelhouse.streaming.shipments import rejected_shipments as reject

    wh = _fresh_warehouse(spark, "quarantine")
    wh.store.replace("rejected_shipments", reject(read_feed(spark, FeedSet(feeds_dir), "shipments")))
    return wh.store.read("rejected_shipments", QUARANTINE_SCHEMA)


def orphan_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Shipment references that name no row of their clean master table."""
    wh = loaded_warehouse(spark, feeds_dir)
    return audits.orphan_references(wh.clean("shipments"), {f: wh.clean(f) for f in FEEDS})


def key_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Business keys of the clean masters that carry conflicting versions."""
    return audits.key_conflicts({f: _clean(spark, feeds_dir, f) for f, _ in audits.MASTER_KEYS})


def feed_quality_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per raw feed column: rows, NULLs, blank texts and exact repeated rows."""
    feeds = FeedSet(feeds_dir)
    return audits.feed_quality_profile({f: read_feed(spark, feeds, f) for f in FEEDS})


# -- incremental loads ---------------------------------------------------------------
def incremental_load_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The whole fact after applying the delta batch to the loaded warehouse.

    When the gate refuses the append, the job fails with its error; the fact is unchanged and
    the refused rows stay in the warehouse's gate_rejections table.
    """
    wh, refused = incremented_warehouse(spark, feeds_dir)
    if refused is not None:
        raise refused
    return wh.fact()


def _scd_job(table: str):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        wh = _dimensions(spark, feeds_dir, [table])
        _cleaned(spark, FeedSet(feeds_dir).delta(), wh, [table])
        warehouse.upsert_dimensions(wh, tables=[table])
        return wh.dimension(table)

    job.__name__ = f"upsert_{table}"
    job.__doc__ = f"Builds the {table} table from the base feeds, then applies the delta batch to it."
    return job


dim_date_append = _scd_job(DATE_TABLE)
scd1_customer = _scd_job("dim_customer")
scd1_branch = _scd_job("dim_branch")
scd1_service = _scd_job("dim_service")
scd1_courier = _scd_job("dim_courier")
scd1_package = _scd_job("dim_package")
scd1_payment = _scd_job("dim_payment")
scd1_status = _scd_job("dim_status")


def new_shipments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delta shipments not yet in the loaded fact, one per id, latest transaction date winning."""
    from parcelhouse.operators.facts import select_new_shipments

    wh = loaded_warehouse(spark, feeds_dir)
    batch = _clean(spark, feeds_dir, "shipments", FeedSet(feeds_dir).delta())
    return select_new_shipments(batch, wh.fact())


def unmapped_reference_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """New delta shipments that miss any dimension key after the batch upserts."""
    wh, _ = incremented_warehouse(spark, feeds_dir)
    return wh.gate_rejections()


def load_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Audit rows of the full load and of the incremental load that followed it."""
    wh, _ = incremented_warehouse(spark, feeds_dir)
    return wh.load_audit()


def incremental_replay(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Applies the delta batch a second time and counts the warehouse tables afterwards.

    A batch that the gate refuses is refused again; its dimension changes are then counted, and the fact as it was.
    """
    once, refused = incremented_warehouse(spark, feeds_dir)
    twice = once.fork(workspace(spark, f"replay-{uuid.uuid4().hex}"))
    try:
        incremental_load(spark, FeedSet(feeds_dir).delta(), twice)
    except UnmappedReferenceError:
        if refused is None:
            raise
    tables = {DATE_TABLE: twice.dimension(DATE_TABLE)}
    tables.update({t: twice.dimension(t) for t in DIMENSIONS})
    tables[FACT_TABLE] = twice.fact()
    return audits.table_row_counts(tables)


def incremental_restart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stops an incremental load after the package upsert, then reruns it to the end."""
    base = loaded_warehouse(spark, feeds_dir)
    wh = base.fork(workspace(spark, f"restart-{uuid.uuid4().hex}"))
    delta = FeedSet(feeds_dir).delta()
    try:
        incremental_load(spark, delta, wh, stop_after="dim_package")
    except LoadInterrupted:
        pass
    incremental_load(spark, delta, wh)
    return wh.fact()


def full_load_switchover(spark: SparkSession, feeds_dir: str, stop_after: str = "dim_customer") -> DataFrame:
    """What readers see of a reload that stops part-way, and after it ran again: the old star, then the new one."""
    feeds = FeedSet(feeds_dir)
    wh = _fresh_warehouse(spark, "switchover")
    full_load(spark, feeds, wh)
    try:
        full_load(spark, feeds.delta(), wh, stop_after=stop_after)
    except LoadInterrupted:
        pass
    stopped = wh.view()
    full_load(spark, feeds.delta(), wh)
    states = {"stopped": stopped, "finished": wh.view()}
    frames = [reports.star_ids(w.fact(), w.dimensions(), w.dimension(DATE_TABLE)).select(F.lit(state).alias("state"), "*")
              for state, w in states.items()]
    return frames[0].unionByName(frames[1])


def full_load_unique(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A full load whose fact holds one row per shipment, however often the feeds repeat it or its package."""
    return full_load(spark, FeedSet(feeds_dir), _fresh_warehouse(spark, "unique"), unique=True)


def incremental_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Counts, repeats, revenue and missing keys of the star after the delta batch, even if that was refused."""
    wh, _ = incremented_warehouse(spark, feeds_dir)
    wh = wh.view()
    return audits.warehouse_audit(wh.fact(), wh.dimensions(), wh.dimension(DATE_TABLE))


def purge_old_data(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Loads the base feeds twice and the delta batch, then deletes the files that no current table uses."""
    feeds = FeedSet(feeds_dir)
    wh = _fresh_warehouse(spark, "purge")
    full_load(spark, feeds, wh)
    full_load(spark, feeds, wh)
    try:
        incremental_load(spark, feeds.delta(), wh)
    except UnmappedReferenceError:
        pass  # a refused batch leaves files behind as well
    purged = wh.store.purge()
    tables = {DATE_TABLE: wh.dimension(DATE_TABLE), **wh.dimensions(), FACT_TABLE: wh.fact()}
    files = F.create_map(*[x for t in tables for x in (F.lit(t), F.array(*map(F.lit, purged[t])))])
    return audits.table_row_counts(tables).select(
        "table_name", "total_rows", *[files[F.col("table_name")][i].cast("long").alias(name) for i, name in
                                      enumerate(("unused_files", "deleted_files"))])


def overwritten_attributes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The change log of the delta batch: every customer, package and payment attribute that it overwrites."""
    tables = ["dim_customer", "dim_package", "dim_payment"]
    wh = _dimensions(spark, feeds_dir, tables)
    _cleaned(spark, FeedSet(feeds_dir).delta(), wh, tables)
    warehouse.upsert_dimensions(wh, tables=tables, log_changes=True)
    return wh.change_log()


# -- follow-up ---------------------------------------------------------------------
def _delta_shipments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _clean(spark, feeds_dir, "shipments", FeedSet(feeds_dir).delta())


def courier_late_streaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Couriers with three or more late deliveries in a row."""
    return followup.courier_late_streaks(clean_shipments(spark, feeds_dir), clean_couriers(spark, feeds_dir))


def ignored_status_updates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Loaded shipments that the delta batch re-sends with a new status, which the fact never takes over."""
    return followup.ignored_status_updates(clean_shipments(spark, feeds_dir), _delta_shipments(spark, feeds_dir))


def declared_total_mismatch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Shipments whose sender declared another total than the fees add up to."""
    return followup.declared_total_mismatch(read_feed(spark, FeedSet(feeds_dir), "shipments"))


def customer_history_load(spark: SparkSession, feeds_dir: str, first_day: dt.date = dt.date(2025, 1, 1),
                          batch_day: dt.date = dt.date(2026, 6, 25)) -> DataFrame:
    """Every version of each customer with its days in force, from the base feed and then the delta batch."""
    store = _fresh_warehouse(spark, "customer-history").store
    history.apply_customers(store, clean_customers(spark, feeds_dir), first_day)
    history.apply_customers(store, _clean(spark, feeds_dir, "customers", FeedSet(feeds_dir).delta()), batch_day)
    return history.history(store)


def corporate_invoices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores invoice lines, monthly corporate invoices and the shipments held back for review; returns the invoices."""
    store = _fresh_warehouse(spark, "invoices").store
    found = invoices.billing_lines(*(_clean(spark, feeds_dir, f) for f in ("shipments", "customers", "payments")))
    new = store.view()
    checked = new.scan([new.write("checked_shipments", found)], found.schema).select(*found.columns)
    new.replace("invoice_lines", checked.where("reason is null").drop("reason"))
    new.replace("invoice_review", checked.where("reason is not null"))
    bills = invoices.invoices(checked.where("reason is null"))
    new.replace("invoices", bills)
    new.publish()
    return store.read("invoices", bills.schema)


# -- handheld scans ------------------------------------------------------------------
def _events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return tracking.clean_events(read_feed(spark, FeedSet(feeds_dir), "tracking_events"))


def tracking_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores the clean scans, the rejected ones with their reason, and when each shipment reached each status."""
    raw, store = read_feed(spark, FeedSet(feeds_dir), "tracking_events"), _fresh_warehouse(spark, "tracking").store
    new = store.view()
    new.replace("clean_events", tracking.clean_events(raw))
    new.replace("rejected_events", tracking.rejected_events(raw))
    milestones = tracking.milestones(new.read("clean_events", tracking.EVENT_SCHEMA))
    new.replace("milestones", milestones)
    new.publish()
    return store.read("milestones", milestones.schema)


def status_transit_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How long parcels take from one status to the next, per branch where the wait began."""
    return tracking.transit_times(_events(spark, feeds_dir))


def branch_inventory(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Arrivals, departures and parcels on hand per branch and day."""
    return tracking.branch_inventory(_events(spark, feeds_dir))


def stalled_shipments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Parcels under way that nobody has scanned for a week."""
    return tracking.stalled_shipments(_events(spark, feeds_dir))


def scan_status_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Shipments whose booked status disagrees with their last scan, or that only one feed knows."""
    return tracking.status_findings(clean_shipments(spark, feeds_dir), _events(spark, feeds_dir))


def stream_repeat_failures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streams the scans and alerts once for every parcel whose delivery failed a second time."""
    return tracking_streams.repeat_failures(spark, _feed_files(feeds_dir, "tracking_events"),
                                            _stream_root(spark, "failures"))


# -- streaming -----------------------------------------------------------------


def _feed_files(feeds_dir: str, name_glob: str) -> tuple[str, str]:
    """(folder, name pattern) of the Parquet feeds to stream, each a file or a folder of part files."""
    return feeds_dir.rstrip("/"), f"{name_glob}.parquet"


def _stream_root(spark: SparkSession, label: str) -> str:
    return workspace(spark, f"stream-{label}-{uuid.uuid4().hex}")


def stream_feed_validation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streams the shipment feed into a clean sink and a quarantine; returns the quarantine."""
    return streams.feed_validation(spark, _feed_files(feeds_dir, "shipments"), _stream_root(spark, "validation"))


def stream_late_alerts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streams the shipment feed and raises one alert per shipment delayed over two days."""
    return streams.late_alerts(spark, _feed_files(feeds_dir, "shipments"), _stream_root(spark, "alerts"))


def stream_latest_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streams shipments then the delta shipments, keeping each shipment's latest status."""
    source = _feed_files(feeds_dir, "shipments{,_delta}")
    return streams.latest_status(spark, source, _stream_root(spark, "status"))


def stream_revenue_by_service_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streams the shipment feed into running per-day, per-service totals."""
    return streams.revenue_by_service_day(spark, _feed_files(feeds_dir, "shipments"), _stream_root(spark, "revenue"))


def stream_shipment_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Streams the shipment feed into a fact keyed against the loaded dimensions."""
    from parcelhouse.plans.analytics import key_to_date

    wh = loaded_warehouse(spark, feeds_dir)
    dims = wh.dimensions()
    fact = streams.shipment_ingest(
        spark, _feed_files(feeds_dir, "shipments"), _stream_root(spark, "ingest"), dims,
        dt.datetime.now().replace(microsecond=0)
    )
    statuses = reports.bounded_broadcast(dims["dim_status"].select("status_key", "status_code"))
    return fact.join(statuses, "status_key", "left").select(
        "shipment_id", key_to_date("transaction_date_key").alias("transaction_date"), "status_code", "total_amount"
    )


def export_dirty_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Writes the clean shipments back out as a raw CSV feed and returns that feed as read.

    Dates, money and flags take the mixed forms the carrier sends, so the files can
    stand in for a live feed; cleaning them again gives the clean shipments back.
    """
    from parcelhouse.sources.export import export_raw_feed

    folder = workspace(spark, f"export-{uuid.uuid4().hex}")
    export_raw_feed("shipments", clean_shipments(spark, feeds_dir), f"{folder}/shipments.csv")
    return read_feed(spark, FeedSet(folder, fmt="csv"), "shipments")


@_fact_report
def branch_pair_lead_time(wh: Warehouse) -> DataFrame:
    """Finished shipments, mean and 90th percentile of actual days and late share per branch pair."""
    return analytics.branch_pair_lead_time(wh.fact(), wh.dimension("dim_branch"))


@_fact_report
def refund_on_delivered(wh: Warehouse) -> DataFrame:
    """Delivered shipments whose payment is marked refunded."""
    return analytics.refund_on_delivered(wh.fact(), wh.dimension("dim_payment"), wh.dimension(DATE_TABLE))


@_fact_report
def customer_reactivation(wh: Warehouse) -> DataFrame:
    """Customers who came back after three or more months without a shipment."""
    return analytics.customer_reactivation(wh.fact(), wh.dimension("dim_customer"))
