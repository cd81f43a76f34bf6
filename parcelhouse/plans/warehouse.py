"""The logistics warehouse: staging, clean layer, star schema and its loads.

``full_load`` rebuilds everything from a batch of raw feeds; ``incremental_load`` applies
a later batch with Type 1 dimension upserts, new calendar dates, a reference gate and an
append-only fact. The tables of a layer are written first and become visible together, so
readers see the old star until all nine tables of the new one are complete, whatever stops
the load. Each stage reads the stored output of the stage before, and a stopped load can simply
be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.operators.audits import load_audit_row
from parcelhouse.operators.cleanse import clean_feed
from parcelhouse.operators.dedup import latest_row_per_key, one_row_per_key, set_apart
from parcelhouse.operators.dimensions import (
    DATE_SOURCES,
    append_dates,
    build_dim_date,
    build_dimension,
    observed_dates,
    overwrite_in_ranges,
    upsert_type1,
)
from parcelhouse.operators.facts import (
    fact_rows,
    key_fact_rows,
    select_new_shipments,
    small_dimension_flags,
    stored_fact_rows,
    unmapped_references,
)
from parcelhouse.operators.merge import merge_by_key
from parcelhouse.operators.surrogate import assign_surrogate_keys
from parcelhouse.schemas import (
    CLEAN_SCHEMAS,
    DIM_DATE_SCHEMA,
    DIMENSIONS,
    FACT_PARTITION_COLUMN,
    FACT_SCHEMA,
    FEEDS,
    LOAD_AUDIT_SCHEMA,
    DimSpec,
    raw_schema,
)
from parcelhouse.session import ensure_checkpoint_dir
from parcelhouse.sources.feeds import FeedSet, read_feeds
from parcelhouse.sources.store import LOAD, TableStore

FACT_TABLE = "fact_shipment"
DATE_TABLE = "dim_date"
AUDIT_TABLE = "load_audit"
GATE_TABLE = "gate_rejections"
#: Feeds whose dates the calendar covers.
DATE_FEEDS = tuple(dict.fromkeys(feed for feed, _ in DATE_SOURCES))
#: Dimensions with about one row per shipment; a batch rewrites only the files that it changes.
FACT_SIZED = ("dim_package", "dim_payment")
CHANGE_LOG = "overwritten_attributes"
CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField(c, T.StringType(), True) for c in ("table_name", "business_key", "attribute", "old_value", "new_value")])
GATE_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType(), True),
    T.StructField("missing_references", T.ArrayType(T.StringType(), True), True),
])


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a given table write (restart drills)."""


class UnmappedReferenceError(RuntimeError):
    """The incremental gate refused the fact append; ``rejected`` holds the offending rows."""

    def __init__(self, message: str, rejected: DataFrame):
        super().__init__(message)
        self.rejected = rejected


class Warehouse:
    """Typed access to the stored tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, store: TableStore | None = None):
        self.spark = spark
        self.root = root
        self.store = store or TableStore(spark, root)

    def view(self) -> Warehouse:
        """The warehouse as it is now: later loads do not show in it, nor its own writes elsewhere until published."""
        return Warehouse(self.spark, self.root, self.store.view())

    def staging(self, feed: str) -> DataFrame:
        return self.store.read(f"stg_{feed}", raw_schema(feed))

    def clean(self, feed: str) -> DataFrame:
        return self.store.read(f"clean_{feed}", CLEAN_SCHEMAS[feed])

    def dimension(self, table: str) -> DataFrame:
        if table == DATE_TABLE:
            return self.store.read(DATE_TABLE, DIM_DATE_SCHEMA)
        return self.store.read(table, DIMENSIONS[table].schema)

    def dimensions(self) -> dict[str, DataFrame]:
        return {t: self.dimension(t) for t in DIMENSIONS}

    def fact(self, with_partition: bool = False) -> DataFrame:
        schema = T.StructType([*FACT_SCHEMA.fields, T.StructField(FACT_PARTITION_COLUMN, T.IntegerType(), True)])
        df = self.store.read(FACT_TABLE, schema)
        return df if with_partition else df.select(*FACT_SCHEMA.fieldNames())

    def load_audit(self) -> DataFrame:
        return self.store.read(AUDIT_TABLE, LOAD_AUDIT_SCHEMA)

    def gate_rejections(self) -> DataFrame:
        """New shipments refused by the last incremental gate, with their missing references."""
        return self.store.read(GATE_TABLE, GATE_SCHEMA)

    def change_log(self) -> DataFrame:
        """Attribute values that upserts overwrote, from loads that logged them."""
        return self.store.read(CHANGE_LOG, CHANGE_LOG_SCHEMA)

    def has_fact(self) -> bool:
        return self.store.exists(FACT_TABLE)

    def fork(self, root: str) -> Warehouse:
        """A new warehouse whose tables start as the current ones of this one.

        Data files are shared and never modified, so changes to the fork leave this warehouse untouched.
        """
        return Warehouse(self.spark, root, self.store.fork(root))


class _Steps:
    """Runs table writes in order and stops after a named one when asked to."""

    def __init__(self, stop_after: str | None):
        self.stop_after = stop_after

    def done(self, table: str) -> None:
        if self.stop_after is not None and table == self.stop_after:
            raise LoadInterrupted(f"load stopped after writing {table}")


def run_together(tasks: dict[str, Callable[[], None]], steps: _Steps) -> None:
    """Runs independent table writes as concurrent Spark jobs.

    Each write is small next to the cluster, so overlapping them keeps executors busy
    instead of paying each job's scheduling and planning time one after another. The first
    failure is raised after all finish. A load that is to stop after one of these tables
    writes them in turn, so that the later ones are not begun.
    """
    if steps.stop_after in tasks:
        for name, task in tasks.items():
            task()
            steps.done(name)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
    for future in futures:
        future.result()


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def stage_feeds(spark: SparkSession, feeds: FeedSet, wh: Warehouse, steps: _Steps | None = None,
                names: Sequence[str] = FEEDS) -> dict[str, DataFrame]:
    """Replaces the staging tables with the feeds, all together once every feed was read to its end."""
    raw, new = read_feeds(spark, feeds, list(names)), wh.view()
    run_together({f"stg_{feed}": partial(new.store.replace, f"stg_{feed}", raw[feed]) for feed in names},
                 steps or _Steps(None))
    new.store.publish()
    return {feed: wh.staging(feed) for feed in names}


def clean_feeds(wh: Warehouse, steps: _Steps | None = None, names: Sequence[str] = FEEDS) -> dict[str, DataFrame]:
    """Runs the cleaning jobs over the staging tables and replaces the clean tables together."""
    new = wh.view()
    run_together({f"clean_{feed}": partial(lambda f: new.store.replace(f"clean_{f}", clean_feed(f, new.staging(f))), feed)
                  for feed in names}, steps or _Steps(None))
    new.store.publish()
    return {feed: wh.clean(feed) for feed in names}


def replace_dimension(wh: Warehouse, table: str) -> None:
    """Replaces one dimension from the clean tables."""
    if table == DATE_TABLE:
        wh.store.replace(DATE_TABLE, build_dim_date(observed_dates({feed: wh.clean(feed) for feed in DATE_FEEDS})))
        return
    spec = DIMENSIONS[table]
    clean = wh.clean(spec.feed)
    # Files that hold neighbouring ids let a later batch leave most of them as they are.
    wh.store.replace(table, build_dimension(
        spec, clean.repartitionByRange(spec.business_key) if table in FACT_SIZED else clean))


def load_dimensions(wh: Warehouse, steps: _Steps | None = None,
                    tables: Sequence[str] = (DATE_TABLE, *DIMENSIONS)) -> None:
    """Replaces the calendar and the entity dimensions from the clean tables."""
    run_together({table: partial(replace_dimension, wh, table) for table in tables}, steps or _Steps(None))


def load_fact_full(wh: Warehouse, load_ts: dt.datetime, steps: _Steps | None = None, unique: bool = False) -> None:
    """Replaces the fact: dated clean shipments times their clean package rows, keyed.

    With ``unique``, each shipment id gives one row, its latest version by transaction date, and
    the weight comes from the package dimension, so nothing is repeated.
    """
    steps = steps or _Steps(None)
    dims = wh.dimensions()
    # Files are told apart by 64 bits of their names.
    shipments = wh.store.scan(wh.store.latest("clean_shipments")["paths"], CLEAN_SCHEMAS["shipments"]).withColumn(
        "file", F.xxhash64(LOAD, "file_name")).drop(LOAD, "file_name")
    weights = wh.clean("packages").select("package_id", "weight")
    if unique:
        alone, others = set_apart(shipments.where("transaction_date is not null and shipment_id is not null"), ["shipment_id"])
        shipments = alone.unionByName(latest_row_per_key(others, "shipment_id", "transaction_date").checkpoint())
        weights = None
    rows = stored_fact_rows(shipments, dims, small_dimension_flags(dims), weights, load_ts)
    wh.store.replace(FACT_TABLE, key_fact_rows(rows, gathered=True), partition_by=[FACT_PARTITION_COLUMN])
    steps.done(FACT_TABLE)


def _write_audit(wh: Warehouse, load_type: str, steps: _Steps) -> None:
    row = load_audit_row(load_type, wh.staging("shipments"), wh.clean("shipments"), wh.fact())
    wh.store.append(AUDIT_TABLE, row.coalesce(1))
    steps.done(AUDIT_TABLE)


def full_load(
    spark: SparkSession,
    feeds: FeedSet,
    wh: Warehouse,
    load_ts: dt.datetime | None = None,
    stop_after: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Rebuilds the warehouse from raw feeds and returns the stored fact.

    Order: stage the eight feeds, write the eight clean tables, the eight dimensions and the fact
    (partitioned by transaction month), make these nine visible together, append an audit
    row. ``stop_after`` names a table after whose write the load stops (for drills). With
    ``unique`` the fact holds one row per shipment, however often a feed repeats it.
    """
    ensure_checkpoint_dir(spark)
    steps = _Steps(stop_after)
    load_ts = load_ts or _now()
    stage_feeds(spark, feeds, wh, steps)
    clean_feeds(wh, steps)
    star = wh.view()
    load_dimensions(star, steps)
    load_fact_full(star, load_ts, steps, unique)
    star.store.publish()
    _write_audit(wh, "full", steps)
    return wh.fact()


def upsert_dimension(wh: Warehouse, table: str) -> None:
    """Applies the clean tables of a later batch to one dimension: new dates, or a Type 1 upsert."""
    if table == DATE_TABLE:
        dates = observed_dates({feed: wh.clean(feed) for feed in DATE_FEEDS})
        wh.store.append(DATE_TABLE, append_dates(wh.dimension(DATE_TABLE), dates))
    elif table in FACT_SIZED:
        upsert_changed_files(wh, DIMENSIONS[table])
    else:
        spec = DIMENSIONS[table]
        wh.store.replace(table, upsert_type1(spec, wh.dimension(table), wh.clean(spec.feed)))


def upsert_changed_files(wh: Warehouse, spec: DimSpec) -> None:
    """Type 1 upsert that leaves alone all files in which the batch changes no row."""
    start = wh.dimension(spec.table).select(F.max(spec.surrogate_key)).scalar()
    merge_by_key(
        wh.store, spec.table, spec.schema, spec.business_key,
        one_row_per_key(wh.clean(spec.feed), spec.business_key), partial(overwrite_in_ranges, spec),
        lambda new: assign_surrogate_keys(new, spec.surrogate_key, start=start).select(*spec.columns), ranged=True)


def upsert_dimensions(wh: Warehouse, steps: _Steps | None = None, tables: Sequence[str] = (DATE_TABLE, *DIMENSIONS),
                      log_changes: bool = False) -> None:
    """Appends the batch's new dates and applies Type 1 upserts; all changes show together.

    With ``log_changes``, overwritten attribute values are added to the change log in the same step.
    """
    new = wh.view()
    run_together({table: partial(upsert_dimension, new, table) for table in tables}, steps or _Steps(None))
    if log_changes:
        new.store.append(CHANGE_LOG, overwritten_attributes(wh, [t for t in tables if t != DATE_TABLE]))
    new.store.publish()


def overwritten_attributes(wh: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Old and new values of every attribute that the clean tables of a batch change in some dimensions.

    ``wh`` holds the dimensions as they were. Its rows are compared with the batch itself, not with
    the dimensions after the upsert. NULL is a value of its own; texts that differ only in letter case are equal.
    """
    frames = []
    for table in tables:
        spec = DIMENSIONS[table]
        batch = one_row_per_key(wh.clean(spec.feed), spec.business_key)
        pairs = wh.dimension(table).select(spec.business_key, F.struct(*spec.attributes).alias("old")).join(
            batch.select(spec.business_key, F.struct(*spec.attributes).alias("new")), spec.business_key)
        fold = {f.name: "lower({})" if isinstance(f.dataType, T.StringType) else "{}" for f in spec.schema}
        values = [f"if({fold[c].format('old.' + c)} <=> {fold[c].format('new.' + c)}, null, struct('{c}' as attribute, "
                  f"cast(old.{c} as string) as old_value, cast(new.{c} as string) as new_value))" for c in spec.attributes]
        frames.append(pairs.select(
            F.lit(table).alias("table_name"), F.col(spec.business_key).alias("business_key"),
            F.explode(F.expr(f"filter(array({', '.join(values)}), v -> v is not null)")).alias("v"),
        ).select("table_name", "business_key", "v.*"))
    return reduce(DataFrame.unionByName, frames)


def resolved_new_shipments(wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """New batch shipments with their dimension keys (weight from the package dimension)."""
    dims = wh.dimensions()
    new = select_new_shipments(wh.clean("shipments"), wh.fact())
    return fact_rows(new, dims, small_dimension_flags(dims), None, load_ts)


def append_new_shipments(wh: Warehouse, load_ts: dt.datetime, steps: _Steps | None = None) -> None:
    """Gate, then append: refuses the whole append if any new shipment misses a key."""
    steps = steps or _Steps(None)
    resolved = resolved_new_shipments(wh, load_ts)
    resolved = wh.store.scan([wh.store.write("new_shipments", resolved)], resolved.schema).select(*resolved.columns)
    wh.store.replace(GATE_TABLE, unmapped_references(resolved))
    stored = wh.gate_rejections()
    if not stored.isEmpty():
        raise UnmappedReferenceError(
            f"{stored.count()} new shipments reference unknown dimension rows; "
            f"the fact append was refused (see table {GATE_TABLE})",
            stored,
        )
    start = wh.fact().select(F.max("shipment_key")).scalar()
    wh.store.append(FACT_TABLE, key_fact_rows(resolved, start=start), partition_by=[FACT_PARTITION_COLUMN])
    steps.done(FACT_TABLE)


def incremental_load(
    spark: SparkSession,
    feeds: FeedSet,
    wh: Warehouse,
    load_ts: dt.datetime | None = None,
    stop_after: str | None = None,
    log_changes: bool = False,
) -> DataFrame:
    """Applies a later batch to a loaded warehouse and returns the whole fact.

    Dimension changes are committed before the gate, so a refused append leaves them in
    place; the fact is then unchanged and an audit row still records the load. Rerunning
    the same batch adds nothing: known shipment ids are never appended again.
    """
    ensure_checkpoint_dir(spark)
    if not wh.has_fact():
        raise RuntimeError("incremental_load needs a warehouse loaded by full_load first")
    steps = _Steps(stop_after)
    load_ts = load_ts or _now()
    stage_feeds(spark, feeds, wh, steps)
    clean_feeds(wh, steps)
    upsert_dimensions(wh, steps, log_changes=log_changes)
    try:
        append_new_shipments(wh, load_ts, steps)
    except UnmappedReferenceError:
        _write_audit(wh, "incremental", steps)
        raise
    _write_audit(wh, "incremental", steps)
    return wh.fact()
