"""Customer history: every version of a customer with the days on which it was in force.

Ended versions are only ever added to; a batch rewrites just the table of current versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.operators.surrogate import assign_surrogate_keys
from parcelhouse.schemas import CLEAN_SCHEMAS
from parcelhouse.sources.store import TableStore

CURRENT, ENDED = "customer_current", "customer_ended"
_KEY, *_ATTRIBUTES = CLEAN_SCHEMAS["customers"].fields
HISTORY_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()), _KEY, *_ATTRIBUTES,
    T.StructField("effective_start_date", T.DateType()), T.StructField("effective_end_date", T.DateType()),
    T.StructField("is_current", T.BooleanType())])


def _folded(version: str) -> str:
    """The attributes of a version for comparison: letter case does not count, NULL comes last."""
    values = (f"upper({version}.{f.name})" if isinstance(f.dataType, T.StringType) else f"{version}.{f.name}"
              for f in _ATTRIBUTES)
    return "struct(" + ", ".join(f"{v} is null, {v}" for v in values) + ")"


def first_versions(customers: DataFrame) -> DataFrame:
    """(customer_id, new): the attributes that count for each id, those that sort first."""
    versions = customers.select("customer_id", F.struct(*[f.name for f in _ATTRIBUTES]).alias("new"))
    return versions.where("customer_id is not null").groupBy("customer_id").agg(
        F.expr(f"min(struct({_folded('new')} as place, new))").alias("first")).select("customer_id", "first.new")


def history(store: TableStore) -> DataFrame:
    """All versions stored so far."""
    tables = [store.read(t, HISTORY_SCHEMA) for t in (ENDED, CURRENT) if store.exists(t)]
    return tables[0].unionByName(tables[1]) if len(tables) == 2 else (
        tables[0] if tables else store.spark.createDataFrame([], HISTORY_SCHEMA))


def apply_customers(store: TableStore, customers: DataFrame, day: dt.date) -> None:
    """Takes clean customers into the history, in force from ``day``; all changes show at once.

    Where attributes differ, the current version ends on the day before. One that began on ``day`` itself is
    corrected in place. A batch older than a current version is refused.
    """
    new = store.view()
    known = history(new)
    if not known.where(F.col("is_current") & (F.col("effective_start_date") > F.lit(day))).isEmpty():
        raise ValueError(f"the history already holds versions later than {day}")
    current = known.where("is_current").select(
        "customer_id", F.struct(*[f.name for f in _ATTRIBUTES]).alias("old"), "customer_key", "effective_start_date")
    both = current.join(first_versions(customers), "customer_id", "full").withColumn(
        "differs", F.expr(f"new is not null and (old is null or not ({_folded('old')} <=> {_folded('new')}))"))
    # Written once, so that both tables are made from the same rows.
    both = new.scan([new.write("customer_changes", both)], both.schema)
    started_today = F.col("effective_start_date") == F.lit(day)
    replaced = F.col("differs") & F.col("old").isNotNull() & ~started_today
    begins = F.col("differs") & (F.col("old").isNull() | ~started_today)

    def versions(rows: DataFrame, attributes: str, start, end) -> DataFrame:
        return rows.select("customer_key", "customer_id", f"{attributes}.*", start.alias("effective_start_date"),
                           end.cast("date").alias("effective_end_date"), end.isNull().alias("is_current"))

    start, open_end = F.col("effective_start_date"), F.lit(None).cast("date")
    new.append(ENDED, versions(both.where(replaced), "old", start, F.date_sub(F.lit(day), 1)))
    kept = both.where(~begins).withColumn("old", F.when(F.col("differs"), F.col("new")).otherwise(F.col("old")))
    added = assign_surrogate_keys(both.where(begins), "customer_key", start=known.select(F.max("customer_key")).scalar())
    new.replace(CURRENT, versions(kept, "old", start, open_end).unionByName(versions(added, "new", F.lit(day), open_end)))
    new.publish()
