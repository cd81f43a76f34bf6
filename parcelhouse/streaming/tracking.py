"""Alerts over arriving handheld scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.operators.merge import merge_by_key
from parcelhouse.operators.tracking import REJECTED_EVENT_SCHEMA, clean_events, rejected_events
from parcelhouse.sources.store import TableStore
from parcelhouse.streaming.shipments import _applied, _run, feed_stream

ALERT_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType(), True), T.StructField("first_failed_at", T.TimestampNTZType(), True),
    T.StructField("second_failed_at", T.TimestampNTZType(), True)])
_STATE_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType(), True), T.StructField("failed_at", T.ArrayType(T.TimestampNTZType()), True),
    T.StructField("alerted_in", T.LongType(), True)])


def repeat_failures(spark: SparkSession, source: tuple[str, str], root: str) -> DataFrame:
    """One alert per shipment, raised when a second failed attempt becomes known.

    The state keeps up to two different times of failed attempts per shipment, however late they
    arrive, and the micro-batch in which the second one came. State, alerts and rejected scans of a
    micro-batch are published together, so a restart neither loses nor repeats an alert.
    """
    store = TableStore(spark, root)

    def update(state: DataFrame, batch: DataFrame) -> DataFrame:
        new = batch.select("shipment_id", F.col("failed_at").alias("more"), F.col("alerted_in").alias("now"))
        both = "slice(array_distinct(concat(failed_at, coalesce(more, array()))), 1, 2)"
        return state.join(new, "shipment_id", "left").select(
            "shipment_id", F.expr(f"array_sort({both})").alias("failed_at"),
            F.expr(f"coalesce(alerted_in, if(size({both}) = 2, now, null))").alias("alerted_in"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(store, "repeat_failures", batch_id):
            return
        done, new = {"batch_id": batch_id}, store.view()
        failed = clean_events(batch).where("status_code = 'FAIL'").groupBy("shipment_id").agg(
            F.slice(F.sort_array(F.collect_set("event_time")), 1, 2).alias("failed_at"), F.lit(batch_id).cast("long").alias("alerted_in"))
        if not new.exists("failed_attempts"):
            new.replace("failed_attempts", spark.createDataFrame([], _STATE_SCHEMA))
        before = new.read("failed_attempts", _STATE_SCHEMA)
        merge_by_key(new, "failed_attempts", _STATE_SCHEMA, "shipment_id", failed, update, lambda rows: rows.select(
            "shipment_id", "failed_at", F.when(F.size("failed_at") == 2, F.col("alerted_in")).alias("alerted_in")))
        alerts = new.new_rows("failed_attempts", before, _STATE_SCHEMA).where(F.col("alerted_in") == batch_id)
        new.append("repeat_failures", alerts.select(
            "shipment_id", F.col("failed_at")[0].alias("first_failed_at"), F.col("failed_at")[1].alias("second_failed_at")),
            extra=done)
        new.append("rejected_events", rejected_events(batch))
        new.publish()

    _run(feed_stream(spark, source, "tracking_events").writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return store.read("repeat_failures", ALERT_SCHEMA)


def rejected_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans that the stream at ``root`` could not use, with the reason."""
    return TableStore(spark, root).read("rejected_events", REJECTED_EVENT_SCHEMA)
