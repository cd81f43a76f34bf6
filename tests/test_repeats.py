"""Repeated rows and later batches: the same rows whichever way they are found, and how much is shuffled for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelhouse.operators.dedup import collapse_equal_rows, collapse_repeated_rows
from parcelhouse.operators.dimensions import overwrite_attributes, overwrite_in_ranges
from parcelhouse.schemas import DIMENSIONS

ROWS = [("P1", "Box", 1), ("P1", "BOX", 1), ("P1", "Box", 2), ("P2", None, 1), ("P2", None, 1), (None, "P2", 1), ("P3", "Bag", None)]


def test_only_repeated_rows_are_shuffled_whole(spark):
    rows = spark.createDataFrame(ROWS, "id string, kind string, n int")
    found = collapse_repeated_rows(rows)
    expected = sorted(map(str, collapse_equal_rows(rows).collect()))
    assert sorted(map(str, found.collect())) == expected and len(expected) == 5
    assert sorted(map(str, collapse_repeated_rows(rows, max_repeated=1).collect())) == expected
    alone = found._jdf.queryExecution().executedPlan().toString().partition("LeftAnti")[0]
    assert alone and "hashpartitioning" not in alone


def test_a_large_dimension_is_shuffled_once_for_a_batch(spark):
    spec = DIMENSIONS["dim_payment"]
    dim = spark.range(1, 50).select(*[
        F.col("id").alias(f.name) if f.name == spec.surrogate_key else F.format_string("P%d", "id").alias(f.name)
        if f.name == spec.business_key else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema])
    dim = dim.withColumn("payment_method", F.lit("Cash"))
    batch = dim.drop(spec.surrogate_key).where("payment_id in ('P3', 'P7')").withColumns(
        {"payment_method": F.lit(None).cast("string"), "bank_name": F.lit("BCA")})
    batch = batch.unionByName(batch.limit(1).withColumn("payment_id", F.lit("new")))
    found = overwrite_in_ranges(spec, dim, batch)
    assert sorted(map(str, found.collect())) == sorted(map(str, overwrite_attributes(spec, dim, batch).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning(payment_id" not in plan
