"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); the component is the smallest id that links lead to.

    Every round passes the smallest known label over each link and then follows labels to
    their own labels, which doubles the distance covered. Rounds read the checkpoint of the
    one before.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).checkpoint()
    while True:
        known = labels.select(F.col("a").alias("b"), F.col("label").alias("near"))
        nearest = both.join(known, "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = labels.join(nearest, "a").select("a", "label", F.least("label", "near").alias("lower"))
        jump = labels.select(F.col("a").alias("lower"), F.col("label").alias("far"))
        passed = lower.join(jump, "lower").select("a", F.least("lower", "far").alias("next"), "label").checkpoint()
        labels = passed.select("a", F.col("next").alias("label"))
        if passed.where("next <> label").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))
