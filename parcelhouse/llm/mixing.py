"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree: domain, language, source. A token budget flows from the root to the
leaves in proportion to weights. A node that cannot use its share, because its documents
run out even when read `max_epochs` times, leaves the rest to its siblings first; only what
a whole family cannot use goes back to its parent's siblings.

Each leaf is read in seeded random order, epoch after epoch, until its budget is used up: every
whole epoch takes all its documents, the last one a prefix. The prefix is found as one cut-off
value of the order per leaf, from sums over ranges of the order, so no leaf is ever sorted in
one task and no text is shuffled.

NULL values of a level count as the empty name. NULL texts hold no tokens and are taken with
the documents around them. Rows with equal ids share one place in the order. An empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.tables import fresh_name, read_table
from parcelhouse.session import ensure_checkpoint_dir

#: Which domain each source belongs to; other sources form the domain "other".
DOMAINS = {f"src{i}": "crawl" if i < 10 else "curated" for i in range(20)}
#: Weight of a name among its siblings, by level; names not listed weigh 1.
WEIGHTS = ({"crawl": 2.0, "curated": 3.0, "other": 1.0}, {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, {})
#: Words are counted as tokens.
WORDS = "coalesce(regexp_count({}, '[^ \\t-\\r]+'), 0)"
#: The order of a leaf is summed over 4096 ranges, told apart by the first 12 bits of a place.
_RANGE_SHIFT = 52
#: Up to so many leaves are broadcast.
_FEW_LEAVES = 100_000


def lookup(names: Mapping[str, object], key: Column, default: object) -> Column:
    if not names:
        return F.lit(default)
    pairs = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(pairs[key], F.lit(default))


def domain_of(source: str = "source") -> Column:
    return lookup(DOMAINS, F.coalesce(F.col(source).cast("string"), F.lit("")), "other")


def share_out(nodes: DataFrame, family: Sequence[str]) -> DataFrame:
    """Splits each family's `budget` by `weight`, no node getting more than its `capacity`.

    Nodes are filled in order of capacity per weight: those that reach their capacity leave
    the rest to the others, which all end at the same budget per weight.
    """
    fullest_first = Window.partitionBy(*family).orderBy(F.expr("capacity / weight"), "name")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = fullest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (nodes.where("weight > 0").withColumn("level", level)
            .withColumn("level", F.first(F.expr("if(capacity / weight > level, level, null)"), True).over(everyone))
            .withColumn("budget", F.expr("least(capacity, coalesce(level * weight, capacity))"))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, weights: Sequence[Mapping[str, float]], budget: float | None,
                 budget_share: float, max_epochs: int) -> DataFrame:
    """`leaves` (root, l0, l1, ..., tokens) with the tokens that each leaf is to give."""
    names = level_names(weights)
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").cast("double") * budget_share
    above = leaves.groupBy("root").agg(total.alias("budget"))
    for depth, level in enumerate(weights, 1):
        family = names[:depth]
        nodes = (leaves.groupBy(*names[:depth + 1]).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
                 .withColumn("name", F.col(names[depth]))
                 .withColumn("weight", lookup(level, F.col("name"), 1.0).cast("double")))
        above = share_out(nodes.join(above, family), family).select(*names[:depth + 1], "budget")
    return leaves.join(above, names)


def level_names(levels: Sequence[object]) -> list[str]:
    return ["root", *(f"l{i}" for i in range(len(levels)))]


def with_small(rows: DataFrame, plan: DataFrame, keys: list[str]) -> DataFrame:
    """Joins the plan of all leaves: broadcast if it has few rows, which is checked, shuffled otherwise."""
    few = plan.limit(_FEW_LEAVES + 1).count() <= _FEW_LEAVES
    return rows.join(F.broadcast(plan) if few else plan, keys)


def mix(docs: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str, float]] = WEIGHTS,
        budget: float | None = None, budget_share: float = 1.0, max_epochs: int = 2, seed: int = 1,
        id_column: str = "doc_id", text_column: str = "text", epoch_column: str = "epoch") -> DataFrame:
    """The chosen documents with all their columns, one row for each epoch that takes them.

    `budget` is in words; without it, `budget_share` times the words at hand are asked for.
    `epoch_column` must not be a column of `docs`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = level_names(levels)
    keys = [F.coalesce(level.cast("string"), F.lit("")).alias(name)
            for level, name in zip([F.lit("all"), *levels], names)]
    slim = docs.select(*keys, F.col(id_column).alias("id"),
                       F.expr(WORDS.format(f"`{text_column}`")).cast("long").alias("tokens")).checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = (leaf_budgets(leaves, weights, budget, budget_share, max_epochs)
            .withColumn("whole", F.expr("if(tokens = 0, 0L, cast(floor(budget / tokens) as long))"))
            .withColumn("part", F.expr("budget - whole * tokens"))
            .select(*names, "whole", "part").checkpoint())

    placed = (with_small(slim, plan, names).withColumn("place", F.xxhash64("id", "whole", F.lit(seed)))
              .withColumn("range", F.shiftright("place", _RANGE_SHIFT)))
    in_order = Window.partitionBy(*names).orderBy("range")
    ranges = (placed.groupBy(*names, "range", "part").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens"))
              .where("before <= part and before + tokens > part").select(*names, "range", "before"))
    inside = Window.partitionBy(*names).orderBy("place")
    # The first document that no longer fits ends the prefix; where all fit, there is no end.
    ends = (with_small(placed, ranges, [*names, "range"]).groupBy(*names, "place", "part", "before")
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("upto", F.col("before") + F.sum("tokens").over(inside))
            .where("upto > part").groupBy(*names).agg(F.min("place").alias("end")))

    leaf, read = fresh_name(docs, "mix_leaf"), fresh_name(docs, "mix_read")
    chosen = plan.join(ends, names, "left").select(
        F.struct(*names).alias(leaf), F.struct("whole", "part", "end").alias(read)).checkpoint()
    in_prefix = f"""`{read}`.part > 0 and (`{read}`.end is null
        or xxhash64(`{id_column}`, `{read}`.whole, {int(seed)}) < `{read}`.end)"""
    epochs = f"filter(sequence(0L, `{read}`.whole), e -> e < `{read}`.whole or ({in_prefix}))"
    return (with_small(docs.withColumn(leaf, F.struct(*keys)), chosen, [leaf])
            .select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.expr(epochs)).alias(epoch_column)))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The production mix: which documents are read, and in which epochs."""
    docs = read_table(spark, folder, "documents")
    mixed = mix(docs, [domain_of(), F.col("lang"), F.col("source")])
    return mixed.select("doc_id", domain_of().alias("domain"), "lang", "source", "epoch")
