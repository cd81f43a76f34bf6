"""Deals documents into shards of equal row counts and keeps linked documents together.

Documents are linked when they share a value, by default their text. The few links that fill a good
part of a shard are placed first. Balanced label propagation moves the rest: every document starts
in a shard given by its id and then, round after round, wants to join the shard where most of its
neighbours are. Quotas admit only as many as fit once unlinked
documents have made room and others have left. Where more want to come, all sources are cut by the
same share; a shard that takes nobody any more is closed, and groups gather elsewhere.

Linked documents are interchangeable, so the rounds work on counts of documents by link and
shard, never on pairs, and a link that holds a third of all rows is a handful of counts. At the
end, shards above their size hand over documents without links first, then the smallest groups.

The driver sees sums by pairs of shards only. NULL texts count as empty, and their rows are linked
with those of empty texts. Repeated rows are dealt one by one. An empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.tables import read_table, stored
from parcelhouse.session import ensure_checkpoint_dir

#: Rounds after which propagation stops even if documents still move.
ROUNDS = 12
#: A shard that admits less than this share of those who want to come is closed.
CLOSED_BELOW = 0.01
#: A link with more than this share of a shard is placed before the others; there are at most shards / LARGE of them.
LARGE = 1 / 16
#: Each link's documents are numbered in so many parts for each shard.
_PARTS_A_SHARD = 32
#: Each shard's rows are numbered in so many parts.
_SLOT_PARTS = 4096
_LINK = ["link_a", "link_b"]


def capacities(rows: int, shards: int) -> list[int]:
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def place_large(totals: list[tuple[int, int, int]], capacity: list[int]) -> list[tuple[int, int, int, int]]:
    """(link_a, link_b, shard, n) that puts each link, the largest first, into as few shards as have room."""
    free, placed = list(capacity), []
    for link_a, link_b, n in sorted(totals, key=lambda t: (-t[2], t)):
        while n:
            fitting = [shard for shard, room in enumerate(free) if room >= n]
            shard = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
            some = min(n, free[shard])
            placed.append((link_a, link_b, shard, some))
            free[shard] -= some
            n -= some
    return placed


def starting_shards(capacity: list[int], parts: int) -> str:
    """SQL array with the shard in which each part of the documents starts, in proportion to capacity."""
    total, ends, shard, found = max(1, sum(capacity)), list(accumulate(capacity)), 0, []
    for part in range(parts):
        while shard < len(capacity) - 1 and (part + 0.5) / parts * total >= ends[shard]:
            shard += 1
        found.append(str(shard))
    return f"array({', '.join(found)})"


def quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], float]:
    """Share of those wanting to move between two shards that may, so that no shard overflows."""
    admitted = {pair: float(n) for pair, n in wanted.items()}
    for _ in range(100):
        steady = True
        for shard, free in enumerate(room):
            coming = sum(n for (_, to), n in admitted.items() if to == shard)
            places = max(0.0, free + sum(n for (source, _), n in admitted.items() if source == shard))
            if coming > places * 1.001:
                steady = False
                admitted.update({p: n * places / coming for p, n in admitted.items() if p[1] == shard})
        if steady:
            break
    return {pair: admitted[pair] / n for pair, n in wanted.items()}


def table_of(values: dict[tuple[int, int], float], shards: int) -> str:
    """SQL array that holds the value of (source, target) at source * shards + target + 1."""
    return f"array({', '.join(f'{values.get((i, j), 0.0)}D' for i in range(shards) for j in range(shards))})"


def propagate(blocks: DataFrame, shards: int, capacity: list[int]) -> DataFrame:
    """Gathers the documents of each link; `blocks` (link_a, link_b, shard, n) counts them by shard."""
    closed: set[int] = set()
    link = Window.partitionBy(*_LINK)
    for turn in range(ROUNDS):
        is_open = "true" if not closed else f"shard not in ({', '.join(map(str, closed))})"
        # The fullest shard comes first; ties go to a shard that depends on the link.
        rank = F.expr(f"if({is_open}, struct(n, pmod(xxhash64(link_a, shard), 1024) as tie, shard), null)")
        wishes = (blocks.withColumn("rank", rank).withColumn("best", F.max("rank").over(link))
                  .withColumn("linked", F.sum("n").over(link) > 1)
                  .withColumn("target", F.expr("if(linked and n <= best.n, best.shard, shard)"))
                  .select(*_LINK, "shard", "n", "linked", "target").checkpoint())
        sums = wishes.groupBy("shard", "target").agg(F.sum("n"), F.sum(F.expr("if(linked, n, 0)"))).collect()
        wanted = {(source, to): n for source, to, n, _ in sums if source != to}
        if not wanted:
            break
        held = [sum(linked for source, _, _, linked in sums if source == shard) for shard in range(shards)]
        share = quotas(wanted, [most - n for most, n in zip(capacity, held)])
        for shard in range(shards):
            asked = {p: n for p, n in wanted.items() if p[1] == shard}
            if asked and sum(n * share[p] for p, n in asked.items()) < max(1, CLOSED_BELOW * sum(asked.values())):
                closed.add(shard)
        few = {pair: max(1.0, wanted[pair] * share[pair] / 100) for pair in wanted}
        pair = f"int(shard * {shards} + target)"
        # Whole blocks are drawn by lot; large ones are divided instead.
        going = wishes.withColumn("share", F.expr(f"if(shard = target, 0D, {table_of(share, shards)}[{pair}])")).withColumn(
            "going", F.expr(f"""case when share >= 0.999 then n when n > {table_of(few, shards)}[{pair}] then floor(n * share)
                when pmod(xxhash64(link_b, {turn}), 1000000) < share * 1000000 then n else 0 end"""))
        blocks = (going.select(*_LINK, F.explode(F.expr("array(struct(shard, n - going as n), struct(target as shard, going as n))"))
                               .alias("block")).select(*_LINK, "block.*").where("n > 0")
                  .groupBy(*_LINK, "shard").agg(F.sum("n").alias("n")))
    return blocks


def even_out(blocks: DataFrame, shards: int, capacity: list[int]) -> DataFrame:
    """Moves as few documents as possible so that every shard holds exactly its capacity."""
    blocks = blocks.withColumn("total", F.sum("n").over(Window.partitionBy(*_LINK))).checkpoint()
    held = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    excess = [held.get(shard, 0) - most for shard, most in enumerate(capacity)]
    if not any(excess):
        return blocks.drop("total")
    surplus = "array({})".format(", ".join(f"{max(0, n)}L" for n in excess))
    queue_starts = "array({})".format(", ".join(f"{sum(max(0, n) for n in excess[:s])}L" for s in range(shards)))
    takers, taken = [], 0
    for shard, n in enumerate(excess):
        if n < 0:
            takers.append(f"struct({shard} as taker, {taken}L as from, {taken - n}L as upto)")
            taken -= n
    # Sums over ranges of the order find the exact cut without sorting a shard in one task.
    ranged = (blocks.where(f"{surplus}[shard] > 0").withColumn("size_class", F.expr("int(log2(total))"))
              .withColumn("range", F.expr("pmod(link_b, 1024)")))
    in_order = Window.partitionBy("shard").orderBy("size_class", "range")
    ranges = (ranged.groupBy("shard", "size_class", "range").agg(F.sum("n").alias("n"))
              .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
              .where(f"before < {surplus}[shard]").drop("n"))
    inside = Window.partitionBy("shard", "size_class", "range").orderBy("total", *_LINK)
    leaving = (ranged.join(ranges, ["shard", "size_class", "range"])
               .withColumn("before", F.col("before") + F.sum("n").over(inside) - F.col("n"))
               .withColumn("n", F.expr(f"least(n, {surplus}[shard] - before)")).where("n > 0")
               .withColumn("from", F.expr(f"{queue_starts}[shard] + before")))
    moves = (leaving.select(*_LINK, "shard", "n", "from", F.explode(F.expr(f"array({', '.join(takers)})")).alias("to"))
             .withColumn("moved", F.expr("least(from + n, to.upto) - greatest(from, to.from)")).where("moved > 0"))
    changes = moves.select(*_LINK, F.explode(F.expr(
        "array(struct(shard, -moved as n), struct(to.taker as shard, moved as n))")).alias("block")).select(*_LINK, "block.*")
    return (blocks.select(*_LINK, "shard", "n").unionByName(changes).groupBy(*_LINK, "shard")
            .agg(F.sum("n").alias("n")).where("n > 0"))


def numbered(rows: DataFrame, group: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """Numbers the rows of each group from 0 without a gap, its parts in different tasks."""
    sizes = rows.groupBy(*group, part).agg(F.count("*").alias("size"))
    starts = sizes.select(*group, part, (F.sum("size").over(Window.partitionBy(*group).orderBy(part)) - F.col("size"))
                          .alias("start"))
    place = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order)) - 1
    return rows.withColumn("place", place).join(starts, [*group, part]).withColumn(
        name, F.col("start") + F.col("place")).drop("place", "start")


def deal(docs: DataFrame, shards: int = 8, link: Column | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document; row counts of shards are at most one apart.

    `size` is the text's length in UTF-8 bytes and one more, `slot` the row's place in its shard.
    `link` is the value that linked documents share.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    link = text if link is None else link
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(link).alias("link_a"), F.xxhash64(F.lit(1), link).alias("link_b"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(shards * _PARTS_A_SHARD)).cast("int").alias("part")))
    capacity = capacities(rows.count(), shards)
    few = (rows.groupBy(*_LINK).agg(F.count("*").alias("n")).where(F.col("n") > max(1, LARGE * capacity[0])).collect())
    placed = place_large([tuple(r) for r in few], capacity)
    free = [most - sum(n for _, _, s, n in placed if s == shard) for shard, most in enumerate(capacity)]
    others = rows
    if placed:
        others = rows.where("struct(link_a, link_b) not in ({})".format(
            ", ".join(f"struct({r.link_a}L, {r.link_b}L)" for r in few)))
    start = F.expr(f"{starting_shards(free, shards * _PARTS_A_SHARD)}[part]").alias("shard")
    blocks = propagate(others.groupBy(*_LINK, start).agg(F.count("*").alias("n")), shards, free)
    if placed:
        blocks = blocks.unionByName(docs.sparkSession.range(1).select(F.explode(F.expr("array({})".format(", ".join(
            f"struct({a}L as link_a, {b}L as link_b, {shard} as shard, {n}L as n)" for a, b, shard, n in placed))))
            .alias("block")).select("block.*"))
    blocks = even_out(blocks, shards, capacity)
    # Each link's shards take its documents one after the other.
    spans = blocks.withColumn("upto", F.sum("n").over(Window.partitionBy(*_LINK).orderBy("shard"))).groupBy(*_LINK).agg(
        F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("spans"))
    sizes = rows.groupBy(*_LINK, "part").agg(F.count("*").alias("size_of_part"))
    starts = (sizes.withColumn("start", F.sum("size_of_part").over(Window.partitionBy(*_LINK).orderBy("part"))
                               - F.col("size_of_part")).join(spans, _LINK).select(*_LINK, "part", "start", "spans"))
    place = F.row_number().over(Window.partitionBy(*_LINK, "part").orderBy("doc_id")) - 1
    dealt = stored(rows.withColumn("place", place).join(starts, [*_LINK, "part"]).select(
        "doc_id", "size", "text_crc32", "link_a",
        F.expr("filter(spans, s -> s.upto > start + place)[0].shard").alias("shard"),
        F.pmod(F.xxhash64("doc_id", "link_a"), F.lit(_SLOT_PARTS)).cast("int").alias("part")))
    return numbered(dealt, ["shard"], "part", ["doc_id", "link_a"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def deal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents, with row counts at most one apart and equal texts together."""
    return deal(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
