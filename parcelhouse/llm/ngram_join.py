"""Near-duplicate documents by an exact set-similarity join over word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. All shingles are put in one order, rare ones first. Of two similar documents,
the first shared shingle lies within a short prefix of both, so a document is indexed under
the rare shingles of its prefix. Where a prefix runs into frequent shingles, which would
bring unrelated documents together, it is extended, and every two neighbouring frequent
shingles are indexed as one key; similar documents are certain to share such a pair.

Shingle frequencies come from counters over hash buckets, to which every document adds. They
only set the order: whatever they say, no similar pair is missed.

Candidates are checked on their full sets. Documents with equal sets are one class from the
start. At first each class is compared only with the centre of its list. Centres go by one order
of all classes, so the many lists of a large group of near copies share a few centres, and one
comparison per class connects most of the group. Then lists are dealt into hands, and what lies
in different components is compared within each hand; hands grow until one holds the whole list.
Short outlines of the sets travel with the lists, so that only pairs which may be similar are formed.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with
fewer words than a shingle is one shingle; NULL texts and texts without words have no shingles
and no links.

Every row is compared by itself. Where ids repeat or are NULL, the rows get numbers of their own,
for which the table is written once to the checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.components import components
from parcelhouse.llm.shingles import mixed, shingle_set
from parcelhouse.llm.tables import fresh_name, read_table, small_batches, stored, text_values
from parcelhouse.session import ensure_checkpoint_dir

#: Hash buckets that count shingles, in slices that are summed apart.
BUCKETS, SLICES = 1 << 20, 64
_SLICE = BUCKETS // SLICES
#: Up to so many ids are broadcast to select documents.
_FEW = 500_000
#: Classes of a list that are compared with each other at first, and how this number grows from turn to turn.
_HAND, _GROWTH = 512, 16


def buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, same) per document, `same` telling equal sets, and rows (slice, counts) with shingle counts."""

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], text_values(batch["text"])):
                found = shingle_set(text, width)
                np.add.at(counts, buckets(found), 1)
                rows.append((key, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest()))
            yield pd.DataFrame(rows, columns=["id", "n", "same"]).assign(slice=None, counts=None)
        used = [i for i in range(SLICES) if counts[i * _SLICE:(i + 1) * _SLICE].any()]
        # One byte each: a partition adds at most 255 to a bucket.
        yield pd.DataFrame({"id": None, "n": None, "same": None, "slice": used, "counts": [
            np.minimum(counts[i * _SLICE:(i + 1) * _SLICE], 255).astype(np.uint8).tobytes() for i in used]})

    return docs.mapInPandas(summaries, "id long, n long, same binary, slice int, counts binary")


def frequency_classes(counted: DataFrame) -> np.ndarray:
    """0 for buckets that hold no more than chance explains, else 1 more for each doubling of the excess."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_SLICE, np.int64)
        for data in rows["counts"]:
            total += np.frombuffer(data, np.uint8 if len(data) == _SLICE else np.int64)
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [total.tobytes()]})

    parts = counted.where("slice is not null").select("slice", "counts").withColumn(
        "part", F.pmod(F.xxhash64("counts"), F.lit(64)))
    some = parts.groupBy("slice", "part").applyInPandas(add, "slice int, counts binary")
    total = np.zeros(BUCKETS, np.int64)
    for row in some.groupBy("slice").applyInPandas(add, "slice int, counts binary").collect():
        total[row["slice"] * _SLICE:(row["slice"] + 1) * _SLICE] = np.frombuffer(row["counts"], np.int64)
    usual = np.median(total)
    # A rare shingle taken for a frequent one does no harm: it only moves back in the order.
    excess = total - usual - 2 * np.sqrt(usual) - 3
    return np.where(excess > 0, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def index_keys(shingles: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a document with this shingle set is indexed; those of frequent pairs are negative.

    Similar sets share a rare key unless they have no rare shingle in common. Then every rare one
    counts against their similarity, and fewer frequent pairs are needed to be certain of a shared one.
    """
    n = len(shingles)
    own = classes[buckets(shingles)]
    order = np.lexsort((shingles, own)) if own.any() else np.arange(n)
    prefix = n - -(-percent * n // 100) + 1
    rare = shingles[order[:prefix]][own[order[:prefix]] == 0]
    singles = (rare >> np.uint64(1)).view(np.int64)
    if len(rare) == prefix:
        return singles
    frequent = shingles[order[len(rare):2 * (100 - percent) * n // 100 + 2 - len(rare)]]
    return np.concatenate([singles, ~(mixed(frequent[:-1] * np.uint64(3) ^ frequent[1:]) >> np.uint64(1)).view(np.int64)])


def build_index(docs: DataFrame, classes: np.ndarray, width: int, percent: int) -> DataFrame:
    """(key, id, common) for every document, `common` counting its frequent shingles.

    Texts that repeat within a partition are indexed once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, ids, keys, common = batch.iloc[at:at + 500], [], [], []
                for key, text in zip(part["id"], text_values(part["text"])):
                    found = shingle_set(text, width)
                    same = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    if len(found) and same not in seen:
                        seen.add(same)
                        keys.append(index_keys(found, shared.value, percent))
                        common.append(np.count_nonzero(shared.value[buckets(found)]))
                        ids.append(key)
                if keys:
                    lengths = [len(k) for k in keys]
                    yield pd.DataFrame({"key": np.concatenate(keys), "id": np.repeat(np.array(ids, np.int64), lengths),
                                        "common": np.repeat(np.array(common, np.int64), lengths)})

    return docs.mapInPandas(index, "key long, id long, common long")


def selected(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids, which are broadcast if they are few and shuffled otherwise."""
    few = ids.limit(_FEW + 1).count() <= _FEW
    return docs.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def outline(shingles: np.ndarray) -> bytes:
    """The set's size, and for each of 4096 buckets whether it holds an odd number of the shingles.

    Every bucket odd in one of two sets only stands for a shingle that they don't share.
    """
    odd = np.bincount((shingles >> np.uint64(52)).astype(np.int64), minlength=4096) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(bool)).tobytes()


def folded(full: bytes) -> np.ndarray:
    """The odd buckets of an outline as eight numbers, with an eighth of the buckets."""
    return np.bitwise_xor.reduce(np.frombuffer(full, np.int64)[1:].reshape(8, -1))


def may_be_similar(percent: int) -> str:
    """Condition on two entries `x` and `y` of one list: false if their sets cannot be similar.

    Under a frequent key (below 0) they can share only frequent shingles, since sets that share rare
    ones also meet under a rare key.
    """
    shared = "if(key < 0, least(x.common, y.common), least(x.n, y.n))"
    apart = " + ".join(f"bit_count(x.brief[{i}] ^ y.brief[{i}])" for i in range(8))
    return (f"100 * {shared} >= {percent} * (x.n + y.n - {shared}) "
            f"and {100 + percent} * ({apart}) <= {100 - percent} * (x.n + y.n)")


def outlines_allow(a: bytes, b: bytes, percent: int) -> bool:
    """False if the sets cannot be similar."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    apart = max(int(np.bitwise_count(x[1:] ^ y[1:]).sum()), abs(int(x[0]) - int(y[0])))
    return (100 + percent) * apart <= (100 - percent) * (int(x[0]) + int(y[0]))


def sets_similar(a: bytes, b: bytes, percent: int) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


def describe_sets(docs: DataFrame, width: int, columns: dict[str, Callable[[np.ndarray], bytes | np.ndarray]]) -> DataFrame:
    """(id, ...) with each column, given as name and type, a function of the document's sorted shingles."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                found = [shingle_set(t, width) for t in text_values(part["text"])]
                yield pd.DataFrame({"id": part["id"], **{c.split()[0]: [of(s) for s in found] for c, of in columns.items()}})

    return docs.mapInPandas(sets, ", ".join(["id long", *columns]))


def linked(pairs: DataFrame, outlines: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; full sets are built only where the outlines allow it."""
    pairs = passing(pairs, outlines.select("id", F.col("full").alias("s")), outlines_allow, percent).checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = describe_sets(selected(texts, ends), width, {"s binary": np.ndarray.tobytes})
    return passing(pairs, sets, sets_similar, percent).checkpoint()


def passing(pairs: DataFrame, values: DataFrame, test: Callable[[bytes, bytes, int], bool], percent: int) -> DataFrame:
    """The pairs whose values (id, s) pass the test. Pairs are broadcast to the values if they are few."""

    @F.pandas_udf("boolean")
    def passes(both: pd.Series) -> pd.Series:
        return pd.Series([test(a, b, percent) for a, b in both])

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"), "a", "b")
    few = pairs.limit(_FEW + 1).count() <= _FEW
    return (values.join(F.broadcast(ends) if few else ends, "id").groupBy("a", "b").agg(F.collect_list("s").alias("s"))
            .where(passes("s")).select("a", "b"))


def different_lists(lists: DataFrame) -> DataFrame:
    """The lists (key, id, n, common) of two or more classes with their length, one for each set of classes.

    Near copies share many keys, whose lists are then the same and would bring up the same pairs again.
    Lists are told apart by their length and 128 bits of hashes. A rare key goes before a frequent one.
    """
    one_of_each = (lists.groupBy("key").agg(F.count("id").alias("length"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
                   .where("length > 1").groupBy("length", "x", "y").agg(F.max("key").alias("key")))
    return lists.join(one_of_each.select("key", "length"), "key")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def pairs_with_centres(lists: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of each class with the centre of its list, the first in one random order of all classes."""
    entries = lists.select("key", F.struct(F.xxhash64("id").alias("place"), "id", "n", "common", "brief").alias("x"))
    centres = entries.groupBy("key").agg(F.min("x").alias("y"))
    return ordered_pairs(entries.join(centres, "key").where("x.id <> y.id").where(may_be_similar(percent)))


def pairs_in_hands(lists: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of different components that meet when each list is dealt into hands of about `size` classes.

    Each pair has an end outside its hand's largest component, so a hand that is mostly connected costs little.
    """
    hands = f"cast(pow(2, greatest(0, ceil(log2(length / {size})))) as long)"
    dealt = lists.withColumn("hand", F.expr(f"pmod(xxhash64(id, {size}), {hands})"))
    largest = (dealt.groupBy("key", "hand", "component").count().groupBy("key", "hand")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    members = dealt.join(largest, ["key", "hand"]).select(
        "key", "hand", "largest", F.struct("id", "n", "common", "brief", "component").alias("x")).checkpoint()
    return ordered_pairs(members.where("x.component <> largest")
                         .join(members.select("key", "hand", F.col("x").alias("y")), ["key", "hand"])
                         .where("x.component <> y.component and (y.component = largest or x.id < y.id)")
                         .where(may_be_similar(percent)))


def link_classes(lists: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all classes which similar pairs in the lists (key, id, n, common, length) connect."""
    outlines = stored(describe_sets(selected(texts, lists.select("id").distinct()), width,
                                    {"brief array<long>": lambda s: folded(outline(s)), "full binary": outline}))
    brief = outlines.select("id", "brief")
    links = linked(pairs_with_centres(lists.join(brief, "id"), percent).checkpoint(), outlines, texts, width, percent)
    size = _HAND
    while not lists.isEmpty():
        now = lists.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        pairs = pairs_in_hands(now.join(brief, "id"), size, percent).checkpoint()
        if not pairs.isEmpty():
            links = links.union(linked(pairs, outlines, texts, width, percent))
        # Lists that fitted into one hand are done.
        lists = lists.where(F.col("length") > size)
        size *= _GROWTH
    return links


def numbered(docs: DataFrame, id_column: str, row_column: str) -> DataFrame:
    """The documents with a number for each row: the id if no two rows share one and none is NULL."""
    ids = docs.select(F.col(id_column).cast("long").alias("id"))
    if ids.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(row_column, F.col(id_column).cast("long"))
    return stored(docs.withColumn(row_column, F.monotonically_increasing_id()))


def group_rows(rows: DataFrame, width: int, percent: int, linking: list[str]) -> DataFrame:
    """(id, doc, n, component) for `rows` (id, doc, text), whose `id` is unique.

    Rows that are equal in all columns of `linking`, of `doc` and `same`, are linked as well, unless `doc` is NULL.
    """
    texts = rows.select("id", "text")
    described = describe(texts, width).checkpoint()
    members = described.where("id is not null").select("id", "n", "same")
    classes = members.where("n > 0").groupBy("same").agg(F.min("id").alias("class"))
    of_class = members.join(classes, "same", "left").select("id", "n", F.coalesce("class", "id").alias("class")).checkpoint()

    index = stored(build_index(texts, frequency_classes(described), width, percent))
    shared = index.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    lists = (index.join(shared.select("key"), "key").join(of_class, "id")
             .select("key", F.col("class").alias("id"), "n", "common").distinct().checkpoint())
    links = link_classes(different_lists(lists).checkpoint(), texts, width, percent)

    named = members.join(rows.select("id", "doc"), "id").checkpoint()
    repeated = (named.where("doc is not null").groupBy(*linking).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
                .where("rows > 1"))
    same_document = named.join(repeated, linking).where("id <> first").select("id", "first")
    found = components(links.union(of_class.where("id <> class").select("id", "class")).union(same_document))
    return named.join(found, "id", "left").select("id", "doc", "n", F.coalesce("component", "id").alias("component")).checkpoint()


def group(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Per row: id, n_shingles and component_id, the smallest id that links lead to.

    Rows with a NULL id are left out; rows that share an id count as linked.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    with small_batches(docs.sparkSession):
        found = group_rows(numbered(texts, "doc", "id"), width, percent, ["doc"])
    smallest = found.groupBy("component").agg(F.min("doc").alias("component_id"))
    return found.join(smallest, "component").select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near copies, that with the smallest id; columns stay as they are.

    Different texts that share an id are no copies and stay. Of rows without words, only those that repeat an id go.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = fresh_name(docs, "row_number")
    rows = numbered(docs, id_column, row)
    with small_batches(docs.sparkSession):
        found = group_rows(rows.select(F.col(row).alias("id"), F.col(id_column).cast("long").alias("doc"),
                                       F.col(text_column).alias("text")), 5, 80, ["doc", "same"])
    kept = found.groupBy("component").agg(F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "id")).alias("first"))
    extra = found.join(kept.select("first.id"), "id", "left_anti").select(F.col("id").alias(row))
    return rows.join(extra, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over four-word shingles at a similarity of 0.85."""
    return group(read_table(spark, folder, "documents"), width=4, percent=85)
