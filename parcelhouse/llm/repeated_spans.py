"""Removing long byte strings that occur more than once, within a document or across documents.

A byte is removed when it lies in a string of `length` bytes that also starts anywhere else.
Suffixes of all texts cannot be sorted in one place, so they are dealt out by content: every
string of `length` bytes holds an anchor, the shorter string inside it with the lowest hash,
and equal strings hold equal anchors. Neighbouring strings with one anchor form a stretch.

- Anchors that occur once are dropped with their stretches.
- Stretches that are equal as a whole are counted as one, and repeated throughout.
- Different stretches around one anchor are compared through a Burrows-Wheeler transform, many
  anchors to a block (`burrows_wheeler`).
- An anchor with very many different stretches is split by longer parts of the text around it,
  in the end by the whole string, so that no group grows beyond what a task can hold.

Texts count as UTF-8 bytes, NULL as empty. Rows are judged one by one, also where ids repeat or are NULL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.burrows_wheeler import repeated_starts
from parcelhouse.llm.ngram_join import numbered
from parcelhouse.llm.shingles import mixed, powers
from parcelhouse.llm.tables import read_table, stored, text_values
from parcelhouse.session import ensure_checkpoint_dir

LENGTH = 400
#: Bytes compared in one block.
BLOCK_BYTES = 1 << 21
#: Different stretches around one anchor from which it is split.
MANY = 1000
#: Starts of strings that share a key after each split.
STEPS = (25, 5, 1)
#: Up to so many rows are broadcast.
_FEW = 500_000
_CHUNK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor, content, start, starts, origin): hash of the anchor and of the whole stretch,
    its first byte, how many strings start in it, and where the anchor lies."""
    gram = length // 2
    for at in range(0, len(data) - length + 1, _CHUNK):
        part = np.frombuffer(data, np.uint8)[at:at + _CHUNK + length - 1]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:-1], out=sums[1:])
        n = len(part) - gram + 1
        hashes = mixed((sums[gram:] - sums[:n]) * down[:n])
        # The place in the lowest bits makes the first of equal hashes the least.
        least = sliding_least(hashes & ~_PLACE | np.arange(n, dtype=np.uint64), length - gram + 1)
        origin = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(origin, prepend=-1))
        last = np.append(first[1:], len(origin)) - 1 + length
        content = mixed((sums[last] - sums[first]) * down[first]) ^ (last - first).astype(np.uint64)
        yield (hashes[origin[first]].view(np.int64), content.view(np.int64), first + at,
               last - first - length + 1, origin[first] + at)


def anchored(texts: DataFrame, length: int) -> DataFrame:
    columns = ["anchor", "content", "start", "starts", "origin"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [(key, arrays) for key, text in zip(part["id"], text_values(part["text"]))
                         for arrays in stretches(text.encode("utf-8", "surrogatepass"), length)]
                if found:
                    rows = {c: np.concatenate([arrays[i] for _, arrays in found]) for i, c in enumerate(columns)}
                    rows["id"] = np.repeat([key for key, _ in found], [len(arrays[0]) for _, arrays in found])
                    yield pd.DataFrame(rows)

    return texts.mapInPandas(find, "anchor long, content long, start long, starts long, origin long, id long")


def selected(texts: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The texts with (left_semi) or without (left_anti) these ids, which are broadcast if they are few."""
    few = ids.limit(_FEW + 1).count() <= _FEW
    return texts.join(F.broadcast(ids) if few else ids, "id", how)


def with_bytes(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Adds to (anchor, id, start, starts, origin) the bytes of each stretch."""
    wanted = rows.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "starts", "origin")).alias("rows"))
    joined = selected(texts, wanted.select("id"), "left_semi").join(wanted, "id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                part, out = batch.iloc[at:at + 50], []
                for key, text, rows in zip(part["id"], text_values(part["text"]), part["rows"]):
                    data = text.encode("utf-8", "surrogatepass")
                    out += [(r["anchor"], key, r["start"], r["starts"], r["origin"],
                             data[r["start"]:r["start"] + r["starts"] + length - 1]) for r in rows]
                yield pd.DataFrame(out, columns=["anchor", "id", "start", "starts", "origin", "bytes"])

    return joined.mapInPandas(cut, "anchor long, id long, start long, starts long, origin long, bytes binary")


def compared(rows: DataFrame, length: int) -> DataFrame:
    """(id, start, starts): runs of strings that start elsewhere around the same anchor too."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def runs(block: list) -> pd.DataFrame:
            out = []
            for row, at in zip(block, repeated_starts([r.bytes for r in block], length)):
                breaks = np.flatnonzero(np.diff(at) != 1)
                for a, b in zip([0, *(breaks + 1)], [*breaks, len(at) - 1] if len(at) else []):
                    out.append((row.id, row.start + int(at[a]), int(at[b] - at[a]) + 1))
            return pd.DataFrame(out, columns=["id", "start", "starts"])

        block, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                if size >= BLOCK_BYTES and row.anchor != block[-1].anchor:
                    yield runs(block)
                    block, size = [], 0
                block.append(row)
                size += len(row.bytes)
        if block:
            yield runs(block)

    together = rows.repartition("anchor").sortWithinPartitions("anchor")
    return together.select("anchor", "id", "start", "bytes").mapInPandas(compare, "id long, start long, starts long")


def split(rows: DataFrame, length: int, step: int) -> DataFrame:
    """Divides stretches at every `step` starts, counted from the anchor, and keys the parts by the bytes
    that all strings of a part share."""

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                at, end = r.start, r.start + r.starts
                while at < end:
                    origin = r.origin + (at - r.origin) // step * step
                    upto = min(end, origin + step)
                    shared = r.bytes[origin + step - 1 - r.start:origin + length - r.start]
                    key = int.from_bytes(hashlib.blake2b(shared, digest_size=8).digest(), "big", signed=True)
                    out.append((key, r.id, at, upto - at, origin, r.bytes[at - r.start:upto - r.start + length - 1]))
                    at = upto
            yield pd.DataFrame(out, columns=["anchor", "id", "start", "starts", "origin", "bytes"])

    return rows.mapInPandas(divide, rows.select("anchor", "id", "start", "starts", "origin", "bytes").schema)


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """(id, start, starts): where strings start that also start elsewhere; ranges may touch or overlap."""
    texts = texts.select("id", "text")
    found = stored(anchored(texts, length))
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = found.join(twice, "anchor").checkpoint()
    kinds = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "starts", "origin")).alias("one")).checkpoint()
    results = [shared.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
               .select("id", "start", "starts")]
    groups = kinds.groupBy("anchor").count().where("count > 1")
    rows = with_bytes(kinds.join(groups.select("anchor"), "anchor").select("anchor", "one.*"), texts, length).checkpoint()
    for step in (*STEPS, None):
        sizes = rows.groupBy("anchor").count().where("count > 1")
        if step is None:  # parts of one start each: equal keys are equal strings
            results.append(rows.join(sizes.select("anchor"), "anchor").select("id", "start", "starts"))
            break
        results.append(compared(rows.join(sizes.where(F.col("count") <= MANY).select("anchor"), "anchor"), length))
        many = sizes.where(F.col("count") > MANY).select("anchor")
        if many.isEmpty():
            break
        rows = split(rows.join(many, "anchor"), length, step).checkpoint()
    ranges = results[0]
    for more in results[1:]:
        ranges = ranges.union(more)
    return ranges


def remove(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, `kept` (the remaining bytes), n_bytes, n_removed and n_spans (removed runs)."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = numbered(docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")), "doc", "id")
    texts = texts.select("id", "text", F.col("doc").cast("string").alias("doc"))
    ranges = (repeated_ranges(texts, length).groupBy("id")
              .agg(F.sort_array(F.collect_set(F.struct("start", "starts"))).alias("ranges")).checkpoint())
    clean = selected(texts, ranges.select("id"), "left_anti").withColumn(
        "ranges", F.expr("cast(array() as array<struct<start: long, starts: long>>)"))
    touched = selected(texts, ranges.select("id"), "left_semi").join(ranges, "id")

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.iloc[at:at + 500], []
                for key, text, ranges in zip(part["doc"], text_values(part["text"]), part["ranges"]):
                    data = text.encode("utf-8", "surrogatepass")
                    kept, end, spans = [], 0, 0
                    for r in ranges:
                        if r["start"] > end or spans == 0:
                            kept.append(data[end:r["start"]])
                            spans += 1
                        end = max(end, r["start"] + r["starts"] + length - 1)
                    left = b"".join(kept) + data[end:]
                    out.append((key, left, len(data), len(data) - len(left), spans))
                yield pd.DataFrame(out, columns=["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    done = clean.union(touched.select("id", "text", "doc", "ranges")).mapInPandas(
        drop, "doc string, kept binary, n_bytes long, n_removed long, n_spans long")
    return done.select(F.col("doc").cast("long").alias(id_column), "kept", "n_bytes", "n_removed", "n_spans")


def remove_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    return remove(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
