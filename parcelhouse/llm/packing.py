"""Packing tokenised documents into training sequences with minimum bin slack.

Whole windows are cut off a document's front; what remains is shorter than a window and
joins a pool. For each new sequence the longest remainder in the pool is taken, and a
bitset subset-sum over the remaining lengths finds the multiset that fills the window
closest to capacity; walking the bitsets back gives how many pieces of each length to
take. Remainders for which no exact filling exists are laid end to end and cut. The last
tokens of a partition form sequences whose lengths are powers of two, which need no
padding.

Each Spark partition packs its own documents, so nothing is shuffled, the pool is bounded,
and a lost task packs the same sequences again. A NULL text counts as empty: such a document
is its end token alone. Repeated rows are packed one by one.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from parcelhouse.llm.tables import read_table, text_values

WINDOW = 1024
#: Remainders that wait in a partition's pool before sequences are filled from it.
POOL = 4096
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Tokens that the vocabulary's tokenizer recognises in texts beside its merges.
ADDED_TOKENS = {"<|endoftext|>": 50256}
#: The id that ends each document.
END = 0


_encoders: dict[int, Callable[[str], list[int]]] = {}


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """The function from a text to its token ids, built once per worker and vocabulary."""
    key = hash(ranks)
    if key not in _encoders:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=ADDED_TOKENS)
        _encoders[key] = partial(encoding.encode, allowed_special="all")
    return _encoders[key]


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length come closest to `capacity` without exceeding it."""
    reachable, within, steps = 1, (2 << capacity) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        steps.append((length, reachable))
        copies, share = min(counts[length], capacity // length), 1
        while copies:
            share = min(share, copies)
            reachable |= (reachable << share * length) & within
            copies, share = copies - share, 2 * share
        if reachable >> capacity:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        copies = 0
        while not before >> total & 1:
            total, copies = total - length, copies + 1
        if copies:
            chosen[length] = copies
    return chosen


@dataclass
class Piece:
    document: Any
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.document, self.start, self.ids[:4 * tokens], self.doc_tokens),
                Piece(self.document, self.start + tokens, self.ids[4 * tokens:], self.doc_tokens))


@dataclass
class Packer:
    """Fills sequences from the documents of one partition."""

    first_sequence: int
    window: int = WINDOW
    pool_size: int = POOL
    rows: list[tuple] = field(default_factory=list)
    pool: dict[int, list[Piece]] = field(default_factory=lambda: defaultdict(list))
    waiting: int = 0

    def add(self, document: Any, ids: bytes) -> None:
        total, size = len(ids) // 4, 4 * self.window
        for at in range(0, len(ids), size):
            piece = Piece(document, at // 4, ids[at:at + size], total)
            if len(piece.ids) == size:
                self.write([piece])
            else:
                self.keep(piece)
        if self.waiting >= self.pool_size:
            self.fill()

    def keep(self, piece: Piece) -> None:
        self.pool[len(piece.ids) // 4].append(piece)
        self.waiting += 1

    def take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def write(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            length = len(p.ids) // 4
            self.rows.append((p.document, p.start, length, p.ids, p.doc_tokens, self.first_sequence, offset))
            offset += length
        self.first_sequence += 1

    def fill(self, last: bool = False) -> None:
        """Writes every exact filling; cuts the rest if it is the last or too much to keep."""
        rest = []
        while self.pool:
            longest = self.take(max(self.pool))
            room = self.window - len(longest.ids) // 4
            chosen = closest_filling({n: len(p) for n, p in self.pool.items()}, room)
            if sum(n * copies for n, copies in chosen.items()) == room:
                self.write([longest, *(self.take(n) for n, copies in chosen.items() for _ in range(copies))])
            else:
                rest.append(longest)
        if last or len(rest) > self.pool_size // 2:
            rest = self.lay_end_to_end(rest, last)
        for piece in rest:
            self.keep(piece)

    def lay_end_to_end(self, pieces: list[Piece], last: bool) -> list[Piece]:
        """Cuts pieces to fill whole windows; the last tokens fill sequences of 512, 256, 128 and so on."""
        left = sum(len(p.ids) // 4 for p in pieces)
        queue = pieces[::-1]
        while left >= self.window or last and left:
            size = self.window if left >= self.window else 1 << left.bit_length() - 1
            left, sequence = left - size, []
            while size:
                piece = queue.pop()
                if len(piece.ids) > 4 * size:
                    piece, after = piece.cut(size)
                    queue.append(after)
                sequence.append(piece)
                size -= len(piece.ids) // 4
            self.write(sequence)
        return queue


def pack(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text",
         window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it starts, its token ids and its place in a sequence.

    `window` must be a power of two. `ids` holds little-endian unsigned 32-bit integers;
    each document ends with id 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([
        StructField(id_column, docs.schema[id_column].dataType), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value)
        packer = Packer(TaskContext.get().partitionId() << 36, window)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                for document, text in zip(part.iloc[:, 0], text_values(part.iloc[:, 1])):
                    packer.add(document, np.array([*encode(text), END], "<u4").tobytes())
                yield pd.DataFrame(packer.rows, columns=schema.names)
                packer.rows.clear()
        packer.fill(last=True)
        yield pd.DataFrame(packer.rows, columns=schema.names)

    return docs.select(id_column, text_column).mapInPandas(fill, schema)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
