"""Merging a batch into a stored table by key, rewriting only the files that it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse.sources.store import LOAD, TableStore


def merge_by_key(store: TableStore, table: str, schema: T.StructType, key: str, batch: DataFrame,
                 update: Callable[[DataFrame, DataFrame], DataFrame], insert: Callable[[DataFrame], DataFrame],
                 extra: dict | None = None, ranged: bool = False) -> None:
    """Merges ``batch``, which holds each ``key`` once, into ``table``.

    One pass over the stored keys tells which file holds each key of the batch. ``update`` gets the rows
    of these files and the matching batch rows, and returns the files' new rows. ``insert``
    turns batch rows whose key is new into stored rows. All other files stay as they are. Rows are
    written in ranges of the key, so that later batches find neighbouring keys in few files; with
    ``ranged``, ``update`` returns them so, which saves a shuffle.
    The whole merge shows at once; ``extra`` is noted with it.
    """
    old = store.scan(store.latest(table)["paths"], schema)
    places = old.select(key, F.struct(LOAD, "file_name").alias("place"))
    placed = batch.join(places, key, "left")
    located = store.scan([store.write(f"{table}_batch", placed)], placed.schema).select(*placed.columns)
    known, new = located.where("place is not null"), located.where("place is null").drop("place")
    stale = [tuple(r.place) for r in known.select("place").distinct().collect()]
    written = []
    if stale:
        rows = store.scan(store.file_paths(table, stale), schema).select(*schema.fieldNames())
        updated = update(rows, known.drop("place"))
        written.append(store.write(table, updated if ranged else updated.repartitionByRange(key)))
    if not new.isEmpty():
        written.append(store.write(table, insert(new.repartitionByRange(key))))
    store.patch(table, old, stale, written, extra)
