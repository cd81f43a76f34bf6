"""Where jobs keep intermediate and stored tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``; jobs read
it from the session and never invent a machine-local path there. Only a local-mode
session without that setting gets a private temporary folder, so that the library
works out of the box in tests and on a laptop.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_local_roots: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a local one only in local mode."""
    root = spark.conf.get(_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        key = id(spark.sparkContext)
        if key not in _local_roots:
            _local_roots[key] = tempfile.mkdtemp(prefix="parcelhouse-")
        root = _local_roots[key]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def workspace(spark: SparkSession, name: str) -> str:
    """A named folder for stored tables under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/parcelhouse/{name}"
