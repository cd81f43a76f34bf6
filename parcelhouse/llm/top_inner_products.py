"""Exact top-k inner products by a three-phase uniform threshold.

Every vector is cut into parts, and each part forms lists of its own: a task that scores one
part sees nothing of the others. The search goes through three phases:

1. Every list reports its k best partial scores per query. Their full scores give a cut-off
   that k vectors are known to reach.
2. The cut-off is broadcast. A vector that reaches it must score at least an equal share of it
   in some part, so the lists report all entries from that share on, and no others.
3. Vectors whose reported and possible scores can still reach the cut-off get their full score,
   and the k best are kept, ties going to the smaller id.

Queries are taken in blocks of bounded size. Of equal vectors only those with the k + 1 smallest
ids can appear in a result, so the others are set aside first.

Scores are integer: a component x counts as floor(scale * x). Vectors that are NULL, or hold a
NULL or non-finite component, take no part. Vectors of another length than the query's have no
score with it. Rows without an id take no part, and repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.tables import read_table
from parcelhouse.session import ensure_checkpoint_dir

PARTS = 2
#: Most queries that are searched for, and broadcast, together (on average, as hashing deals them out).
BLOCK = 2000
_LEAST = -(2**62)


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, v) with integer components, without the vectors that take no part."""
    usable = f"""`{id_column}` is not null and `{vector_column}` is not null
        and forall(`{vector_column}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    return rows.where(usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.expr(f"transform(`{vector_column}`, x -> cast(floor({int(scale)} * cast(x as double)) as long))").alias("v"))


def products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles, which are faster, where these hold every sum."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    if most < 2**53:
        return (vectors.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    return vectors @ queries.T


def full_scores(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query, id, score) of the given pairs."""
    return (pairs.join(queries.select(F.col("id").alias("query"), F.col("v").alias("q")), "query").join(vectors, "id")
            .select("query", "id", F.expr("aggregate(zip_with(q, v, (a, b) -> a * b), 0L, (s, x) -> s + x)").alias("score")))


def best(rows: DataFrame, k: int, score: str, *family: str) -> DataFrame:
    place = Window.partitionBy(*family).orderBy(F.desc(score), "id")
    return rows.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def search_block(queries: DataFrame, vectors: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """The three phases for one block of queries; `lists` has a row (part, id, v) for each part of each vector."""
    context = queries.sparkSession.sparkContext
    rows = sorted(queries.collect())
    ids = np.array([r.id for r in rows], np.int64)
    matrix = np.array([r.v for r in rows], np.int64)
    cuts = np.linspace(0, matrix.shape[1], PARTS + 1).astype(int)
    shared = context.broadcast((ids, [matrix[:, a:b] for a, b in zip(cuts, cuts[1:])]))

    def report(cutoffs) -> DataFrame:
        """Per list: its k best entries, or with cut-offs all entries from an equal share on."""

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, parts = shared.value
            for batch in batches:
                for part, members in batch.groupby("part"):
                    own = members["id"].to_numpy()
                    scores = products(np.stack(members["v"].to_numpy()), parts[part])
                    scores[own[:, None] == ids[None]] = _LEAST
                    if cutoffs is None:
                        n = min(k, len(own))
                        vector = np.argpartition(-scores, n - 1, axis=0)[:n].ravel()
                        query = np.tile(np.arange(len(ids)), n)
                    else:
                        vector, query = np.nonzero(scores * PARTS >= cutoffs.value)
                    partial = scores[vector, query]
                    real = partial > _LEAST
                    yield pd.DataFrame({"query": ids[query], "id": own[vector], "part": part,
                                        "partial": partial})[real]

        return lists.mapInPandas(scored, "query long, id long, part int, partial long")

    leaders = best(report(None), k, "partial", "query", "part").select("query", "id").distinct()
    reached = (best(full_scores(leaders, queries, vectors), k, "score", "query").groupBy("query")
               .agg(F.min("score").alias("cutoff"), F.count("*").alias("n")).where(F.col("n") == k))
    known = {r["query"]: r["cutoff"] for r in reached.collect()}
    cutoffs = context.broadcast(np.array([known.get(i, _LEAST // PARTS) for i in ids.tolist()], np.int64))
    cutoff_of = F.broadcast(queries.sparkSession.createDataFrame(
        list(zip(ids.tolist(), cutoffs.value.tolist())), "query long, cutoff long"))
    possible = (report(cutoffs).groupBy("query", "id").agg(F.sum("partial").alias("seen"), F.count("*").alias("n"))
                .join(cutoff_of, "query")
                .where(F.expr(f"{PARTS} * seen + ({PARTS} - n) * cutoff >= {PARTS} * cutoff")))
    complete = possible.where(F.col("n") == PARTS).select("query", "id", F.col("seen").alias("score"))
    resolved = full_scores(possible.where(F.col("n") < PARTS).select("query", "id"), queries, vectors)
    return best(complete.unionByName(resolved), k, "score", "query")


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
           vector_column: str = "embedding", block: int = BLOCK) -> DataFrame:
    """(query_id, rank, id, score) of the k best other vectors for each row that `is_query` marks."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    queries = integer_vectors(vectors.where(is_query), id_column, vector_column, scale).dropDuplicates(["id"]).withColumn(
        "size", F.size("v")).checkpoint()
    twins = Window.partitionBy("v").orderBy("id")
    # A repeated row shares its twin's number, of which one row stays.
    everything = (integer_vectors(vectors, id_column, vector_column, scale)
                  .withColumn("twin", F.dense_rank().over(twins)).withColumn("before", F.lag("id").over(twins))
                  .where(F.col("twin") <= k + 1).where("before is null or before <> id")
                  .select("id", "v").checkpoint())
    results = []
    for size, n in sorted((r["size"], r["count"]) for r in queries.groupBy("size").count().collect()):
        if size == 0:
            continue
        cuts = np.linspace(0, size, PARTS + 1).astype(int).tolist()
        same = everything.where(F.size("v") == size)
        lists = same.select("id", F.explode(F.array(*[
            F.struct(F.lit(i).alias("part"), F.slice("v", a + 1, b - a).alias("v"))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])).alias("p")).select("id", "p.part", "p.v")
        blocks = -(-n // block)
        for i in range(blocks):
            chosen = queries.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i))
            results.append(search_block(chosen.select("id", "v"), same, lists, k).checkpoint())
    if not results:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
