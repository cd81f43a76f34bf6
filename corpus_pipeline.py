"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes the documents that the one before kept, as a table written to the shared
checkpoint folder:

1. Quality rules drop documents that the current policy rejects.
2. Of every group of near copies (five-word shingles, similarity 0.8) one document stays.
3. Personal data is replaced with surrogates.
4. Sources are mixed to their target weights: documents go only from sources above their share.
5. What remains is packed into token sequences.

NULL and empty texts fail the quality rules; repeated rows are near copies, of which one stays; other
columns pass through. An empty table gives no pieces.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm import mixing, ngram_join, packing, quality_rules, surrogates
from parcelhouse.llm.tables import fresh_name, read_table
from parcelhouse.session import workspace

#: Share of all words that the mix may leave out.
MOST_LEFT_OUT = 0.1


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return surrogates.pseudonymise(docs, surrogates.secret_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out words that domains hold above their share, but never more than `MOST_LEFT_OUT` of all words."""
    words = docs.groupBy(mixing.domain_of().alias("domain")).agg(F.sum(F.expr(mixing.WORDS.format("text"))).alias("n"))
    levels = [mixing.domain_of(), F.col("lang"), F.col("source")]
    budget = words_to_keep({r.domain: r.n for r in words.collect()}, mixing.WEIGHTS[0])
    return mixing.mix(docs, levels, budget=budget, max_epochs=1, epoch_column=fresh_name(docs, "epoch")).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def words_to_keep(words: dict[str, int], weights: Mapping[str, float]) -> float:
    total, shares = sum(words.values()), sum(weights.get(domain, 1.0) for domain in words)
    excess = sum(max(0.0, n - total * weights.get(domain, 1.0) / shares) for domain, n in words.items())
    return total - min(excess, MOST_LEFT_OUT * total)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    place = workspace(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{place}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
