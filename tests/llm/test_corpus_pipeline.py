"""The training-corpus pipeline end to end. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng):
    words = ["".join(rng.choice("abcdefghijklmnopr") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    return " ".join(rng.choice(words) + "." * (i % 12 == 11) for i in range(120))


def test_every_clean_document_of_a_single_source_is_packed_once(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng) for _ in range(40)]
    rows = [(i, t, "en", "src1", 1) for i, t in enumerate([*texts, texts[0], texts[1] + " end", None, "", "too short"])]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA).withColumn("epoch", F.lit(5)).withColumn("words", F.lit("x"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(40))
    assert len({(p.doc_id, p.start) for p in pieces}) == len(pieces)


def test_only_sources_above_their_share_lose_documents(spark):
    rows = [(i, "some words here", "en", "src1" if i < 90 else "src15", 1) for i in range(100)]
    kept = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids)) == 90 and set(range(90, 100)) <= set(ids)
    assert corpus_pipeline.words_to_keep({"crawl": 44, "curated": 56}, {"crawl": 2.0, "curated": 3.0}) == 96


def test_an_empty_table_gives_no_pieces(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
