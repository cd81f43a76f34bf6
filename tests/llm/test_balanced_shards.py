"""Balanced shards: exact sizes, gapless slots and few divided groups. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm.balanced_shards import deal, quotas


def dealt(spark, texts, **options):
    """Groups that lie in several shards, after checks that hold for every table."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("slot", F.lit("mine"))
    rows = deal(docs, **options).collect()
    slots, groups = defaultdict(list), defaultdict(Counter)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.size, row.text_crc32) == (len(text.encode()) + 1, crc32(text.encode()))
        slots[row.shard].append(row.slot)
        groups[text][row.shard] += 1
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    sizes = [len(slots[shard]) for shard in range(options.get("shards", 8))]
    assert max(sizes) - min(sizes) <= 1
    return {text: counts for text, counts in groups.items() if len(counts) > 1}


def test_groups_stay_together_where_they_fit(spark):
    rng = random.Random(2)
    texts = [f"copy {rng.randint(0, 150)}" for _ in range(600)] + [f"single {i}" for i in range(1400)]
    assert not dealt(spark, texts)


def test_a_text_in_a_third_of_all_rows_fills_whole_shards(spark):
    rng = random.Random(3)
    divided = dealt(spark, ["hot"] * 800 + [f"copy {rng.randint(0, 500)}" for _ in range(1600)])
    assert sorted(divided["hot"].values()) == [200, 300, 300] and len(divided) < 40


def test_pairs_without_any_single_document_swap_places(spark):
    assert len(dealt(spark, [f"pair {i // 2}" for i in range(2000)], shards=4)) < 100


@pytest.mark.parametrize("texts", [[], ["one"], [None, "", " ", "é", "é"], ["long " * 300_000] * 3 + [None] * 30])
def test_odd_tables(spark, texts):
    dealt(spark, texts)


def test_repeated_rows_are_dealt_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a")] * 9 + [(1, "b")] * 7, "doc_id long, text string")
    assert sorted(Counter(r.shard for r in deal(docs, shards=4).collect()).values()) == [4, 4, 4, 4]


def test_quotas_admit_swaps_into_full_shards():
    share = quotas({(0, 1): 10, (1, 0): 4}, [0, 0])
    assert share[1, 0] == 1 and 0.39 < share[0, 1] < 0.41
