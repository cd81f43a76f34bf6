"""Conversation repair against an exhaustive search. All chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import conversation_repair
from parcelhouse.llm.conversation_repair import cheapest_edits, plan_repairs, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def cheapest_by_search(turns):
    """Tries every sequence of edits that costs no more than deleting all turns."""
    found = []

    def extend(at, cost, letters, roles):
        if cost > 3 * len(turns):
            return
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, letters))
        else:
            role, must_go, breaks_off = turns[at]
            extend(at + 1, cost + 3, letters + "D", roles)
            if not must_go:
                extend(at + 1, cost + breaks_off, letters + "K", roles + role)
                for new in "ua":
                    extend(at + 1, cost + breaks_off + 2, letters + "R", roles + new)
        for new in "ua":
            extend(at, cost + 2, letters + "I", roles + new)

    extend(0, 0, "", "")
    return min(found)


@pytest.mark.parametrize("block", [64, 2, 1])
def test_edits_equal_exhaustive_search(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(150):
        turns = [(rng.choice("suuaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(turns) == cheapest_by_search(turns)


def test_long_conversations_join_their_blocks():
    turns = [("ua"[i % 2], False, False) for i in range(1001)]
    assert cheapest_edits(turns) == (2, "K" * 1001 + "I")


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 3, "assistant", "Hi. I am"),
            (2, 5, "assistant", "Well."), (2, None, "user", "Oh?"), (3, 1, None, None), (None, 1, "user", "Why?")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("edits", F.lit("mine")).withColumn("part", F.lit(7))
    plans = plan_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (1, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI")}
    left = {(r.conv_id, r.position): (r.role, r.text, r.edit) for r in repaired_turns(turns, plans).collect()}
    assert left == {(1, 0): ("system", "Be brief.", "K"), (1, 1): ("user", "Hello.", "K"),
                    (1, 2): ("assistant", "Hi. I am", "K"), (2, 0): ("user", "Oh?", "K"),
                    (2, 1): ("assistant", "Well.", "K"), (None, 0): ("user", "Why?", "K"), (None, 1): ("assistant", "", "I")}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert plan_repairs(turns).isEmpty() and repaired_turns(turns, plan_repairs(turns)).isEmpty()


def test_very_long_texts_pass_whole(spark):
    text = "word " * 2_000_000 + "end."
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], TURNS)
    left = repaired_turns(turns, plan_repairs(turns))
    assert [r.n for r in left.select(F.length("text").alias("n")).collect()] == [len(text)] * 2
