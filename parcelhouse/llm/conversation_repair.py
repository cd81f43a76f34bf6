"""Repairs chat logs with the cheapest edits that give a proper alternation of roles.

A repaired conversation reads: at most one opening system turn, then user and assistant in
turns, ending with the assistant; or nothing. Four edits lead there:

- K keeps a turn (free),
- R gives it the role that is due, user or assistant (2),
- D deletes it (3),
- I inserts an empty turn of the role that is due (2).

Blank turns and repeats of an earlier turn must go. A turn that breaks off before its closing
mark may stay, at a cost of 1. Of equally cheap repairs the one whose letters sort first is
taken, so every run gives the same result.

Cost and letters are one integer, the cost in the high digits and the letters below it from left
to right, with zeros at the end. The smallest integer is then the answer, found backwards over
the turns. Long conversations are solved in blocks, so the integers stay short, and are never
held as texts: a task keeps a few bytes for each turn.

Turns are ordered by number (NULL first), then role and text. A NULL text is empty, and a NULL
role is one that never fits. Rows without a conversation id form one conversation. Repeated
rows are repeated turns, whose copies go. An empty table gives empty results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits in the order of their letters; a digit of 0 ends the letters.
LETTERS = "\0DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT_BITS = 3
#: Turns solved at once. Up to two inserts go before each turn, and two after the last.
BLOCK = 64
LETTER_BITS = DIGIT_BITS * (3 * BLOCK + 2)
LETTER_MASK = (1 << LETTER_BITS) - 1

#: What has been read: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads that is kept, by its role's initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Where an edit leads that gives or adds the role that is due, and that role.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")

_BATCH_ROWS, _BATCH_CHARS = 4096, 1 << 24


def led_by(letter: int, cost: int, weight: int) -> int:
    """The weight of an edit followed by the edits of `weight`."""
    letters = (weight & LETTER_MASK) >> DIGIT_BITS | letter << LETTER_BITS - DIGIT_BITS
    return (weight >> LETTER_BITS) + cost << LETTER_BITS | letters


def solve(turns: list[tuple[str, bool, bool]], after: list[int]) -> list[int]:
    """The smallest weight from each state on, for turns (initial, must go, breaks off) followed by `after`."""
    for initial, must_go, breaks_off in reversed(turns):
        taken = []
        for state in range(4):
            ways = [led_by(DELETE, 3, after[state])]
            if not must_go:
                ways.append(led_by(REROLE, 2 + breaks_off, after[DUE[state]]))
                if (state, initial) in KEPT:
                    ways.append(led_by(KEEP, int(breaks_off), after[KEPT[state, initial]]))
            taken.append(min(ways))
        once = [led_by(INSERT, 2, taken[DUE[state]]) for state in range(4)]
        after = [min(taken[s], once[s], led_by(INSERT, 2, once[DUE[s]])) for s in range(4)]
    return after


def spell(weight: int) -> str:
    digits = (weight >> shift & 7 for shift in range(LETTER_BITS - DIGIT_BITS, -1, -DIGIT_BITS))
    return "".join(LETTERS[d] for d in digits).rstrip("\0")


def follow(edits: str, initials: Iterable[str], state: int = START) -> Iterator[tuple[str, int]]:
    """Each edit with the state after it."""
    initials = iter(initials)
    for edit in edits:
        initial = None if edit == "I" else next(initials)
        if edit == "K":
            state = KEPT[state, initial]
        elif edit != "D":
            state = DUE[state]
        yield edit, state


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns (initial, must go, breaks off)."""
    end = [0, 0, 0, 0]
    end[USER] = led_by(INSERT, 2, end[ASSISTANT])
    end[SYSTEM] = led_by(INSERT, 2, end[USER])
    weights, after = [], end
    for start in reversed(range(0, len(turns), BLOCK)):
        weights.append(solve(turns[start:start + BLOCK], after))
        # The edits of a block end with its last turn, so letters of later blocks can't decide between them.
        after = [w & ~LETTER_MASK for w in weights[-1]]
    edits, state = [], START
    for number, block in enumerate(reversed(weights)):
        edits.append(spell(block[state]))
        for _, state in follow(edits[-1], (t[0] for t in turns[number * BLOCK:(number + 1) * BLOCK]), state):
            pass
    return (weights[-1][START] >> LETTER_BITS if weights else 0), "".join(edits)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; a row that is long by itself gets a batch of its own."""
    while first := next(rows, None):
        some, chars = [first], 0
        for row in islice(rows, _BATCH_ROWS):
            some.append(row)
            chars += sum(len(v) for v in row if isinstance(v, str))
            if chars > _BATCH_CHARS:
                break
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def examine(conversation: object, turns: Iterator[tuple]) -> tuple:
    """One row of `plan_repairs` from turns (id, number, initial, digest, blank, breaks off) in order."""
    seen, numbers, compact, previous = set(), set(), [], None
    blanks = repeats = cut = illegal = 0
    for _, number, initial, digest, blank, breaks_off in turns:
        repeated = not blank and digest in seen
        breaks_off = breaks_off and not blank and not repeated
        seen.add(digest)
        if number is not None:
            numbers.add(number)
        blanks, repeats, cut = blanks + blank, repeats + repeated, cut + breaks_off
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
        compact.append((initial, blank or repeated, breaks_off))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (conversation, gaps, blanks, repeats, cut, illegal, *cheapest_edits(compact))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text): its faults and its best repair.

    `gaps` counts missing turn numbers. A turn counts for its first fault only: `blank`, `duplicate`
    or `truncated`. `illegal` counts neighbours whose roles can't follow each other. `edits` holds
    the letters of the repair and `cost` their price.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    ordered = turns.selectExpr("conv_id", "cast(turn as long) turn", "coalesce(role, '') role", "coalesce(text, '') text")
    slim = (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
        F.expr("unhex(md5(concat(length(role), ':', role, text)))").alias("digest"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("breaks_off")))

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field(0).type), *((n, pa.int64()) for n in names),
                                ("edits", pa.string())])
            yield from batches_of((examine(key, group) for key, group in
                                   groupby(rows_of(chain([first], batches)), itemgetter(0))), schema)

    return slim.mapInArrow(examined, f"conv_id {kind}, {', '.join(f'{n} long' for n in names)}, edits string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that `plans` (conv_id, edits) leaves, numbered from 0 by `position`, with the `edit` that each had.

    A conversation's turns lie in one partition and in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    both = (plans.selectExpr("conv_id", "0 part", "null turn", "edits role", "'' text")
            .unionByName(turns.selectExpr("conv_id", "1 part", "cast(turn as long) turn", "coalesce(role, '') role",
                                          "coalesce(text, '') text")))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")

    def repair(conversation: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, edits, _ = next(rows)
        state, position = START, 0
        for edit in edits:
            _, role, text = (None, None, "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            state = KEPT[state, role[:1]] if edit == "K" else DUE[state]
            yield conversation, position, role if edit == "K" else ROLES[state], text, edit
            position += 1

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field(0).type), ("position", pa.int64()),
                                ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
            groups = groupby(rows_of(chain([first], batches)), itemgetter(0))
            yield from batches_of(chain.from_iterable(repair(key, group) for key, group in groups), schema)

    return ordered.select("conv_id", "role", "text").mapInArrow(
        repaired, f"conv_id {kind}, position long, role string, text string, edit string")
