"""Groups spelling variants: words that differ by one letter, led to their commonest form.

Letters are dealt into groups, and a word is known by how often each group occurs in it. One
inserted, deleted or replaced letter changes these counts by at most one too many and one too
few. Words are therefore arranged in a trie whose levels are the successive counts, and a search
goes down it with a budget of one surplus and one deficit. Words in the leaves it reaches are
compared letter by letter.

The word's length and the first counts are the keys by which Spark deals out subtrees; tasks build
the rest. A word visits only subtrees of shorter words, or of words whose surplus comes before
their deficit, so each pair meets once. Subtrees of very many words are split, so that no task
holds more than `SUBTREE_WORDS` of them at a time.

Words are runs of Latin letters, with only A-Z put in lower case. A NULL or empty text has none.
Repeated rows count again, very long texts are read whole, an empty table gives an empty result,
and other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.tables import stored

LETTER_RUN = re.compile("[a-zÀ-ÿ]+")
#: Letter groups, one for each level of the trie but the last, which counts all other letters.
GROUPS = ("e", "n", "i", "r", "t", "a", "o", "u", "s", "h", "l", "m", "c", "d", "p", "g", "vw", "fb", "éèê", "äöü", "óíáú")
#: Levels that are told apart by the shuffle.
SHARED = 3
SUBTREE_WORDS = 100_000
#: Words in a branch that are compared at once instead of being divided further.
LEAF_WORDS = 24
#: Distinct words that a task counts before it hands them on.
_COUNTED_WORDS = 500_000

_LEVEL = {letter: level for level, group in enumerate(GROUPS) for letter in group}
#: The level of each letter by its code, and its place when letters are sorted by level.
LEVELS = np.array([_LEVEL.get(chr(code), len(GROUPS)) for code in range(256)])
RANKS = np.argsort(np.argsort(LEVELS, kind="stable"))


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for words of at least `min_length` letters that occur `min_count` times in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            long_enough = {w: n for w, n in counts.items() if len(w) >= min_length}
            return pa.RecordBatch.from_arrays([pa.array(long_enough, pa.string()),
                                               pa.array(long_enough.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                counts.update(LETTER_RUN.findall(lowered))
                if len(counts) > _COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def subtree(length: int, counts: list[int]) -> str:
    return ".".join(map(str, (length, *counts)))


def placements(word: str) -> tuple[str, set[str]]:
    """The subtree of a word, and those that it visits: they may hold near words that do not visit back."""
    counts, length = [sum(map(word.count, group)) for group in GROUPS[:SHARED]], len(word)
    home = subtree(length, counts)
    found = {home, subtree(length - 1, counts)}
    for won in range(SHARED):
        found.add(subtree(length, [n + (i == won) for i, n in enumerate(counts)]))
    for lost in range(SHARED):
        if counts[lost]:
            fewer = [n - (i == lost) for i, n in enumerate(counts)]
            found.add(subtree(length - 1, fewer))
            found.update(subtree(length, [n + (i == won) for i, n in enumerate(fewer)]) for won in range(lost))
    return home, found


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each level every word has."""
    n, width = len(letters), len(GROUPS) + 1
    return np.bincount((LEVELS[letters] + np.arange(n)[:, None] * width).ravel(), minlength=n * width).reshape(n, width)


def one_edit(visitors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which rows of `visitors` turn into the same row of `words` by deleting or replacing one letter.

    Of two words of equal length only the one whose letter has the higher rank is told.
    """
    rows = np.arange(len(words))
    if visitors.shape[1] == words.shape[1]:
        unequal = visitors != words
        at = unequal.argmax(1)
        return (unequal.sum(1) == 1) & (RANKS[words[rows, at]] < RANKS[visitors[rows, at]])
    # Letters equal from the left and letters equal from the right together cover the shorter word.
    left = np.logical_and.accumulate(visitors[:, :-1] == words, axis=1).sum(1)
    right = np.logical_and.accumulate((visitors[:, 1:] == words)[:, ::-1], axis=1).sum(1)
    return left + right >= words.shape[1]


class Subtree:
    """Words of one length, sorted by their letter counts so that every branch of the trie is a run of rows."""

    def __init__(self, words: list[str]):
        letters = letters_of(words)
        counts = letter_counts(letters)
        self.order = np.lexsort(counts.T[::-1])
        self.letters, self.counts = letters[self.order], counts[self.order]

    def near(self, visitors: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the visitors and of the words that are one edit apart.

        All visitors go down together, depth first. Those one letter longer may spend a deficit only;
        the others spend a surplus, and then a deficit.
        """
        letters = letters_of(visitors)
        counts, same = letter_counts(letters), letters.shape[1] == self.letters.shape[1]
        everyone = np.arange(len(visitors))
        found = [(everyone[:0], everyone[:0])]
        branches = [(0, len(self.letters), 0, everyone, np.full(len(visitors), same), np.full(len(visitors), True))]
        while branches:
            start, end, level, who, surplus, deficit = branches.pop()
            if end - start <= LEAF_WORDS or level == counts.shape[1]:
                visitor, word = np.repeat(who, end - start), np.tile(np.arange(start, end), len(who))
                near = one_edit(letters[visitor], self.letters[word])
                found.append((visitor[near], self.order[word[near]]))
                continue
            column = self.counts[start:end, level]
            for count in range(column[0], column[-1] + 1):
                first, last = start + np.searchsorted(column, [count, count + 1])
                excess = count - counts[who, level]
                go = (excess == 0) | (excess == 1) & surplus | (excess == -1) & deficit & ~surplus
                if first < last and go.any():
                    branches.append((first, last, level + 1, who[go], (surplus & (excess != 1))[go],
                                     (deficit & (excess != -1))[go]))
        return tuple(np.concatenate(side) for side in zip(*found))


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str], np.ndarray]]:
    """Key (subtree, part, visits, length), words and numbers of each run of rows with one key."""
    for batch in batches:
        *keys, words, numbers = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        edges = [0, *(np.flatnonzero(changes) + 1), len(words)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                yield tuple(key[start] for key in keys), list(words[start:end]), numbers[start:end]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of `words` (word, n) one edit apart, in both directions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = [placements(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("word"), batch.column("n"), pa.array([home for home, _ in placed], pa.string()),
                pa.array([list(visited) for _, visited in placed], pa.list_(pa.string()))],
                ["word", "n", "home", "visited"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, homes, numbers, tree = None, [], [], None
        for (key, part, visits, _), some, n in runs_of(batches):
            if (key, part) != current:
                current, homes, numbers, tree = (key, part), [], [], None
            if not visits:
                homes += some
                numbers.append(n)
            elif homes:
                if tree is None:
                    tree, names, numbers = Subtree(homes), np.array(homes, object), np.concatenate(numbers)
                visitor, home = tree.near(some)
                some = np.array(some, object)[visitor]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(pair), kind) for pair, kind in (
                        ((some, names[home]), pa.string()), ((names[home], some), pa.string()),
                        ((numbers[home], n[visitor]), pa.int64()))], ["word", "near", "near_n"])

    placed = stored(words.select("word", "n").mapInArrow(
        place, "word string, n long, home string, visited array<string>"))
    large = (placed.groupBy(F.col("home").alias("subtree")).count().where(F.col("count") > SUBTREE_WORDS)
             .select("subtree", F.ceil(F.col("count") / SUBTREE_WORDS).cast("int").alias("parts")))
    both = placed.select("word", "n", F.explode(F.expr(
        "concat(array(struct(home as subtree, false as visits)), transform(visited, v -> struct(v as subtree, true as visits)))"
    )).alias("place")).select("word", "n", "place.*")
    # There is at most one large subtree for every SUBTREE_WORDS words.
    dealt = both.join(F.broadcast(large), "subtree", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "subtree", F.explode(F.expr("if(visits, sequence(0, parts - 1), array(int(pmod(xxhash64(word), parts))))"))
        .alias("part"), "visits", F.length("word").alias("length"), "word", "n")
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(tasks, "subtree", "part").sortWithinPartitions("subtree", "part", "visits", "length")
            .mapInArrow(search, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from `forms` (word, form), following forms to the end. Every round doubles the distance covered."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, lead: int = 2) -> DataFrame:
    """Each of `words` (word, n) with its form, the form's last form, and how many near words it has.

    A word's form is the commonest near word (the first in code-point order, if several are), provided
    that it is at least `lead` times, and so more than once, as common as the word itself.
    """
    words = stored(words)
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.minus_n") >= lead * F.col("n"), F.col("best")).alias("best")))
    forms = judged.select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.minus_n")).alias("form_n"))
    roots = last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
