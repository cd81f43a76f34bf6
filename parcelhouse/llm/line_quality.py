"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad from its own features and those of the lines before and
after it. The forward-backward algorithm gives every line's probability of being good, and
a document's score is the mean of these, weighted by line length. Labels exist for whole
documents only, so in training every line carries its document's label.

A NULL or empty text is one empty line, and so gets the score the model gives such a line.
Repeated rows are scored one by one; without any labelled document every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.tables import read_table, text_values

#: Most documents the model learns from.
TRAINING_DOCUMENTS = 4000
#: Score from which a document counts as good.
GOOD_FROM = 0.3

FEATURES = ("words", "one_word", "symbols", "capitals", "digits", "doubled_words", "repeated_phrases",
            "seen_before", "word_length", "ends_sentence")
_SYMBOL = re.compile(rb"[#*$%&|<>]")
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + _UPPER.lower()
_DIGITS = b"0123456789"


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of FEATURES for each line that is not blank, and the lines' lengths in bytes."""
    lines = [x for x in text.encode("utf-8", "surrogatepass").split(b"\n") if x.strip()] or [b""]
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words = line.split()
        n, size = max(1, len(words)), max(1, len(line))
        letters = size - len(line.translate(None, _LETTERS))
        phrases = set(zip(words, words[1:], words[2:]))
        rows.append((
            min(np.log1p(len(words)), 6) / 3,
            len(words) <= 1,
            min(len(_SYMBOL.findall(line)) / n, 2),
            (size - len(line.translate(None, _UPPER))) / max(1, letters),
            (size - len(line.translate(None, _DIGITS))) / size,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(phrases) / max(1, len(words) - 2) if len(words) > 2 else 0,
            line in seen,
            min(size / n, 40) / 10,
            line.rstrip()[-1:] in (b".", b"!", b"?"),
        ))
        seen.add(line)
    return np.array(rows, np.float32), np.array([max(1, len(x)) for x in lines], np.float32)


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Own features, those of the line before and the line after (zeros at the ends), and a constant."""
    before, after = np.zeros_like(rows), np.zeros_like(rows)
    before[1:], after[:-1] = rows[:-1], rows[1:]
    return np.hstack([rows, before, after, np.ones((len(rows), 1), rows.dtype)])


@dataclass(frozen=True)
class LineField:
    """weights: label x feature; moves: potential of each pair of neighbouring labels (bad, good)."""

    weights: np.ndarray
    moves: np.ndarray


class Chains:
    """Documents of different lengths, laid out by line number so that all advance together."""

    def __init__(self, documents: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(x) for x in documents])
        self.order = np.argsort(-sizes, kind="stable")
        self.alive = [int(n) for n in np.searchsorted(-sizes[self.order], -np.arange(sizes.max(initial=0)), "left")]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[self.order]
        #: For each line number, the rows of the stacked documents that still have that line.
        self.rows = [starts[:n] + t for t, n in enumerate(self.alive)]


def forward_backward(scores: np.ndarray, moves: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Marginal label probabilities of every line, and the summed probabilities of label pairs."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step, ahead, behind = np.exp(moves), np.empty_like(local), np.ones_like(local)
    for t, rows in enumerate(chains.rows):
        value = local[rows] if t == 0 else (ahead[chains.rows[t - 1][:len(rows)]] @ step) * local[rows]
        ahead[rows] = value / value.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(chains.rows) - 1, 0, -1):
        rows = chains.rows[t]
        earlier = chains.rows[t - 1][:len(rows)]
        coming = behind[rows] * local[rows]
        joint = ahead[earlier][:, :, None] * step[None] * coming[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = coming @ step.T
        behind[earlier] = value / value.sum(axis=1, keepdims=True)
    marginals = ahead * behind
    return marginals / marginals.sum(axis=1, keepdims=True), pairs


def train(documents: Sequence[np.ndarray], labels: Sequence[int], steps: int = 150, rate: float = 0.1,
          ridge: float = 0.5) -> LineField:
    """Maximum likelihood with an L2 penalty, by Adam over all documents at once."""
    width = 3 * len(FEATURES) + 1
    theta = np.zeros(2 * width + 4)
    if len(documents) == 0:
        return LineField(theta[:-4].reshape(2, width), theta[-4:].reshape(2, 2))
    chains = Chains(documents)
    x = np.vstack([with_neighbours(d) for d in documents]).astype(np.float64)
    sizes = [len(d) for d in documents]
    truth = np.eye(2)[np.repeat(np.asarray(labels, int), sizes)]
    seen = x.T @ truth
    pairs_seen = np.diag([sum(n - 1 for n, y in zip(sizes, labels) if y == k) for k in (0, 1)]).astype(float)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        weights, moves = theta[:-4].reshape(2, width), theta[-4:].reshape(2, 2)
        marginals, pairs = forward_backward(x @ weights.T, moves, chains)
        slope = np.concatenate([(x.T @ marginals - seen).T.ravel(), (pairs - pairs_seen).ravel()]) + ridge * theta
        slope /= len(x)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta - rate * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.999**i)) + 1e-8)
    return LineField(theta[:-4].reshape(2, width), theta[-4:].reshape(2, 2))


def document_scores(texts: Sequence[str], field: LineField) -> np.ndarray:
    """Length-weighted mean probability of a good line, per text."""
    if len(texts) == 0:
        return np.zeros(0)
    rows, lengths = zip(*map(line_features, texts))
    x = np.vstack([with_neighbours(r) for r in rows])
    marginals, _ = forward_backward(x @ field.weights.T, field.moves, Chains(rows))
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
    weight = np.concatenate(lengths)
    return np.add.reduceat(marginals[:, 1] * weight, starts) / np.add.reduceat(weight, starts)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", most: int = TRAINING_DOCUMENTS) -> LineField:
    """Trains on at most `most` labelled documents, chosen by the hash of their id; other labels than 0 and 1 are left out."""
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"],
                                "lines": [line_features(t)[0].tobytes() for t in text_values(batch["text"])]})

    found = sorted(rows.mapInPandas(features, "id string, label int, lines binary").collect())
    return train([np.frombuffer(r.lines, np.float32).reshape(-1, len(FEATURES)) for r in found],
                 [r.label for r in found])


def score(docs: DataFrame, field: LineField, id_column: str = "doc_id", text_column: str = "text",
          *carried: Column) -> DataFrame:
    """Per document: id, `carried` columns, score (0 to 1) and predicted (1 from GOOD_FROM)."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        values = list(text_values(texts))
        return pd.Series(np.concatenate([document_scores(values[i:i + 500], shared.value)
                                         for i in range(0, len(values), 500)] or [np.zeros(0)]))

    scored = docs.select(F.col(id_column), *carried, judge(F.col(text_column)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the documents (held_out) never trains the model."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score(docs, fit(docs, labels.where(~held_out)), "doc_id", "text", held_out.alias("held_out"))
