"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed by a linear
softmax. Embeddings and softmax are trained by stochastic gradient descent in numpy on a
bounded sample of labelled documents; only n-gram counts of the sample reach the driver.
Scoring folds both layers into one table of bucket scores, which is broadcast.

Texts that are NULL or hold no letter get the language `und` with score 0. A prediction
whose calibrated score lies below the model's threshold is still returned, marked
`accepted = false`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.tables import read_table, text_values

BUCKETS = 4096
#: N-gram lengths in bytes, each with the odd multipliers that hash its bytes.
ORDERS = {2: (40503, 30011), 3: (40503, 30011, 52837), 4: (40503, 30011, 52837, 61001)}
#: Most documents the model learns from.
TRAINING_DOCUMENTS = 3000
_CHUNK = 1 << 20


def subword_counts(text: str) -> np.ndarray:
    """Counts of the text's lower-cased byte n-grams by hash bucket."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), _CHUNK):
        for order, factors in ORDERS.items():
            part = data[at:at + _CHUNK + order - 1].astype(np.uint32)
            n = len(part) - order + 1
            if n > 0:
                mixed = np.full(n, order * 2654435761 % 2**32, np.uint32)
                for i, factor in enumerate(factors):
                    mixed ^= part[i:i + n] * np.uint32(factor * 65537 % 2**32 | 1)
                    mixed *= np.uint32(2246822519)
                counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    bucket_scores: np.ndarray  # BUCKETS x languages: embeddings times softmax weights
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        mean = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return softmax((mean @ self.bucket_scores + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(counts: np.ndarray, labels: list[str], dimensions: int = 16, epochs: int = 30, batch: int = 32,
          rate: float = 20.0, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fits embeddings and softmax; a fifth of the rows sets the temperature and the threshold.

    The threshold is the lowest score at which accepted predictions of that fifth are right
    at least `precision` of the time.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel(("und",), np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    mean = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    order = rng.permutation(len(target))
    held, learnt = (order[:len(order) // 5], order[len(order) // 5:]) if len(order) >= 50 else (order, order)
    embeddings = rng.normal(0, 0.3, (BUCKETS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(learnt), max(1, len(learnt) // batch)):
            x = mean[rows]
            hidden = x @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= step * 0.1 * (hidden.T @ error)
            bias -= step * 0.01 * error.sum(axis=0)
            embeddings -= step * (x.T @ back)
    logits = mean[held] @ (embeddings @ weights) + bias
    truth = target[held]

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 5, 40), key=loss)
    scores = softmax(logits / temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    falling = np.argsort(-best)
    good = np.cumsum(right[falling]) >= precision * np.arange(1, len(truth) + 1)
    threshold = float(best[falling][np.flatnonzero(good)[-1]]) if good.any() else 1.0
    return LanguageModel(languages, embeddings @ weights, bias, float(temperature), threshold)


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
        most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Trains on at most `most` documents, those with the lowest text hash, so that reruns agree."""
    sample = (labelled.where(f"`{lang_column}` is not null and `{text_column}` is not null")
              .select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
              .withColumn("rank", F.xxhash64("text")).orderBy("rank", "lang").limit(most))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [np.minimum(subword_counts(t), 65535).astype("<u2").tobytes() for t in text_values(batch["text"])]
            yield pd.DataFrame({"lang": batch["lang"], "counts": counts})

    rows = sample.select("lang", "text").mapInPandas(count, "lang string, counts binary").collect()
    counts = np.array([np.frombuffer(r.counts, "<u2") for r in rows], np.float32).reshape(-1, BUCKETS)
    return train(counts, [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
             *carried: Column) -> DataFrame:
    """Per document: id, `carried` columns, lang_pred, score and accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, out = shared.value, []
        for text in text_values(texts):
            if not any(map(str.isalpha, text)):
                out.append(("und", 0.0, False))
                continue
            chances = model.probabilities(subword_counts(text)[None])[0]
            best = int(chances.argmax())
            out.append((model.languages[best], float(chances[best]), bool(chances[best] >= model.threshold)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "accepted"])

    found = docs.select(F.col(id_column), *carried, predict(F.col(text_column)).alias("found_language"))
    return found.select(*[c for c in found.columns if c != "found_language"], "found_language.*")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents (held_out) never trains the model."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, fit(docs.where(~held_out)), "doc_id", "text", held_out.alias("held_out"))
