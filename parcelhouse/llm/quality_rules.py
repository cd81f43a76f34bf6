"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule, so a policy (a named, versioned set of rules) is a mask over the
bits, and the effect of leaving a rule out is a bitwise aggregate instead of a new pass
over the texts.

Words are runs of characters other than ASCII white space. A NULL text counts as empty.
Repeated rows are judged one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from parcelhouse.llm.tables import fresh_name, read_table, text_values

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_letters", "n_echo_words")

#: Rule name and the condition over the measurements that fails it; the position is the rule's bit.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 25 * n_words"),
    ("repeated_lines", "n_lines >= 5 and 100 * n_dup_lines > 40 * n_lines"),
    ("capitals", "100 * n_upper > 50 * n_letters"),
    ("doubled_words", "100 * n_echo_words > 25 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
)

#: Versions of the policy; a later version never changes an earlier one.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "capitals"),
    "v2": tuple(name for name, _ in RULES),
}
CURRENT_POLICY = "v2"

_SPACES = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _UPPER + _UPPER.lower()


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The MEASURES of one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, _UPPER)),
        len(data) - len(data.translate(None, _LETTERS)),
        sum(a == b for a, b in zip(words, words[1:])),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in text_values(texts)], columns=list(MEASURES), dtype="int64")


def failure_bits() -> Column:
    """The ledger's bitmask over measurement columns."""
    return F.expr(" + ".join(f"if({rule}, {1 << bit}L, 0L)" for bit, (_, rule) in enumerate(RULES)))


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and `failures`, a bit per failed rule."""
    measured = docs.select(F.col(id_column), _measures(F.col(text_column)).alias("m")).select(id_column, "m.*")
    return measured.withColumn("failures", failure_bits())


def passes(policy: str = CURRENT_POLICY, failures: str = "failures") -> Column:
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents failing it, and documents that only this rule rejects."""
    mask = policy_mask(policy)
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << names.index(name)).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    return (patterns.select("bits", "count", F.explode(rules).alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.expr("if(bits & r.bit != 0, count, 0L)")).alias("n_failed"),
                 F.sum(F.expr("if(bits = r.bit, count, 0L)")).alias("n_only_this")))


def keep_good(docs: DataFrame, policy: str = CURRENT_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    measured, bits = fresh_name(docs, "measured"), fresh_name(docs, "failed_rules")
    named = docs.withColumn(measured, _measures(F.col(text_column)))
    rules = " + ".join(f"if({_qualified(rule, measured)}, {1 << bit}L, 0L)" for bit, (_, rule) in enumerate(RULES))
    return named.withColumn(bits, F.expr(rules)).where(passes(policy, bits)).drop(measured, bits)


def _qualified(rule: str, struct: str) -> str:
    return " ".join(f"`{struct}`.{word}" if word in MEASURES else word for word in rule.split())


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict for every document."""
    judged = ledger(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures")
