"""Column expressions that clean free text: blanks, ids, labels, phones, emails, aliases.

All of them are Spark SQL expressions built from Spark's own functions, so they stay
inside whole-stage code generation. Each is assembled as SQL text and handed to
Spark in one call: a label vocabulary becomes one ``CASE`` expression rather than
dozens of separately constructed column objects. ``trim`` removes spaces only, as
the feeds require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelhouse import rules


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(quote_text(v) for v in values) + ")"


# -- SQL text builders (take and return SQL text) --------------------------------
def blank_to_null_sql(c: str) -> str:
    return f"nullif(trim({c}), '')"


def norm_sql(c: str) -> str:
    return f"upper(trim({c}))"


def vocabulary_sql(c: str, vocabulary: dict[str, list[str]]) -> str:
    key = norm_sql(c)
    arms = " ".join(
        f"WHEN {key} IN {in_list([label.upper(), *synonyms])} THEN {quote_text(label)}"
        for label, synonyms in vocabulary.items()
    )
    return f"CASE {arms} ELSE {quote_text(rules.UNKNOWN_LABEL)} END"


def aliases_sql(c: str, aliases: dict[str, list[str]]) -> str:
    key = norm_sql(c)
    arms = " ".join(f"WHEN {key} IN {in_list(spellings)} THEN {quote_text(label)}" for label, spellings in aliases.items())
    return f"coalesce(CASE {arms} END, {blank_to_null_sql(c)}, {quote_text(rules.UNKNOWN_LABEL)})"


def flag_sql(c: str, true_tokens: list[str]) -> str:
    return f"coalesce({norm_sql(c)} IN {in_list(true_tokens)}, false)"


# -- column expressions -----------------------------------------------------------
def _name(c: str) -> str:
    return quote_name(c)


def blank_to_null(c: str) -> Column:
    """Trimmed text, or NULL when the value is NULL, empty or only spaces."""
    return F.expr(blank_to_null_sql(_name(c)))


def is_blank(c: str) -> Column:
    return F.expr(f"{blank_to_null_sql(_name(c))} IS NULL")


def norm(c: str) -> Column:
    """Trimmed and upper-cased text; an all-space value becomes '' and NULL stays NULL."""
    return F.expr(norm_sql(_name(c)))


def text_or_default(c: str, default: str = rules.UNKNOWN_LABEL, upper: bool = False) -> Column:
    """Trimmed text (upper-cased if asked), or ``default`` when blank."""
    value = blank_to_null_sql(_name(c))
    if upper:
        value = f"upper({value})"
    return F.expr(f"coalesce({value}, {quote_text(default)})")


def id_or_default(c: str, default: str = rules.UNKNOWN_ID) -> Column:
    """Trimmed, upper-cased id, or ``default`` when blank."""
    return F.expr(f"coalesce(upper({blank_to_null_sql(_name(c))}), {quote_text(default)})")


def clean_phone(c: str) -> Column:
    """Removes '-', space and '.', keeping '+', brackets and leading zeros; blank -> Unknown."""
    return F.expr(f"coalesce(nullif(translate({_name(c)}, '- .', ''), ''), {quote_text(rules.UNKNOWN_LABEL)})")


def clean_email(c: str) -> Column:
    """Trimmed and lower-cased without validation; blank -> Unknown."""
    return F.expr(f"coalesce(lower({blank_to_null_sql(_name(c))}), {quote_text(rules.UNKNOWN_LABEL)})")


def map_vocabulary(c: str, vocabulary: dict[str, list[str]]) -> Column:
    """Maps a label or one of its synonyms to the label; anything else to Unknown."""
    return F.expr(vocabulary_sql(_name(c), vocabulary))


def map_aliases(c: str, aliases: dict[str, list[str]]) -> Column:
    """Rewrites known aliases to their label; other values pass through trimmed; blank -> Unknown."""
    return F.expr(aliases_sql(_name(c), aliases))


def status_code_and_name(c: str) -> tuple[Column, Column]:
    """Maps free status text to (status_code, status_name); else (UNKNOWN, Unknown)."""
    key = norm_sql(_name(c))
    code_arms, name_arms = [], []
    for status_code, status_name, synonyms in rules.SHIPMENT_STATUS:
        cond = f"{key} IN {in_list([*synonyms, status_name.upper()])}"
        code_arms.append(f"WHEN {cond} THEN {quote_text(status_code)}")
        name_arms.append(f"WHEN {cond} THEN {quote_text(status_name)}")
    code = f"CASE {' '.join(code_arms)} ELSE {quote_text(rules.UNKNOWN_ID)} END"
    name = f"CASE {' '.join(name_arms)} ELSE {quote_text(rules.UNKNOWN_LABEL)} END"
    return F.expr(code), F.expr(name)


def parse_flag(c: str, true_tokens: list[str] = rules.TRUE_TOKENS) -> Column:
    """True for a listed token, false for anything else including NULL."""
    return F.expr(flag_sql(_name(c), true_tokens))
