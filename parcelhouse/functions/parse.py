"""Column expressions that type dirty text: dates, money, weights, integers and decimals.

Every conversion is guarded so that a bad value becomes NULL instead of failing the
job under ANSI mode, and so that forms Spark would accept but the feeds do not
(``1e3`` as a number, for example) are refused. Like the text expressions, each is
one Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelhouse import rules
from parcelhouse.functions.text import blank_to_null_sql, norm_sql, quote_name, quote_text

# \z is the very end of the text; $ would also match before a final line break.
PLAIN_INT = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
MONEY_DIGITS = r"^[+-]?[0-9]{1,16}\z"

# Shape of the text each accepted date form can read, in the order of rules.DATE_FORMATS.
# A parse is only attempted on text of the right shape: failed parses are expensive
# (the parser raises and catches an exception per attempt), and the shapes also keep
# out forms the parser would stretch to fit, such as three-digit months.
DATE_SHAPES = [
    "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    "^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$",
    "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$",
    "^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$",
]


def date_sql(c: str, formats: list[str] = rules.DATE_FORMATS, shapes: list[str] = DATE_SHAPES) -> str:
    value = blank_to_null_sql(c)
    arms = [
        f"CASE WHEN {value} RLIKE {quote_text(shape)} THEN try_to_date({value}, {quote_text(fmt)}) END"
        for fmt, shape in zip(formats, shapes)
    ]
    return f"coalesce({', '.join(arms)})"


def int_sql(c: str) -> str:
    value = blank_to_null_sql(c)
    return f"CASE WHEN {value} RLIKE {quote_text(PLAIN_INT)} THEN try_cast({value} AS INT) END"


def plain_decimal_sql(value: str, precision: int = 10, scale: int = 2) -> str:
    # Only the first digit after the scale decides; a cast that rounds further digits would round twice.
    cut = f"regexp_replace({value}, '([.][0-9]{{{scale + 1}}})[0-9]+', '$1')"
    rounded = f"round(try_cast({cut} AS DECIMAL(38,10)), {scale})"
    return (f"CASE WHEN {value} RLIKE {quote_text(PLAIN_DECIMAL)} "
            f"THEN try_cast({rounded} AS DECIMAL({precision},{scale})) END")


def weight_sql(c: str) -> str:
    stripped = f"regexp_replace(replace({norm_sql(c)}, 'KG', ''), '[ ,]', '')"
    return plain_decimal_sql(stripped)


def money_sql(c: str) -> str:
    digits = f"regexp_replace(regexp_replace({c}, '(?i)rp', ''), '[., ]', '')"
    return f"CASE WHEN {digits} RLIKE {quote_text(MONEY_DIGITS)} THEN try_cast({digits} AS DECIMAL(18,2)) END"


def parse_date(c: str, formats: list[str] = rules.DATE_FORMATS, shapes: list[str] = DATE_SHAPES) -> Column:
    """First of the accepted forms that reads the trimmed text as a real day, else NULL."""
    return F.expr(date_sql(quote_name(c), formats, shapes))


def parse_int(c: str) -> Column:
    """Trimmed signed 32-bit integer, else NULL ('3 days', '2.5' and overflow give NULL)."""
    return F.expr(int_sql(quote_name(c)))


def parse_decimal(c: str, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed plain decimal rounded half up to ``scale`` places, else NULL."""
    return F.expr(plain_decimal_sql(blank_to_null_sql(quote_name(c)), precision, scale))


def parse_weight(c: str) -> Column:
    """Upper-cased text without 'KG', spaces and commas (dots kept), as decimal(10,2).

    A decimal comma is removed rather than read, so '1,5' gives 15.00; a unit
    column, if any, is ignored.
    """
    return F.expr(weight_sql(quote_name(c)))


def parse_money(c: str) -> Column:
    """Whole-rupiah amount as decimal(18,2): drops 'rp' in any case and every '.', ',' and space.

    What remains must be a signed integer of at most 16 digits, else NULL.
    """
    return F.expr(money_sql(quote_name(c)))
