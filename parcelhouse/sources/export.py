"""Writing typed tables back out as raw feeds, in the mixed forms the carrier sends.

Downstream systems and test fixtures sometimes need a feed that looks like the raw
input again. ``render_raw_feed`` turns a clean table into its feed's all-text columns:
dates rotate through the five accepted date forms, money through four whole-rupiah
forms, every seventh weight gets a ``kg`` suffix, and flags become ``Y``/``N``. The
form of a value is chosen from a hash of the row's business id and the column name,
so the output does not depend on partitioning. Cleaning the rendered feed gives the
clean table back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelhouse import rules
from parcelhouse.schemas import RAW_COLUMNS

# Spark date patterns of the five date forms written, one per hash bucket.
DATE_FORMS = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd", "dd-MM-yyyy", "MMM dd yyyy"]

# Clean column feeding each raw column, where the names differ.
RAW_SOURCES = {
    "shipments": {},
    "customers": {"status": "is_active"},
    "branches": {},
    "services": {"cod_available": "is_cod_available", "status": "is_active"},
    "couriers": {},
    "packages": {"fragile_flag": "is_fragile", "insured_flag": "is_insured"},
    "payments": {},
    "shipment_status": {},
}


# Values that cleaning writes for blank input, per (feed, column), other than 'Unknown'.
_FILLED_DEFAULTS = {
    ("couriers", "courier_name"): ["Unknown Courier"],
    ("payments", "bank_name"): [rules.UNKNOWN_LABEL, *sorted(set(rules.BANK_BY_METHOD.values()))],
}


def _bucket(key: Column, column: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(column)), F.lit(n))


def _date(c: Column, key: Column, column: str) -> Column:
    bucket = _bucket(key, column, len(DATE_FORMS))
    expr = None
    for i, fmt in enumerate(DATE_FORMS):
        cond = bucket == i
        value = F.date_format(c, fmt)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _money(c: Column, key: Column, column: str) -> Column:
    whole = c.cast("decimal(18,0)").cast("string")
    dotted = F.regexp_replace(F.format_number(c.cast("decimal(18,0)"), 0), ",", ".")
    bucket = _bucket(key, column, 4)
    return (
        F.when(bucket == 0, whole)
        .when(bucket == 1, F.concat(F.lit("Rp "), whole))
        .when(bucket == 2, F.concat(F.lit("Rp"), whole))
        .otherwise(dotted)
    )


def render_raw_feed(feed: str, clean: DataFrame) -> DataFrame:
    """The feed's raw text columns rendered from a clean table of that feed."""
    key = F.col(clean.columns[0])
    types = {f.name: f.dataType for f in clean.schema.fields}
    sources = RAW_SOURCES[feed]
    cols = []
    for raw in RAW_COLUMNS[feed]:
        src = sources.get(raw, raw)
        if src not in types:
            cols.append(F.lit(None).cast("string").alias(raw))
            continue
        c, t = F.col(src), types[src]
        if isinstance(t, T.DateType):
            value = _date(c, key, raw)
        elif isinstance(t, T.BooleanType):
            value = F.when(c, F.lit("Y")).otherwise(F.lit("N"))
        elif isinstance(t, T.DecimalType) and t.precision == 18 and feed == "shipments":
            value = _money(c, key, raw)
        elif raw == "weight":
            value = F.when(_bucket(key, raw, 7) == 0, F.concat(c.cast("string"), F.lit(" kg"))).otherwise(
                c.cast("string"))
        else:
            value = c.cast("string")
            # Defaults that cleaning fills in for blanks are written back as blanks.
            if feed != "shipment_status" and isinstance(t, T.StringType):
                value = F.when(~c.isin(_FILLED_DEFAULTS.get((feed, raw), [rules.UNKNOWN_LABEL])), value)
        cols.append(value.alias(raw))
    return clean.select(*cols)


def export_raw_feed(feed: str, clean: DataFrame, path: str) -> None:
    """Writes the rendered feed as headed, comma-separated UTF-8 text files.

    Leading and trailing white space is kept. Like any CSV, the files cannot tell an
    empty text from a missing one: both read back as NULL.
    """
    (
        render_raw_feed(feed, clean).write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
