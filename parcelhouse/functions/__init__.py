"""Reusable column expressions for cleaning and typing dirty feed text."""

from parcelhouse.functions.calendar import calendar_columns, date_key, month_key
from parcelhouse.functions.parse import (
    parse_date,
    parse_decimal,
    parse_int,
    parse_money,
    parse_weight,
)
from parcelhouse.functions.text import (
    blank_to_null,
    clean_email,
    clean_phone,
    id_or_default,
    is_blank,
    map_aliases,
    map_vocabulary,
    norm,
    parse_flag,
    status_code_and_name,
    text_or_default,
)

__all__ = [
    "blank_to_null",
    "calendar_columns",
    "clean_email",
    "clean_phone",
    "date_key",
    "id_or_default",
    "is_blank",
    "map_aliases",
    "map_vocabulary",
    "month_key",
    "norm",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_int",
    "parse_money",
    "parse_weight",
    "status_code_and_name",
    "text_or_default",
]
