"""Rule cases for the cleaning expressions, one small DataFrame per rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelhouse import rules
from parcelhouse.functions import (
    clean_email,
    clean_phone,
    map_aliases,
    map_vocabulary,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    parse_money,
    parse_weight,
    status_code_and_name,
)
from parcelhouse.operators.cleanse import impute_bank_name, weight_category


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_dates_day_before_month(spark):
    values = ["2025-01-05", "05/01/2025", "2025-1-5", "Jan 7 2025", "2025/02/10", "05-03-2020",
              "29/02/2024", "2025-1-5 13:07:00", "Jan 05, 2025", " 2025-01-05 ",
              "31/02/2025", "01/13/2025", "20250105", "05/01/25", "N/A", "", "   ", None]
    expected = [dt.date(2025, 1, 5), dt.date(2025, 1, 5), dt.date(2025, 1, 5), dt.date(2025, 1, 7),
                dt.date(2025, 2, 10), dt.date(2020, 3, 5), dt.date(2024, 2, 29), dt.date(2025, 1, 5),
                dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None, None, None, None, None, None]
    assert _apply(spark, values, parse_date) == expected


def test_money_loses_every_separator(spark):
    values = ["Rp35000", "Rp 35000", "120.000", "12.50", "Rp 1.250,75", "-5.000", "rp 89.000,00",
              "RP. 37500", "IDR 5", "Rp", "99999999999999999", "1e3", "abc", None]
    d = Decimal
    expected = [d("35000.00"), d("35000.00"), d("120000.00"), d("1250.00"), d("125075.00"), d("-5000.00"),
                d("8900000.00"), d("37500.00"), None, None, None, None, None, None]
    assert _apply(spark, values, parse_money) == expected


def test_weights_keep_the_dot_and_drop_commas(spark):
    values = ["10 kg", "100 KG", "1,5", "1.004", "1.005", "500 g", "0.80 kg", None]
    d = Decimal
    expected = [d("10.00"), d("100.00"), d("15.00"), d("1.00"), d("1.01"), None, d("0.80"), None]
    assert _apply(spark, values, parse_weight) == expected


def test_integers_are_plain_and_32_bit(spark):
    values = ["3", "+3", "-1", " 7 ", "3.5", "3 days", "2147483648", "", None]
    assert _apply(spark, values, parse_int) == [3, 3, -1, 7, None, None, None, None, None]


def test_lengths_round_half_up(spark):
    assert _apply(spark, ["47,9", "11.5", "1.005", "x", "1.00499999999", "3\n"], parse_decimal) == [
        None, Decimal("11.50"), Decimal("1.01"), None, Decimal("1.00"), None]


def test_flags(spark):
    values = ["Aktif", "y", " YES ", "1", "true", "Tidak", "t", "Available", None]
    assert _apply(spark, values, parse_flag) == [True, True, True, True, True, False, False, False, False]
    cod = _apply(spark, ["Available", "Active", "Y"], lambda c: parse_flag(c, rules.COD_AVAILABLE_TRUE_TOKENS))
    assert cod == [True, False, True]


def test_phones_and_emails(spark):
    assert _apply(spark, ["0812-34 56.78", "+62 (21) 5", "--", None], clean_phone) == [
        "0812345678", "+62(21)5", "Unknown", "Unknown"]
    assert _apply(spark, [" A@Example.COM ", "  ", None], clean_email) == ["a@example.com", "Unknown", "Unknown"]


def test_city_aliases_keep_other_spellings(spark):
    values = ["jkt pusat", "DKI Jakarta", "bandung", " Jakarta-Pusat ", "jakarta", "", None]
    assert _apply(spark, values, lambda c: map_aliases(c, rules.CITY_ALIASES)) == [
        "Jakarta Pusat", "Jakarta", "bandung", "Jakarta Pusat", "jakarta", "Unknown", "Unknown"]


@pytest.mark.parametrize("vocabulary", [
    rules.CUSTOMER_TYPE, rules.GENDER, rules.BRANCH_TYPE, rules.SERVICE_CATEGORY, rules.VEHICLE_TYPE,
    rules.EMPLOYEE_STATUS, rules.PACKAGE_TYPE, rules.PACKAGE_CATEGORY, rules.PAYMENT_METHOD,
    rules.PAYMENT_CHANNEL, rules.PAYMENT_STATUS, rules.REFUND_STATUS,
])
def test_every_vocabulary_token(spark, vocabulary):
    cases = [(label, label) for label in vocabulary]
    cases += [(f" {label.lower()} ", label) for label in vocabulary]
    cases += [(syn, label) for label, syns in vocabulary.items() for syn in syns]
    cases += [("no such label", "Unknown"), (None, "Unknown")]
    got = _apply(spark, [c for c, _ in cases], lambda c: map_vocabulary(c, vocabulary))
    assert got == [label for _, label in cases]


def test_every_status_token(spark):
    cases = []
    for code, name, synonyms in rules.SHIPMENT_STATUS:
        cases += [(s, code, name) for s in [*synonyms, name, name.lower(), f" {synonyms[0].lower()} "]]
    cases += [("lost", "UNKNOWN", "Unknown"), (None, "UNKNOWN", "Unknown")]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "v string")
    code, name = status_code_and_name("v")
    got = [tuple(r) for r in df.select(code, name).collect()]
    assert got == [(c, n) for _, c, n in cases]


def test_weight_buckets_are_inclusive(spark):
    df = spark.createDataFrame([(Decimal(x) if x else None,) for x in ["1.00", "1.01", "10.00", "10.01", None]],
                               "w decimal(10,2)")
    assert [r[0] for r in df.select(weight_category(F.col("w"))).collect()] == [
        "Light", "Medium", "Medium", "Heavy", "Unknown"]


def test_bank_name_imputation(spark):
    df = spark.createDataFrame(
        [("Cash", None), ("Cash", "NOT APPLICABLE"), ("Cash", "BCA"), ("Corporate Billing", None),
         ("E-Wallet", None), ("Virtual Account", None)], "m string, b string")
    got = [r[0] for r in df.select(impute_bank_name(F.col("b"), F.col("m"))).collect()]
    assert got == ["Not Applicable", "NOT APPLICABLE", "BCA", "Unknown", "Unknown E-Wallet", "Unknown Bank"]
