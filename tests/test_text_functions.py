"""Money, quantity, brand, whitespace and date-window rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.text import (
    PHONE_PATTERN, clean_brand, clean_text, parse_amount, parse_money, parse_quantity,
)
from orderlake.operators.discovery import resolve_date_window
from orderlake import schemas


def _one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(fn(F.col("s"))).first()


@pytest.mark.parametrize("text,expected", [
    ("$1,234.50", Decimal("1234.50")), ("-$5", Decimal("-5.00")), ("1.005", Decimal("1.01")),
    ("-1.005", Decimal("-1.01")), ("1e3", Decimal("1000.00")), ("", Decimal("0.00")),
    ("(5.00)", Decimal("0.00")), ("$10 each", Decimal("0.00")), ("nan", Decimal("0.00")),
    ("inf", Decimal("0.00")), ("1_000", Decimal("0.00")), (None, Decimal("0.00")),
    (" $7.10 ", Decimal("7.10")), ("0.004", Decimal("0.00")), (".5", Decimal("0.50")),
    ("99999999.994", Decimal("99999999.99")),
])
def test_parse_money(spark, text, expected):
    amount, overflow = _one(spark, text, lambda c: F.struct(*parse_money(c)))[0]
    assert amount == expected and overflow is False


@pytest.mark.parametrize("text", ["100000000", "$123,456,789.00", "99999999.995", "1e9", "1e400"])
def test_parse_money_overflow(spark, text):
    amount, overflow = _one(spark, text, lambda c: F.struct(*parse_money(c)))[0]
    assert overflow is True and amount is None


@pytest.mark.parametrize("text,expected", [
    ("3", 3), ("+3", 3), ("-2", -2), ("", 1), ("0", 1), ("2.0", 1), ("x2", 1), ("1,000", 1),
    (None, 1), (" 4 ", 4), ("99999999999", 1),
])
def test_parse_quantity(spark, text, expected):
    assert _one(spark, text, parse_quantity)[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("by Acme", "Acme"), ("By Acme", "By Acme"), ("by Ruby Farms", "RuFarms"), ("", None),
    ("  by  ", None), (None, None),
])
def test_clean_brand(spark, text, expected):
    assert _one(spark, text, clean_brand)[0] == expected


def test_clean_text_strips_unicode_space(spark):
    assert _one(spark, "\n  Sam  Example \t", clean_text)[0] == "Sam  Example"
    assert _one(spark, None, clean_text)[0] == ""


@pytest.mark.parametrize("text,hit", [
    ("(202) 555-0101", True), ("202-555-0101", True), ("2025550101", False),
    ("202.555.0101", False), ("(202)555-0101", False), ("call 202 555 0101 now", True),
])
def test_phone_pattern(spark, text, hit):
    got = _one(spark, text, lambda c: F.regexp_extract(c, PHONE_PATTERN, 0))[0]
    assert (got != "") == hit


@pytest.mark.parametrize("text,expected,bad", [
    ("123.45", Decimal("123.45"), False), ("-0.005", Decimal("-0.01"), False),
    ("N/A", None, True), ("", None, True), (None, None, False), ("1e3", None, True),
    ("100000000.00", None, True), ("99999999.999", None, True), ("+7", Decimal("7.00"), False),
])
def test_parse_amount(spark, text, expected, bad):
    amount, is_bad = _one(spark, text, lambda c: F.struct(*parse_amount(c)))[0]
    assert amount == expected and is_bad == bad


def test_resolve_date_window(spark):
    rows = [
        (1, dt.datetime(2026, 6, 22, 22, 15), "04/01/2026", "06/15/2026", None, None),
        (2, dt.datetime(2026, 4, 8, 0, 30), None, None, None, None),
        (3, dt.datetime(2026, 4, 8, 23, 59), "4/5/2026", None, 10, None),
        (4, dt.datetime(2026, 4, 8, 12, 0), None, None, 3, 200),
    ]
    runs = spark.createDataFrame(rows, schemas.INGEST_RUNS)
    got = {r["run_id"]: r for r in resolve_date_window(runs).collect()}
    assert (got[1]["window_start"], got[1]["window_end"], got[1]["days"], got[1]["cap"]) == \
        (dt.date(2026, 4, 1), dt.date(2026, 6, 15), 76, 5000)
    assert (got[2]["window_start"], got[2]["window_end"], got[2]["days"], got[2]["cap"]) == \
        (dt.date(2026, 4, 1), dt.date(2026, 4, 7), 7, 1000)
    assert got[2]["start_text"] == "04/01/2026" and got[2]["end_text"] == "04/07/2026"
    assert (got[3]["window_start"], got[3]["days"], got[3]["cap"]) == \
        (dt.date(2026, 3, 29), 10, 5000)
    assert (got[4]["days"], got[4]["cap"]) == (3, 200)
