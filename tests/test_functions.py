"""Column functions: date layouts, numeric casts, text cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kissa.functions.datetime import (parse_clock_on, parse_local_datetime, parse_year_month, strict)
from kissa.functions.numeric import lenient_long, strict_long, truncating_long
from kissa.functions.text import clean_university, first_digits, integer_id_text, strip_edges

T = dt.datetime


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,want", [
    ("2024-05-03 12:34:56", T(2024, 5, 3, 12, 34, 56)), ("2023/05/03 12:34", T(2023, 5, 3, 12, 34)),
    ("2025/5/3 9:05:00", T(2025, 5, 3, 9, 5)), ("2025-02-10T08:51:54", T(2025, 2, 10, 8, 51, 54)),
    ("2024-05-03", T(2024, 5, 3)), ("2024-02-30 10:00", None), ("不明", None), ("2024年05月03日", None),
    ("2024-05-03 12:34:56.123", None), (None, None)])
def test_parse_local_datetime(spark, text, want):
    assert _one(spark, parse_local_datetime, text) == want


def test_strict_parse_fails_only_on_junk(spark):
    assert _one(spark, lambda c: strict(parse_local_datetime(c), c, "t"), None) is None
    with pytest.raises(Exception, match="unreadable t"):
        _one(spark, lambda c: strict(parse_local_datetime(c), c, "t"), "未定")


@pytest.mark.parametrize("clock,want", [("18:00", T(2024, 5, 3, 18)), ("9:05", T(2024, 5, 3, 9, 5)),
                                        ("未定", None), ("25:00", None), (None, None)])
def test_clock_on_day(spark, clock, want):
    assert _one(spark, lambda c: parse_clock_on(F.lit(dt.date(2024, 5, 3)), c), clock) == want


def test_year_month(spark):
    assert _one(spark, parse_year_month, "2024/7") == T(2024, 7, 1)
    assert _one(spark, parse_year_month, "2024/07/01") is None


@pytest.mark.parametrize("text,want", [("12", 12), ("12.0", 12), ("12.7", 12), ("0000123", 123),
                                       ("123.0", 123), ("なし", None), ("", None)])
def test_truncating_long(spark, text, want):
    assert _one(spark, truncating_long, text) == want


def test_lenient_and_strict_long(spark):
    assert _one(spark, lenient_long, "なし") == 0
    assert _one(spark, lenient_long, "1.5") == 1
    with pytest.raises(Exception, match="not a number"):
        _one(spark, lambda c: strict_long(c, "n"), None)


def test_text_cleaning(spark):
    assert _one(spark, clean_university, "北浜大学 /本校") == "北浜大学本校"
    assert _one(spark, clean_university, "その他 大学 ") == "その他大学"
    assert _one(spark, strip_edges, "　 東雲店 ") == "東雲店"
    assert _one(spark, integer_id_text, "12.0") == "12"
    assert _one(spark, integer_id_text, "12.5") == "12.5"
    assert _one(spark, first_digits, "１０３ 青葉台") == 103
    assert _one(spark, first_digits, "End") == 0
    assert _one(spark, first_digits, None) == 0
