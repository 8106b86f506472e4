"""Business rules and typing, evaluated as Spark expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vialflow.functions import rules
from vialflow.functions.dates import (add_months_to_instant, date_key,
                                      first_date_not_before, parse_instant)
from vialflow.functions.typing import (to_bool_strict, to_date_strict,
                                       to_int_strict)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def d(text):
    return F.lit(dt.date.fromisoformat(text)) if text else F.lit(None).cast("date")


@pytest.mark.parametrize("made, released, expected", [
    ("2026-01-01", "2026-01-15", 14), ("2026-01-01", None, None)])
def test_days_to_release(spark, made, released, expected):
    assert one(spark, rules.days_to_release(d(made), d(released))) == expected


@pytest.mark.parametrize("shipped, received, expected", [
    ("2026-01-01", "2026-01-01", 0), ("2026-01-01", "2026-01-06", 5),
    ("2026-01-06", "2026-01-05", -1)])
def test_transit_days(spark, shipped, received, expected):
    assert one(spark, rules.transit_days(d(shipped), d(received))) == expected


@pytest.mark.parametrize("qty, point, expected", [
    (100, 200, True), (200, 200, False), (300, 200, False), (0, 1, True)])
def test_is_below_reorder(spark, qty, point, expected):
    assert one(spark, rules.is_below_reorder(F.lit(qty), F.lit(point))) is expected


def test_below_reorder_compares_numbers_not_text(spark):
    # '900' < '1000' is false as text but true once typed.
    assert one(spark, rules.is_below_reorder(to_int_strict(F.lit("900")),
                                             to_int_strict(F.lit("1000")))) is True
    assert one(spark, rules.is_below_reorder(to_int_strict(F.lit("15000")),
                                             to_int_strict(F.lit("2000")))) is False


@pytest.mark.parametrize("severity, expected", [
    ("SAE", True), ("Severe", False), ("Mild", False), ("Moderate", False), ("sae", False)])
def test_is_serious_event(spark, severity, expected):
    assert one(spark, rules.is_serious_event(F.lit(severity))) is expected


@pytest.mark.parametrize("n, den, decimals, expected", [
    (5, 0, 2, 0.0), (1, 3, 2, 33.33), (1, 16, 1, 6.3), (23, 160, 2, 14.37)])
def test_safe_rate_pct(spark, n, den, decimals, expected):
    assert one(spark, rules.safe_rate_pct(F.lit(n), F.lit(den), decimals)) == expected


def test_named_rates(spark):
    assert one(spark, rules.release_rate_pct(F.lit(100), F.lit(100))) == 100.0
    assert one(spark, rules.release_rate_pct(F.lit(0), F.lit(0))) == 0.0
    assert one(spark, rules.sae_rate_pct(F.lit(3), F.lit(120))) == 2.5
    assert one(spark, rules.excursion_rate_pct(F.lit(4), F.lit(1000))) == 0.4


def test_fraction_is_null_for_zero_denominator(spark):
    assert one(spark, rules.fraction(F.lit(1), F.lit(0))) is None
    assert one(spark, rules.fraction(F.lit(1), F.lit(4))) == 0.25


@pytest.mark.parametrize("text, expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), (" 2023-12-31 ", dt.date(2023, 12, 31)),
    ("2024-02-30", None), ("31/12/2023", None), ("2024-2-3", None), ("", None), (None, None),
    ("unknown", None)])
def test_date_typing(spark, text, expected):
    assert one(spark, to_date_strict(F.lit(text).cast("string"))) == expected


@pytest.mark.parametrize("text, expected", [
    ("12", 12), (" -5 ", -5), ("007", 7), ("1,200", None), ("12.5", None), ("+5", None),
    ("2147483647", 2147483647), ("2147483648", None), ("n/a", None), ("abc", None),
    ("", None), (None, None)])
def test_int_typing(spark, text, expected):
    assert one(spark, to_int_strict(F.lit(text).cast("string"))) == expected


@pytest.mark.parametrize("text, expected", [
    ("True", True), ("FALSE", False), (" true ", True), ("N/A", None), ("1", None), (None, None)])
def test_bool_typing(spark, text, expected):
    assert one(spark, to_bool_strict(F.lit(text).cast("string"))) is expected


def test_date_key(spark):
    assert one(spark, date_key(d("2024-03-07"))) == 20240307
    assert one(spark, date_key(d(None))) is None


def test_month_arithmetic_and_cutoff():
    as_of = parse_instant("2026-07-01 00:00:00 UTC")
    cutoff = add_months_to_instant(as_of, -3)
    assert first_date_not_before(cutoff) == dt.date(2026, 4, 1)
    later = add_months_to_instant(parse_instant("2026-05-31T12:00:00"), -3)
    assert later == dt.datetime(2026, 2, 28, 12, tzinfo=dt.timezone.utc)
    assert first_date_not_before(later) == dt.date(2026, 3, 1)
