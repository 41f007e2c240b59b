"""Column functions on small hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientela.functions import (
    coerce_numeric,
    fixed_bins,
    completed_years,
    elapsed_days,
    format_brl,
    format_count,
    format_phone_br,
    map_codes,
    normalize_label,
    parse_birth_date,
    parse_currency,
    parse_dayfirst,
    parse_iso_instant,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_dayfirst_forms(spark):
    values = [
        "25/01/2024 22:23:48", " 5/1/2024 7:05 ", "05/01/2024", "2024-01-26T00:14:48.221Z", "2024-01-26T00:14:48",
        "31/02/2024 10:00:00", "", None, "2024-01-26", "25-01-2024", "2024-01-26T00:14:48+03:00",
    ]
    got = one_col(spark, values, parse_dayfirst)
    assert got == [
        dt.datetime(2024, 1, 25, 22, 23, 48), dt.datetime(2024, 1, 5, 7, 5), dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 26, 0, 14, 48, 221000), dt.datetime(2024, 1, 26, 0, 14, 48),
        None, None, None, None, None, None,
    ]


def test_parse_iso_instant_offsets(spark):
    got = one_col(spark, ["2024-01-26T00:14:48.221Z", "2024-01-26T03:14:48.221+03:00", "x"], parse_iso_instant)
    assert got == [dt.datetime(2024, 1, 26, 0, 14, 48, 221000)] * 2 + [None]


def test_parse_iso_instant_offset_after_long_fraction(spark):
    got = one_col(spark, ["2024-01-26T03:14:48." + "2" * 70 + "+03:00", "2024-01-26T03:14-0130", "2024-01-26T03:14Z"], parse_iso_instant)
    assert got == [
        dt.datetime(2024, 1, 26, 0, 14, 48, 222222), dt.datetime(2024, 1, 26, 4, 44), dt.datetime(2024, 1, 26, 3, 14),
    ]


def test_coerce_numeric(spark):
    got = one_col(spark, ["55.90", "  55.90 ", "55", "-3.5", "55,90", "R$ 55.90", "", "NaN", None, "1d", "55."], coerce_numeric)
    assert got == [55.9, 55.9, 55.0, -3.5, None, None, None, None, None, None, None]


def test_parse_currency(spark):
    got = one_col(spark, ["R$1,200", "R$ 1,200", "1200", "Sem info", None, "R$ 12.5", ""], parse_currency)
    assert got == [1200.0, 1200.0, 1200.0, None, None, 12.5, None]
    br = one_col(spark, ["R$ 1.234,56"], lambda c: parse_currency(c, decimal=","))
    assert br == [1234.56]


def test_phone_examples(spark):
    # Phone numbers here are made up for the test.
    values = ["5511912345678", "(11) 91234-5678", "55912345678", "123", None, "+55 11 3123 4567", "912345678",
              "12345678", "555511912345678", "+55 55 11 91234 5678"]
    got = one_col(spark, values, format_phone_br)
    assert got == [
        "+55 (11) 91234-5678", "+55 (11) 91234-5678", "+55 (55) 91234-5678", "123", "",
        "+55 (11) 3123-4567", "+55 91234-5678", "+55 1234-5678", "+55 (11) 91234-5678", "+55 (11) 91234-5678",
    ]


def test_phone_display_keeps_the_last_digits_typed(spark):
    """Whatever was typed, the number shown is the end of it, grouped the same way for each length."""
    import random
    import re

    rnd = random.Random(7)
    typed = ["".join(rnd.choice("0123456789555 -()") for _ in range(rnd.randint(1, 24))) for _ in range(400)]
    for before, shown in zip(typed, one_col(spark, typed, format_phone_br)):
        national = re.sub(r"\D", "", shown.removeprefix("+55 "))
        assert re.sub(r"\D", "", before).endswith(national) and len(national) <= 11
        assert re.fullmatch(r"\+55 (\(\d\d\) )?\d{4,5}-\d{4}|\d{0,7}", shown)


@pytest.mark.parametrize("around", ["\t{}", "{}\n", "\u00a0{} ", "\r\n{}\t"])
def test_parsers_ignore_white_space_of_any_kind(spark, around):
    assert one_col(spark, [around.format("12/05/2024 10:30")], parse_dayfirst) == [dt.datetime(2024, 5, 12, 10, 30)]
    assert one_col(spark, [around.format("55.90")], coerce_numeric) == [55.9]
    assert one_col(spark, [around.format("R$\u00a01,200")], parse_currency) == [1200.0]
    assert one_col(spark, [around.format("Mobile")], normalize_label) == ["mobile"]


def test_second_sixty_is_no_time(spark):
    assert one_col(spark, ["12/05/2024 10:30:60", "2024-05-12T10:30:60Z", "12/05/2024 10:60"], parse_dayfirst) == [None] * 3


def test_birth_dates_and_ages(spark):
    df = spark.createDataFrame(
        [("2000-02-29", "2024-02-28 10:00:00"), ("29/02/2000", "2024-02-29 00:00:00"), ("1990-13-01", "2024-01-01 00:00:00"),
         ("31/04/1990", "2024-01-01 00:00:00"), (None, "2024-01-01 00:00:00")],
        "b string, t string",
    )
    rows = df.select(
        parse_birth_date("b").alias("d"), completed_years(parse_birth_date("b"), F.col("t").cast("timestamp_ntz")).alias("age")
    ).collect()
    assert [(r.d, r.age) for r in rows] == [
        (dt.date(2000, 2, 29), 23), (dt.date(2000, 2, 29), 24), (None, None), (None, None), (None, None),
    ]


def test_elapsed_days_counts_whole_periods(spark):
    df = spark.createDataFrame([("2024-01-01 23:00:00", "2024-01-02 01:00:00"), ("2024-01-01 23:00:00", "2024-01-03 00:59:00")], "a string, b string")
    got = [r[0] for r in df.select(elapsed_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()]
    assert got == [0, 1]


def test_display_text(spark):
    df = spark.createDataFrame([(1234, 1234.5), (0, 2.345), (1234567, None)], "n bigint, x double")
    rows = df.select(format_count("n"), format_brl("x")).collect()
    assert [tuple(r) for r in rows] == [("1,234", "R$ 1,234.50"), ("0", "R$ 2.35"), ("1,234,567", None)]


def test_map_codes_exact_match(spark):
    got = one_col(spark, ["São Paulo", "Sao Paulo", None, "Campinas"], lambda c: map_codes(c, {"São Paulo": 0, "Campinas": 5}, 0))
    assert got == [0, 0, 0, 5]


def test_fixed_bins_right_closed(spark):
    got = one_col(spark, [-1, 0, 4, 5, 7, 8, 10, 11, 12, 13, None], lambda c: fixed_bins(c, [-1, 4, 7, 10, 12], ["churned", "neutral", "loyal", "vip"]), "int")
    assert got == [None, "churned", "churned", "neutral", "neutral", "loyal", "loyal", "vip", "vip", None, None]
