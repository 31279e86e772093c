from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType

from tallyhouse.functions import dates, money
from tallyhouse.functions.columns import (
    blank_to_null,
    text_literal,
    deterministic_uniform,
)
from tallyhouse.functions.parsing import split_csv_line, parse_or_fail, try_parse
from tallyhouse.operators.frames import create_single_partition_df


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def decimal_lit(text):
    return F.lit(text).cast("decimal(18,2)")


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("201", "20000", "1.01"),
        ("-201", "20000", "-1.01"),
        ("201", "-20000", "-1.01"),
        ("10049999999999.99", "1000000000000000", "1.00"),
        ("3", "2", "150.00"),
        ("1", "0", None),
        ("1", None, None),
    ],
)
def test_safe_pct_rounds_once_half_away_from_zero(value, part, whole, expected):
    assert value(money.safe_pct(decimal_lit(part), decimal_lit(whole))) == (
        expected and Decimal(expected)
    )


@pytest.mark.parametrize(
    ("other", "expected"), [("10.01", False), ("9.98", True), (None, None)]
)
def test_exceeds_tolerance_excludes_boundary(value, other, expected):
    assert (
        value(money.exceeds_tolerance(decimal_lit("10.00"), decimal_lit(other)))
        is expected
    )


def test_only_sum_money_coalesces_null_to_zero(value):
    assert value(money.money_sum(decimal_lit(None))) is None
    assert value(money.sum_money(decimal_lit(None))) == 0


def test_money_sum_is_exact_up_to_max_amount(spark):
    rows = [
        (Decimal(text),) for text in ("9999999999999999.99", "-0.03", "0.01", "0.02")
    ]
    amounts = create_single_partition_df(spark, rows, "amount decimal(18,2)")
    assert amounts.agg(money.money_sum("amount")).first() == rows[0]


def test_date_parts_use_iso_week_and_calendar_year(value):
    day = F.lit(date(2024, 12, 30))
    assert tuple(value(F.struct(*dates.calendar_parts(day)))) == (2024, 4, 12, 1)
    assert value(dates.fiscal_quarter_label(day)) == "FY2024-Q4"
    assert value(dates.date_key_to_month_start(dates.date_key(day))) == date(
        2024, 12, 1
    )


def test_calendar_months_between_ignores_day_of_month(value):
    assert (
        value(
            dates.calendar_months_between(
                F.lit(date(2024, 1, 31)), F.lit(date(2024, 2, 1))
            )
        )
        == 1
    )
    assert (
        value(
            dates.calendar_months_between(
                F.lit(date(2024, 1, 1)), F.lit(date(2023, 12, 31))
            )
        )
        == -1
    )


def test_calendar_includes_both_bounds_and_partial_months(value):
    calendar = dates.Calendar(date(2024, 1, 31), date(2024, 3, 1))
    assert value(calendar.months()) == [date(2024, month, 1) for month in (1, 2, 3)]
    assert len(value(calendar.days())) == 31
    assert value(calendar.date_id(F.lit(date(2024, 3, 1)))) == 20240301
    assert value(calendar.date_id(F.lit(date(2024, 3, 2)))) is None
    with pytest.raises(ValueError):
        dates.Calendar(date(2024, 1, 2), date(2024, 1, 1))


def test_wall_clock_preserves_timestamp_in_dst_gap(value):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert value(dates.wall_clock(dst_gap_time)) == dst_gap_time


def test_blank_to_null_converts_only_empty_strings(value):
    assert [value(blank_to_null(F.lit(text))) for text in ("", " ", "NA")] == [
        None,
        " ",
        "NA",
    ]


def test_text_literal_preserves_quotes_and_backslashes(value):
    assert value(F.expr(text_literal("it's a \\n\\"))) == "it's a \\n\\"


def test_deterministic_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    first = deterministic_uniform(["id"], 1)
    second = deterministic_uniform(["id"], 2)
    low, high, mean, correlation = (
        spark.range(100_000).agg(
            F.min(first), F.max(first), F.avg(first), F.corr(first, second)
        )
    ).first()
    assert 0 <= low < high < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert abs(correlation) < 0.02


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            LongType(),
            ["-0", "007", str(2**63 - 1)],
            ["+1", " 1", "1\n", "1.0", "٣", "9" * 19],
        ),
        (IntegerType(), ["-2147483648"], ["2147483648", "1e3", "-"]),
        (
            DecimalType(18, 2),
            ["1", "-1.5", "9" * 16],
            ["1.", ".5", "1.005", "1,5", "9" * 17],
        ),
        (DateType(), ["2024-02-29"], ["2025-02-29", "0000-01-01"]),
        (DateType(), ["2024-02-09"], ["2024-2-9", "2024", "2024-02-09T"]),
    ],
)
def test_try_parse_enforces_strict_formats(spark, data_type, valid, invalid):
    raw_df = create_single_partition_df(
        spark, [(text,) for text in valid + invalid], "text string"
    )
    valid_df = raw_df.filter(try_parse(F.col("text"), data_type).isNotNull())
    assert [text for (text,) in valid_df.collect()] == valid


def test_parse_or_fail_reports_invalid_value(spark):
    raw_df = create_single_partition_df(spark, [(None,), ("pending",)], "day string")
    with pytest.raises(Exception, match="day is no valid date: pending"):
        raw_df.select(parse_or_fail("day", DateType())).collect()


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,b","",c,"d""e"', ["a,b", "", "c", 'd""e']),
        ('"",,""', ["", "", ""]),
        ('"a', None),
        ('a"b,c', None),
        ('"a"b,c', None),
    ],
)
def test_split_csv_line(value, line, fields):
    assert value(split_csv_line(F.lit(line))) == fields


def test_split_csv_line_handles_very_long_lines(value):
    assert (
        value(F.size(split_csv_line(F.lit('"' + 'x""' * 50_000 + '"' + ",1" * 50_000))))
        == 50_001
    )
