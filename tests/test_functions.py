"""Tests comparing column expressions with plain Python equivalents."""

import csv
import io
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens import Vocabulary
from staylens.functions import csv_text, dates, day_masks, display, rates
from tests.support import parse_timestamp, parse_date, table

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def test_ratio_rounds_exact_fraction_half_away_from_zero(spark):
    pairs = [(n, d) for d in (1, 3, 32, 160, 800, 20_000) for n in range(-70, 71)]
    pairs.append((5 * 10**8 - 1, 10**13))
    actual_df = table(spark, {"n": "bigint", "d": "bigint"}, pairs).select(
        "*", rates.ratio("n", "d")
    )
    for n, d, rate in actual_df.collect():
        assert rate == float(
            (Decimal(n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    pairs_df = table(spark, {"n": "bigint", "d": "bigint"}, [(1, 0), (0, 0), (1, None)])
    assert [row[0] for row in pairs_df.select(rates.ratio("n", "d")).collect()] == [
        None
    ] * 3


def test_mean_rate_is_exact_at_rounding_tie(spark):
    rates_df = table(spark, {"rate": "double"}, [(0.1001,), (0.1002,), (None,)])
    means_df = rates_df.agg(
        rates.mean_rate("rate"), rates.mean_rate("rate", rounded=False)
    )
    assert tuple(means_df.first()) == (0.1002, 0.10015)


def test_wilson_interval_matches_reference_values(spark):
    bounds = (
        spark.range(1).select(*rates.wilson_interval(F.lit(81), F.lit(263))).first()
    )
    assert tuple(bounds) == pytest.approx((0.2553, 0.3662), abs=5e-5)


def test_percent_format_matches_python_for_four_decimal_rates(spark):
    rates_df = spark.range(-10_000, 110_000).select(
        (F.col("id") / 10_000).alias("rate")
    )
    formatted = rates_df.select("rate", display.as_percent(F.col("rate"))).collect()
    assert [(rate, text) for rate, text in formatted if text != f"{rate:.1%}"] == []


def test_date_arithmetic_ignores_session_time_zone(spark):
    dst_gap_ts = dates.timestamp_ntz_literal(parse_timestamp("2024-09-08 00:10:00.5"))
    actual_df = spark.range(1).select(
        dst_gap_ts,
        dates.month_start(dst_gap_ts),
        dates.week_start(dst_gap_ts),
        dates.window_start(dst_gap_ts, timedelta(minutes=30)),
        dates.seconds_between(
            dst_gap_ts, dates.timestamp_ntz_literal("2024-09-07 23:10:00")
        ),
        dates.months_apart(dst_gap_ts, F.lit(parse_date("2023-12-31"))),
    )
    assert list(actual_df.first()) == [
        parse_timestamp("2024-09-08 00:10:00.5"),
        parse_date("2024-09-01"),
        parse_date("2024-09-02"),
        parse_timestamp("2024-09-08"),
        3600,
        9,
    ]


@few_examples
@given(st.sets(st.integers(0, 30)), st.integers(-70, 70), st.integers(-70, 70))
def test_day_masks_behave_like_sets_of_days(spark, offsets, start, end):
    month = date(2024, 12, 1)
    days = [month + timedelta(days=offset) for offset in offsets]
    visits_df = table(
        spark, {"visited": "date"}, [(visit,) for visit in [*days, *days, None]]
    )
    mask_df = visits_df.agg(day_masks.day_mask_agg("visited").alias("day_mask"))
    actual_df = mask_df.withColumn("activity_month", F.lit(month)).select(
        day_masks.first_day_in_mask(F.col("day_mask")),
        day_masks.last_day_in_mask(F.col("day_mask")),
        day_masks.count_active_days(
            F.date_add(F.lit(month), start), F.date_add(F.lit(month), end)
        ),
    )
    expected_count = sum(start <= offset <= end for offset in offsets)
    assert tuple(actual_df.first()) == (
        min(days, default=None),
        max(days, default=None),
        expected_count,
    )


def parse_csv_fields(spark, lines: list[str]) -> list:
    fields = F.transform(csv_text.split_fields(F.col("line")), csv_text.field_text)
    parsed_df = table(spark, {"line": "string"}, [(line,) for line in lines]).select(
        fields
    )
    return [row[0] for row in parsed_df.collect()]


@few_examples
@given(st.lists(st.lists(st.text('",\\ aé📊'), min_size=2), min_size=20), st.booleans())
def test_csv_fields_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert parse_csv_fields(spark, buffer.getvalue().splitlines()) == expected


def test_malformed_quoting_returns_null(spark):
    # These lines are intentionally malformed.
    lines = ['a"b,c', '"a"b,c', '"a,c', 'a, "c"', '"a" ,c', '"""']
    assert parse_csv_fields(spark, lines) == [None] * len(lines)


def test_long_fields_are_not_truncated(spark):
    assert parse_csv_fields(spark, ['1,"' + 'ab,""' * 100_000 + '"']) == [
        ["1", 'ab,"' * 100_000]
    ]


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "bigint",
            ["007", "-0", str(-(2**63))],
            ["+1", " 1", "1\n", "1.0", "٣", str(2**63), "-"],
        ),
        (
            "date",
            ["2024-02-29", "1582-10-10"],
            ["2023-02-29", "2024-2-3", "0000-01-01", "2024"],
        ),
        (
            "timestamp_ntz",
            ["2024-09-08 00:30:00"],
            [
                "2024-06-01 24:00:00",
                "2024-06-01T10:00:00",
                "2024-06-01 10:00:00Z",
                "2024-06-01",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_exact_formats(spark, data_type, valid, invalid):
    input_df = table(spark, {"text": "string"}, [(text,) for text in valid + invalid])
    accepted_df = input_df.filter(
        csv_text.strict_cast(F.col("text"), data_type).isNotNull()
    )
    assert [row.text for row in accepted_df.collect()] == valid


@pytest.mark.parametrize("engagement", [(), "click"])
def test_vocabulary_rejects_empty_or_string_engagement(engagement):
    with pytest.raises(ValueError):
        Vocabulary(engagement=engagement)
