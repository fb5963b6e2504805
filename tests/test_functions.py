"""Edge-case tests for the scalar helper functions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from hotleg.functions import numbers, text, times


def apply(spark, function, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def test_format_fixed_rounds_shortest_decimal_representation(spark):
    cases = {
        15.075: "15.08",
        -2.675: "-2.68",
        -0.001: "0.00",
        1e-9: "0.00",
        1e40: f"{10**40}.00",
    }
    cases |= dict.fromkeys([None, math.nan, math.inf])
    assert apply(spark, lambda value: text.format_fixed(value, 2), cases) == list(
        cases.values()
    )


def test_format_signed_always_includes_sign(spark):
    formatted = apply(
        spark, lambda value: text.format_signed(value, 3), [0.05, -0.0004, 0.0, None]
    )
    assert formatted == ["+0.050", "-0.000", "+0.000", None]


def test_typed_number_parses_only_plain_decimals(spark):
    valid_cases = {" 55 ": 55.0, "+.5": 0.5, "7.": 7.0, "-7.5e2": -750.0}
    invalid_inputs = [
        "",
        "55,5",
        "700 ppm",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "5\n",
        "\t5",
        "٥",
        ".",
        None,
    ]
    assert apply(
        spark, numbers.typed_number, [*valid_cases, *invalid_inputs], "string"
    ) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_floor_at_preserves_null(spark):
    assert apply(spark, numbers.floor_at, [-5.0, 5.0, None]) == [0.0, 5.0, None]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([2.67, 2.68], 2.68),
        ([-2.67, -2.68], -2.68),
        ([1.0049995], 1.01),
        ([1.005, 1.005, 1.004999], 1.0),
        ([1.0, math.nan, math.inf, None], 1.0),
        ([math.nan], None),
        ([9e11, 0.01], 450000000000.01),
        ([1e300, 3e300], 2e300),
    ],
)
def test_exact_mean(spark, values, mean):
    assert apply(spark, lambda value: numbers.exact_mean(value, 2), values) == [mean]


def test_times_are_utc_during_session_timezone_dst_gap(spark):
    epochs = [1741487400.9, 0.0, 253402300799.5, -0.5, 253402300800.0, math.nan, None]
    expected = ["2025-03-09T02:30:00Z", "1970-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    assert apply(spark, times.iso_time, epochs) == expected + [None] * 4
    assert apply(spark, times.clock_time, epochs[:1]) == ["02:30:00"]
    assert apply(spark, times.utc_day, epochs[:1]) == [date(2025, 3, 9)]


def test_mean_of_large_values_is_exact_and_order_independent(spark):
    values = [1e13, 0.0004, -1e13, 1e21, 0.0001, -1e21]
    for permutation in (values, sorted(values)):
        assert apply(
            spark, lambda value: numbers.exact_mean(value, 4), permutation
        ) == [0.0001]
    assert apply(spark, lambda value: numbers.exact_mean(value, 2), [1e13, 0.02]) == [
        5e12 + 0.01
    ]
    assert apply(spark, lambda value: numbers.exact_mean(value, 2), [1e308] * 2) == [
        1e308
    ]
