"""Tests for numeric string parsing, exact sums and UTC date/time functions."""

import random
from datetime import date, datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_micros

from ledgerfold.functions.exact import (
    exact_difference,
    exact_sum,
    from_attos,
    merge_sum_states,
    exact_sum_state,
    finalize_sum_state,
    to_attos,
)
from ledgerfold.functions.quantities import is_number, to_finite_number
from ledgerfold.functions.times import utc_date, utc_hour
from tests import brute_force
from tests.odd_ledger import NON_NUMERIC_STRINGS, NUMERIC_STRINGS
from tests.support import assert_same_rows, collect_rows, create_df


def test_number_parsing_matches_python(spark):
    rng = random.Random(1)
    tokens = [*"0159+-.eE \t\n df,", "nan", "INF", "inity"]
    texts = (
        NUMERIC_STRINGS
        + NON_NUMERIC_STRINGS
        + ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)]
    )
    parsed_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", is_number("text"), to_finite_number("text")
    )
    expected = [
        (
            text,
            None if text is None else value is not None,
            brute_force.parse_finite_number(text),
        )
        for text, value in zip(texts, map(brute_force.number, texts))
    ]
    assert_same_rows(parsed_df, expected)


def test_rejects_long_non_numeric_string_quickly(spark):
    assert collect_rows(
        create_df(spark, "text string", [("1" * 10**6 + "x",)]).select(
            is_number("text")
        )
    ) == [(False,)]


def test_decimal_sums_are_exact_and_mergeable(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(50), round(rng.uniform(-1e7, 1e7), rng.randint(0, 6)))
        for _ in range(20_000)
    ]
    expected = [
        (float(sum(brute_force.to_fraction(quantity) for _, quantity in rows)),)
    ]
    quantities_df = create_df(spark, "part int, quantity double", rows)
    assert collect_rows(quantities_df.agg(exact_sum("quantity"))) == expected
    partial_sums_df = quantities_df.groupBy("part").agg(
        exact_sum_state("quantity").alias("total")
    )
    assert (
        collect_rows(
            partial_sums_df.agg(merge_sum_states("total").alias("total")).select(
                finalize_sum_state("total")
            )
        )
        == expected
    )


def test_exact_sum_preserves_small_values_among_large_ones(spark):
    quantities_df = create_df(
        spark,
        "q double",
        [(q,) for q in (8e14, 3e-11, None, float("nan"), float("-inf"), -8e14)],
    )
    assert collect_rows(quantities_df.agg(exact_sum("q"), exact_sum("q", "false"))) == [
        (3e-11, 0.0)
    ]


def test_exact_difference_has_no_floating_point_error(spark):
    pairs_df = create_df(
        spark,
        "a double, b double",
        [(2.55, 2.54), (90000000.03, 90000000.01), (1e300, 5.0)],
    )
    assert collect_rows(pairs_df.select(exact_difference("a", "b"))) == [
        (0.01,),
        (0.02,),
        (1e300,),
    ]


@settings(database=None, deadline=None)
@given(st.floats(min_value=0.1, allow_infinity=False))
def test_attos_round_trip_is_lossless(quantity):
    assert from_attos(to_attos(quantity)) == quantity


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps_df = spark.range(-1, 1, numPartitions=1).select(
        timestamp_micros("id").alias("moment")
    )
    assert collect_rows(
        timestamps_df.select(utc_date("moment"), utc_hour("moment"))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)),
        (date(1970, 1, 1), datetime(1970, 1, 1, tzinfo=timezone.utc)),
    ]
