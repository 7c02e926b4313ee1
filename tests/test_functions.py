"""Tests for the column functions. The malformed values are synthetic."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedloom.functions import identifiers, numbers, text, times
from tests import plain_python
from tests.builders import apply

NOON = datetime(2025, 3, 11, 12, tzinfo=UTC)

CASES = {
    identifiers.normalize_product_id: {
        "12345678.0": "012345678",
        " 42 ": "000000042",
        "42\t": "000000042",
        "123.0 ": "0000123.0",
        "1.0.0": "0000001.0",
        "7.0\n": "0000007.0",
        "1234567890": "1234567890",
        "-12": "-00000012",
        "+": "+00000000",
        "k7": "0000000k7",
        ".0": None,
        "\u00a0": None,
        None: None,
    },
    identifiers.normalize_code: {" rg1é ": "RG1é", " ": None},
    text.clean_text: {
        "\tx\u00a0": "x",
        "a\nb": "a\nb",
        " nan ": None,
        "NAN": "NAN",
        " ": None,
    },
    text.drop_null_token: {
        "N/A": None,
        "": None,
        " N/A": " N/A",
        "none": "none",
        None: None,
    },
    text.escape_html: {
        "<a href='x'>\"&lt;": "&lt;a href=&#39;x&#39;&gt;&quot;&amp;lt;"
    },
    text.words: {"L'Età, 3 più2": ["l", "età", "più"], "…": [], None: None},
    text.is_valid_address: {
        "a@b.example": True,
        "a@.": True,
        "a.b@example": False,
        "@b.example": False,
        "a@@b.example": False,
        "a\u00a0b@c.example": False,
        "a@b.example\nc": False,
        None: False,
    },
    numbers.parse_decimal: {
        "12,50": 12.5,
        " 1,234 ": 1.234,
        "1.234,56": None,
        "EUR 1,5": None,
    },
    numbers.coerce_number: {
        "1e3": 1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "\u00a07\n": 7.0,
        **dict.fromkeys(
            ["9,40", "1d", "1_0", "nan", "inf", "0x10", "1e999", "-1e999", "٣", "."]
        ),
    },
    numbers.coerce_quantity: {
        "2.7": 2,
        "-0.7": 0,
        "-3": -3,
        "999999999999999": 999_999_999_999_999,
        **dict.fromkeys(["1e15", "1e300", "x", None], 0),
    },
    numbers.coerce_integer: {
        " 12.0 ": 12,
        "-007": -7,
        **dict.fromkeys(["12.5", "12.00", "+1", "1234567", "#ERR", ""]),
    },
    times.parse_utc_time: {
        " 2025-03-11 12:00:00": NOON,
        "2025-03-11T12:00:00Z": NOON,
        "2025-03-11T12:00:00": None,
        "2025-03-11 12:00:00Z": None,
        "2025-02-30 12:00:00": None,
        "2025-03-11 24:00:00": None,
        "2025-03-11 12:00:60": None,
        "2025-3-11 12:00:00": None,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_known_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, apply(spark, function, list(cases)))) == cases


@given(
    st.lists(
        st.text("0123456789.,+-eE \t\u00a0d", max_size=12), min_size=150, max_size=150
    )
)
def test_cleaning_matches_python_reference(spark, values):
    for spark_fn, python_fn in (
        (identifiers.normalize_product_id, plain_python.product_id),
        (numbers.coerce_number, plain_python.number),
        (numbers.coerce_quantity, plain_python.quantity),
    ):
        assert apply(spark, spark_fn, values) == [python_fn(value) for value in values]


def test_round_half_even_matches_numpy(spark):
    values = [
        0.125,
        1.005,
        1.015,
        2.675,
        -0.001,
        *(n / 1000 for n in range(5, 3000, 10)),
    ]
    rounded = apply(
        spark, lambda value: numbers.round_half_even(value, 2), values, "double"
    )
    assert rounded == np.round(values, 2).tolist()
    assert math.copysign(1, rounded[4]) == 1


def test_sum_money_is_exact_to_the_cent_and_handles_large_values(spark):
    def compute_total(values):
        return apply(spark, numbers.sum_money, values, "double")[0]

    assert compute_total([0.1] * 1000 + [None]) == 100.0
    assert compute_total([None]) == 0.0
    assert compute_total([1e300, 0.01]) == 1e300


def test_extracts_date_in_utc(spark):
    timestamps = [
        datetime(2025, 3, 11, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    expected = [date(2025, 3, 11), date(1969, 12, 31)]
    assert apply(spark, times.utc_date, timestamps, "timestamp") == expected


def test_templates_are_rendered_in_one_pass(spark):
    def render(value):
        return text.fill_template(
            "{{{a}}} {{b}} {{other}} 100%", {"a": value, "b": lit("B")}
        )

    assert apply(spark, render, ["{{b}} $1 \\", None]) == [
        "{{{b}} $1 \\} B {{other}} 100%",
        "{} B {{other}} 100%",
    ]
    assert apply(
        spark, lambda value: text.fill_template(None, {"a": value}), ["x"]
    ) == [None]
