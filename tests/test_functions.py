"""Test scalar functions on fixed examples and against Python on generated inputs. Corrupted text is synthetic."""

import math
from datetime import UTC

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, StringType

from halocline.functions import geo, sensors, text
from halocline.functions.missing import is_informative, is_meaningful
from halocline.functions.sql import literal
from halocline.functions.time import juld_to_date, juld_to_timestamp
from halocline.operators.columns import with_repaired_text
from halocline.runtime import create_local_dataframe
from tests.support import one_by_one

batch_property_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate_expression(
    spark, expression: str, values: list, data_type: str = "string"
) -> list:
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.selectExpr(f"{expression} AS y").toArrow().column("y").to_pylist()


def assert_cases(
    spark, expression: str, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


def concatenated_batches(fragments: list) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map(fragments[0][:0].join),
        min_size=150,
        max_size=150,
    )


def test_whitespace_matches_python_isspace():
    assert sorted(text.WHITE_SPACE) == [
        chr(code) for code in range(0x110000) if chr(code).isspace()
    ]


def test_clean_text(spark):
    cases = {
        b" 5900001 ": "5900001",
        b"A\xffB": "AB",
        b"a \x00": "a ",
        b"\x00 a": " a",
        b" \t": "",
        None: None,
    }
    assert_cases(spark, text.clean_text("x"), cases, "binary")


@batch_property_settings
@given(
    concatenated_batches(
        [
            *(
                bytes([b])
                for b in b"a01 \x00\x01\x1c\x80\xa0\xbd\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\x90\xff"
            ),
            "\ufffd".encode(),
        ]
    )
)
def test_clean_text_drops_same_invalid_bytes_as_python(spark, raw_values):
    assert evaluate_expression(spark, text.clean_text("x"), raw_values, "binary") == [
        one_by_one.cleaned(raw) for raw in raw_values
    ]
    has_invalid_utf8 = [
        raw.decode(errors="ignore").encode() != raw for raw in raw_values
    ]
    assert (
        evaluate_expression(spark, text.has_bad_bytes("x"), raw_values, "binary")
        == has_invalid_utf8
    )


def test_repair_text(spark):
    decoded = {
        r"\x31": "1",
        r"\x41\x42": "AB",
        r"\x41 42": "AB",
        r"\x20": "",
        r"\xff34": "4",
        r"\x": "",
    }
    not_decoded = {
        r"\x313": r"\x313",
        r"\xzz": r"\xzz",
        r"\x4 1": r"\x4 1",
        r" \x31": r"\x31",
        None: None,
    }
    assert_cases(
        spark,
        text.repair_text("x"),
        decoded | not_decoded | {r"\x" + "41" * 50_000: "A" * 50_000},
    )


@batch_property_settings
@given(
    concatenated_batches(
        [
            r"\x",
            r"\x",
            r"\x41",
            "41",
            "20",
            "00",
            "c3",
            "A9",
            "7f",
            "4",
            "z",
            " ",
            "\0",
            "é",
            "\xa0",
            "\\",
        ]
    )
)
def test_with_repaired_text_matches_scalar_repair_text(spark, values):
    df = create_local_dataframe(
        spark, [(value, None) for value in values], "x string, other string"
    )
    assert with_repaired_text(df).toArrow().column(
        "x"
    ).to_pylist() == evaluate_expression(spark, text.repair_text("x"), values)


@batch_property_settings
@given(
    concatenated_batches(
        ["'", "\\", "${x}", "\n", "\x00", "\u2028", "🌊", "u0041", "%", "_", "--", " "]
    )
)
def test_sql_literals_round_trip(spark, values):
    assert (
        list(
            spark.range(1)
            .selectExpr(f"array({', '.join(map(literal, values))})")
            .first()[0]
        )
        == values
    )


def test_coefficients(spark):
    cases = {
        "PA0 = -1.5e-03, TA1=2": [("calib_pa0", -0.0015), ("calib_ta1", 2.0)],
        "A=1 A=2": [("calib_a", 2.0)],
        "G=1.5E-03 H=2e+02": [("calib_g", 1.5), ("calib_h", 2.0)],
        "PTCA_0=7": [("calib_0", 7.0)],
        "CPcor=1 A=.5 B=+1 C=٣": [],
        None: [],
    }
    assert_cases(spark, sensors.coefficients("x"), cases)
    full_exponent_cases = {
        "G=1.5E-03 H=2e+02": [("calib_g", 0.0015), ("calib_h", 200.0)]
    }
    assert_cases(
        spark, sensors.coefficients("x", full_exponents=True), full_exponent_cases
    )


def test_is_meaningful_and_is_informative_reject_different_placeholders(spark):
    texts = [" N/A ", "Nan", "not specified", "0.00", None]
    assert evaluate_expression(spark, is_meaningful("x", StringType()), texts) == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert evaluate_expression(spark, is_informative("x", StringType()), texts) == [
        False,
        False,
        False,
        True,
        False,
    ]
    numbers = [0.0, -0.0, math.nan, None, 2.0]
    assert evaluate_expression(
        spark, is_meaningful("x", DoubleType()), numbers, "double"
    ) == [False, False, False, False, True]
    assert evaluate_expression(
        spark, is_informative("x", DoubleType()), numbers, "double"
    ) == [True, True, False, False, True]


@batch_property_settings
@given(
    st.lists(
        st.floats(-5, 100_005) | st.floats() | st.just(26752.999999999996),
        min_size=100,
        max_size=100,
    )
)
def test_juld_conversion_has_microsecond_precision(spark, days):
    expected = [one_by_one.juld_to_datetime(day) for day in days]
    assert evaluate_expression(spark, juld_to_timestamp("x"), days, "double") == [
        ts and ts.replace(tzinfo=UTC) for ts in expected
    ]
    assert evaluate_expression(spark, juld_to_date("x"), days, "double") == [
        ts and ts.date() for ts in expected
    ]


def test_distance_across_antimeridian_and_pole(spark):
    pairs = [
        [0, 0, 0, 1],
        [0, 179.5, 0, -179.5],
        [89.5, 0, 89.5, 180],
        [33.3, 10, -33.3, -170],
        [1, 1, None, 1],
    ]
    distances = evaluate_expression(
        spark, geo.distance_km("x[0]", "x[1]", "x[2]", "x[3]"), pairs, "array<double>"
    )
    assert distances == [111.195, 111.195, 111.195, 20015.114, None]
