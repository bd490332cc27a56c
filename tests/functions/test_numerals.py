from decimal import Decimal

from martwright.functions.numerals import (
    parse_bigint,
    parse_decimal,
    parse_double,
    scrub_decimal,
)
from tests.support import evaluate_column_function

# The malformed numeric strings below are synthetic test data.


def test_parse_bigint_accepts_ascii_digits_within_64_bits(spark):
    valid = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [str(2**63), "1.0", " 1", "1\n", "1e3", "", "-", "٣", None]
    assert evaluate_column_function(
        spark, parse_bigint, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_double_accepts_finite_decimal_numbers(spark):
    valid = {"1.": 1.0, "-.5": -0.5, "+1e3": 1000.0, "2E-2": 0.02, "1e-999": 0.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "1.2.3",
        "1 ",
        None,
    ]
    assert evaluate_column_function(
        spark, parse_double, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow(spark):
    valid = {
        "0.0000000005": Decimal("1e-9"),
        "-0.0000000005": Decimal("-1e-9"),
        "9" * 29: Decimal("9" * 29),
    }
    valid |= {"0" * 50 + "5.": Decimal(5), "0." + "3" * 60: Decimal("0.333333333")}
    invalid = ["1" + "0" * 29, "1e3", "1,234", "(X)"]
    assert evaluate_column_function(
        spark, parse_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_scrub_decimal_keeps_only_digits_and_decimal_points(spark):
    valid = {"±1,234": Decimal(1234), "49.2%": Decimal("49.2"), "-3.5": Decimal("3.5")}
    invalid = ["(X)", "*****", "1.2.3", "N.", None]
    assert evaluate_column_function(
        spark, scrub_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
