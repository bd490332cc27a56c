import sys

from pyspark.sql import functions as F

from martwright.functions.keys import content_hash_id, composite_key, surrogate_key
from martwright.functions.text import (
    WHITE_SPACE,
    identifier,
    indentation,
    map_lookup,
    split_part,
    strip,
)
from tests.support import evaluate_column_function, frame


def test_whitespace_matches_unicode_definition():
    separators = {chr(code) for code in range(0x1C, 0x20)}
    assert (
        set(WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    expected = {"\xa0\t a b \n": "a b", " \xa0": "", "": "", "é": "é", None: None}
    assert evaluate_column_function(spark, strip, expected) == expected


def test_indentation_counts_characters_not_bytes(spark):
    expected = {"\xa0\xa0 x ": 3, "x": 0, "\t": 1, None: None}
    assert evaluate_column_function(spark, indentation, expected) == expected


def test_split_part_uses_literal_delimiter(spark):
    expected = {"a.b.c": "b", "a.": "", "abc": None, None: None}
    assert (
        evaluate_column_function(spark, lambda text: split_part(text, ".", 1), expected)
        == expected
    )


def test_identifier_replaces_each_character_once(spark):
    expected = {
        "Case-Fatality Ratio": "case_fatality_ratio",
        "Long_": "long_",
        "É\U0001f600x": "__x",
    }
    assert evaluate_column_function(spark, identifier, expected) == expected


def test_map_lookup_returns_null_for_unknown_keys(spark):
    expected = {'a"': "1", "b": None, "A": None, None: None}
    assert (
        evaluate_column_function(
            spark, lambda key: map_lookup(key, {'a"': "1", "b": None}), expected
        )
        == expected
    )


def test_composite_key_and_content_hash_preserve_column_boundaries(spark):
    df = frame(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("", "x"), ("ab", "c"), ("a", "bc")],
    )
    keys = df.select(
        composite_key(F.col("a"), F.col("b")), content_hash_id("a", "b")
    ).collect()
    assert [key for key, _ in keys] == ["x|", "|x", "|x", "ab|c", "a|bc"]
    assert len({hash_id for _, hash_id in keys}) == len(keys)


def test_surrogate_key_is_null_for_null_natural_key(spark):
    keys = evaluate_column_function(spark, surrogate_key, ["", "a", None])
    assert keys[None] is None and keys[""] != keys["a"]
