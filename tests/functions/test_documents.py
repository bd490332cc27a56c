import json

import pytest
from pyspark.sql import functions as F

from martwright.functions import documents
from martwright.operators.parsing import parse_json_objects
from tests.support import evaluate_column_function, frame


def read_field(spark, reader, values):
    """Map each JSON literal in ``values`` to the result of ``reader`` on a field ``f`` holding that literal."""
    df = frame(
        spark,
        "value string, doc string",
        [(value, f'{{"f": {value}, "g": {{"f": 1}}}}') for value in values],
    )
    return dict(
        parse_json_objects(df, "doc", "body")
        .select("value", reader(F.col("body"), "f"))
        .collect()
    )


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            documents.string_field,
            {
                '"a\\tb"': "a\tb",
                '""': "",
                "7": None,
                "null": None,
                '["a"]': None,
                "{}": None,
            },
        ),
        (
            documents.strings_field,
            {
                '"a, b"': ["a, b"],
                '["a", 7, null, ["b"], "a"]': ["a", "a"],
                "[]": [],
                "7": None,
                "null": None,
            },
        ),
        (
            documents.integer_field,
            {
                "-5": -5,
                "5.0": None,
                "5e0": None,
                '"5"': None,
                str(2**63): None,
                "true": None,
            },
        ),
        (
            documents.number_field,
            {"5": 5.0, "5.5": 5.5, "5e1": 50.0, '"5"': None, "true": None, "[5]": None},
        ),
    ],
)
def test_field_readers_do_not_coerce_json_types(spark, reader, expected):
    assert read_field(spark, reader, expected) == expected


def test_field_matches_string_or_array_element(spark):
    expected = {
        '"A"': True,
        '["B", "A"]': True,
        '"a"': False,
        '"A, B"': False,
        '[["A"]]': False,
        "null": False,
    }
    assert (
        read_field(
            spark,
            lambda body, name: documents.field_matches(body, name, "A", "Z"),
            expected,
        )
        == expected
    )


def test_parse_json_objects_requires_single_complete_object(spark):
    valid = ["{}", ' \n{"a": [1]} ', '{"a": 1, "a": 2}']
    # Synthetic malformed documents.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},0",
        "{}]",
        "{},0]",
        "[{}]",
        '"{}"',
        "null",
        "",
    ]
    invalid += ["{'a': 1}", '{"a": NaN}']
    parsed_df = parse_json_objects(
        frame(spark, "doc string", [(doc,) for doc in valid + invalid]), "doc", "body"
    )
    assert [
        row.doc for row in parsed_df.where("body IS NOT NULL").select("doc").collect()
    ] == valid


def test_may_contain_string_matches_escaped_values(spark):
    expected = {json.dumps({"f": "é"}): True, '{"f": "é"}': True, '{"f": "e"}': False}
    assert (
        evaluate_column_function(
            spark, lambda text: documents.may_contain_string(text, "é"), expected
        )
        == expected
    )


def test_set_json_fields_preserves_other_fields_verbatim(spark):
    expected = {
        "{ }": '{"by":"me"}',
        '{"by": null}': '{"by":"me"}',
        ' {"n": 12.0 , "by" : [1, {"x": "}"}], "in": {"by": 1e400}}': '{"n": 12.0,"in": {"by": 1e400},"by":"me"}',
        '{"a": "\\"by\\": 1,", "by": 1, "by": 2}': '{"a": "\\"by\\": 1,","by":"me"}',
        '{"b\\u0079": 1, "😀": ["\\\\", {}], "": 0.10}': '{"😀": ["\\\\", {}],"": 0.10,"by":"me"}',
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda text: documents.set_json_fields(text, {"by": "me"}), expected
        )
        == expected
    )
