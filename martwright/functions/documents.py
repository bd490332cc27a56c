"""Accessors for the top-level fields of schemaless JSON documents.

``body`` is a parsed document stored in a ``variant`` column. The accessors never coerce between JSON types: a number
is not read as a string, nor a numeric string as a number. Missing and null fields are treated the same.
"""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a bracket, brace or comma outside string literals, or the text between two such delimiters.
# Possessive quantifiers avoid a stack overflow in the regex engine.
_JSON_TOKEN_PATTERN = r'[\[\]{},]|(?:[^\[\]{},"]++|"(?:[^"\\]++|\\.)*+")++'


def _get_field(body: Column, name: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(body, f'$["{name}"]', data_type)


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def string_field(body: Column, name: str) -> Column:
    """Return the field if it is a string, otherwise null."""
    return F.when(_is_string(_get_field(body, name)), _get_field(body, name, "string"))


def strings_field(body: Column, name: str) -> Column:
    """Return a string field as a one-element array, or an array field's string elements in order; otherwise null."""
    elements = F.filter(_get_field(body, name, "array<variant>"), _is_string)
    return F.when(
        _is_string(_get_field(body, name)), F.array(_get_field(body, name, "string"))
    ).otherwise(elements.cast("array<string>"))


def integer_field(body: Column, name: str) -> Column:
    """Return the field if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(
        F.schema_of_variant(_get_field(body, name)) == "BIGINT",
        _get_field(body, name, "bigint"),
    )


def number_field(body: Column, name: str) -> Column:
    """Return the field as a double if it is numeric, otherwise null."""
    is_number = F.schema_of_variant(_get_field(body, name)).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return F.when(is_number, _get_field(body, name, "double"))


def field_matches(body: Column, name: str, *values: str) -> Column:
    """Check whether the field is one of ``values`` or an array containing one. Never returns null."""
    return F.coalesce(
        F.arrays_overlap(strings_field(body, name), F.lit(list(values))), F.lit(False)
    )


def may_contain_string(json_text: Column, *values: str) -> Column:
    """Cheaply prefilter unparsed JSON, returning false only if it cannot contain any of ``values``.

    JSON without a backslash has no escape sequences, so a string can only appear in it verbatim.
    """
    return reduce(
        operator.or_, [json_text.contains(value) for value in ("\\", *values)]
    )


def field_names(json_text: Column) -> Column:
    """Return the sorted, distinct top-level field names of a serialized JSON object."""
    return F.sort_array(F.array_distinct(F.json_object_keys(json_text)))


def set_json_fields(json_text: Column, updates: Mapping[str, object]) -> Column:
    """Set top-level fields in a serialized JSON object, preserving the other members verbatim.

    Spark's JSON writers reformat numbers: ``12.0`` becomes ``12``, and long decimals lose precision. To avoid that,
    the text is split on its top-level commas and rejoined.
    """
    new_members = F.lit(
        [f"{json.dumps(name)}:{json.dumps(value)}" for name, value in updates.items()]
    )

    def should_keep(member: Column) -> Column:
        keys = F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}")))
        return (member != "") & ~F.coalesce(
            F.get(keys, 0).isin(list(updates)), F.lit(False)
        )

    members = F.concat(
        F.filter(_split_json_members(json_text), should_keep), new_members
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def _split_json_members(json_text: Column) -> Column:
    """Split a serialized JSON object into its members, delimited by the outer braces and top-level commas."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = state.depth + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        position = state.position + F.length(token)
        is_split_point = (depth + state.depth == 1) | ((depth == 1) & (token == ","))
        split_points = F.when(
            is_split_point, F.array_append(state.cuts, position)
        ).otherwise(state.cuts)
        return F.struct(
            depth.alias("depth"), position.alias("position"), split_points.alias("cuts")
        )

    def extract_members(state: Column) -> Column:
        ends = F.slice(state.cuts, 2, F.size(state.cuts))
        return F.transform(
            ends,
            lambda end, i: F.btrim(
                json_text.substr(state.cuts[i] + 1, end - state.cuts[i] - 1),
                F.lit(" \t\r\n"),
            ),
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'position', 0, 'cuts', cast(array() AS array<int>))"
    )
    return F.aggregate(
        F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
        extract_members,
    )
