import random

import pytest

from martwright.operators import outline
from tests.support import assert_rows_equal, frame

SCHEMA = "file string, line_no bigint, indent int, label string"


def reference_ancestor_chains(lines):
    stacks = {}
    for file, line_no, indent, label in sorted(lines):
        stacks[file] = [line for line in stacks.get(file, []) if line[1] < indent] + [
            (line_no, indent, label)
        ]
        yield file, line_no, stacks[file]


@pytest.mark.parametrize(
    ("block_bits", "numbers"), [(8, range(1, 200)), (4, range(-900, 900))]
)
def test_ancestor_chains_match_sequential_reference(
    spark, monkeypatch, block_bits, numbers
):
    monkeypatch.setattr(outline, "BLOCK_BITS", block_bits)
    rng = random.Random(5)
    lines = [
        (
            file,
            line_no,
            rng.choices(range(8), weights=range(1, 9))[0],
            f"line {line_no}",
        )
        for file in "ab"
        for line_no in rng.sample(numbers, 150)
    ]
    assert_rows_equal(
        outline.add_ancestor_chain(frame(spark, SCHEMA, lines), ["file"]),
        reference_ancestor_chains(lines),
    )


def test_outline_depth_can_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(outline, "BLOCK_BITS", 4)
    lines = [("a", line_no, line_no, "x") for line_no in range(100)]
    assert_rows_equal(
        outline.add_ancestor_chain(frame(spark, SCHEMA, lines), ["file"]),
        reference_ancestor_chains(lines),
    )
