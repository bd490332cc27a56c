"""Tests for license scanning, using known notices and a brute-force comparison of every passage with every template."""

import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from martwright.llm.license_texts import (
    MIT,
    STANDARD_TEXTS,
    LicenseTemplate,
    build_standard_templates,
)
from martwright.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_id, prose, texts, words


def scan(spark, samples: list[str | None], **options) -> list:
    rows_by_id = collect_by_id(
        scan_licenses(texts(spark, enumerate(samples)), **options)
    )
    return [rows_by_id[i] for i in range(len(samples))]


def test_detects_every_template_embedded_in_text(spark):
    templates = build_standard_templates()
    samples = [
        f"{prose(1, 30)} {template.text} {prose(2, 30)}" for template in templates
    ]
    for template, row in zip(templates, scan(spark, samples)):
        [match] = row.matches
        assert (row.license, row.category, row.dice) == (
            template.license,
            template.category,
            1,
        )
        assert row.text[match.start : match.end] == template.text.rstrip("./")


def test_detects_license_despite_formatting_spelling_and_minor_edits(spark):
    comment = textwrap.indent(textwrap.fill(MIT.lower(), 40), " * ")
    renamed = STANDARD_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    wrapped, edited, british = scan(
        spark, [comment, renamed, "LICENCED UNDER THE MIT LICENCE"]
    )
    assert (wrapped.license, wrapped.dice, british.license, british.dice) == (
        "MIT",
        1,
        "MIT",
        1,
    )
    assert edited.license == "BSD-3-Clause" and 0.9 < edited.dice < 1


def test_flags_inexact_license_name_as_uncertain(spark):
    names = [
        "General Public License v3.0",
        "General Public License v2.0",
        "Lesser General Public License v2.1",
    ]
    rows = scan(
        spark,
        [
            f"Licensed under the GNU {name}"
            for name in [*names, "General Public License, version 3"]
        ],
    )
    actual = [(row.license, match.uncertain) for row in rows for match in row.matches]
    assert actual == [
        ("GPL-3.0", True),
        ("GPL-2.0", True),
        ("LGPL-2.1", True),
        ("GPL-3.0", False),
    ]
    assert rows[0].dice == pytest.approx(12 / 14)


def test_lists_all_licenses_in_a_document(spark):
    notices = [
        "All rights reserved.",
        MIT,
        STANDARD_TEXTS["BSD-2-Clause"],
        "Licensed under CC BY-NC 4.0.",
    ]
    [row] = scan(spark, [" ".join(notices)])
    assert [match.license for match in row.matches] == [
        "All-Rights-Reserved",
        "MIT",
        "BSD-2-Clause",
        "CC-BY-NC-4.0",
    ]
    assert row.license == "BSD-2-Clause"


def test_ignores_unknown_licenses_and_fragments(spark):
    samples = [
        "This work is licensed under the Frobnitz License.",
        MIT[:300],
        "He studied at the MIT.",
        None,
        "",
    ]
    assert [row[2:] for row in scan(spark, samples)] == [(None, None, None, [])] * 5


def test_size_pruning_matches_brute_force(spark):
    rng = random.Random(3)
    template_words = [words(("template", size), size) for size in (4, 9, 20, 35)]
    samples = []
    for i in range(200):
        edit_rate = rng.choice([0.02, 0.1, 0.2])
        edit_options = (
            [[word], [], ["x"], [word, "x"]] for word in rng.choice(template_words)
        )
        edited = [
            word
            for options in edit_options
            for word in rng.choices(options, [1, *[edit_rate / 3] * 3])[0]
        ]
        samples.append(words(i, 3) + edited + words(-i, 3))

    def compute_dice(passage: list[str], template: list[str]) -> float:
        shared_bigrams = (
            Counter(pairwise(passage)) & Counter(pairwise(template))
        ).total()
        return 2 * shared_bigrams / (len(passage) + len(template) - 2)

    templates = [
        LicenseTemplate(str(len(tokens)), "test", " ".join(tokens))
        for tokens in template_words
    ]
    rows = scan(spark, list(map(" ".join, samples)), templates=templates)
    for sample, row in zip(samples, rows):
        passages = [
            sample[start:end] for end in range(len(sample) + 1) for start in range(end)
        ]
        max_dice = max(
            compute_dice(passage, tokens)
            for tokens in template_words
            if {*tokens} & {*sample}
            for passage in passages
        )
        assert row.dice == (pytest.approx(max_dice) if max_dice >= 0.8 else None)
    assert 20 < sum(row.dice is None for row in rows) < 100


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License.\n"
    rows = [
        (1, prose(0, 200_000) + "\n" + notice),
        (2, notice * 5000),
        (3, notice),
        (3, notice),
        (None, notice),
    ]
    documents_df = texts(spark, rows).withColumns(
        {"license": F.lit(0), "row": F.lit(1)}
    )
    scanned_df = scan_licenses(documents_df)
    assert scanned_df.columns == [
        "doc_id",
        "text",
        "row",
        "license",
        "category",
        "dice",
        "matches",
    ]
    assert Counter(scanned_df.select("license", F.size("matches")).collect()) == {
        ("MIT", 1): 4,
        ("MIT", 5000): 1,
    }
    assert scan_licenses(documents_df.limit(0)).isEmpty()
    assert scan(spark, [notice], templates=[])[0].matches == []
