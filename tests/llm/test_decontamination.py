"""Tests for detecting verbatim and reparameterised benchmark leaks. The questions are synthetic."""

import random

from pyspark.sql import functions as F

from martwright.llm import decontamination
from martwright.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import collect_by_id, prose, texts, words
from tests.support import frame

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} buys {} {} of flour and {} uses {} {} for bread. "
    "Then {} gives the rest to {} and asks how much {} now has in all."
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "kg", "Ann", 5, "kg", "Tom", "Ann", "Ann"
)


def test_reparameterised_questions_match_only_with_consistent_slots(spark, at_any_size):
    reparameterised = QUESTION_TEMPLATE.format(
        "Mary Jo",
        "1,250.5",
        "pounds",
        "Raj",
        "forty",
        "pounds",
        "Mary Jo",
        "Raj",
        "Raj",
    )
    samples = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        3: reparameterised,
        4: reparameterised
        + " "
        + QUESTION_TEMPLATE.format("Li", 9, "cups", "Bo", 2, "cups", "Li", "Bo", "Bo"),
        5: QUESTION_TEMPLATE.format(
            "Al", 3, "cups", "Bo", 4, "miles", "Cy", "Di", "Ed"
        ),
        6: " ".join(ORIGINAL_QUESTION.split()[:9]),
    }
    documents = {
        doc_id: f"{prose(doc_id, 40)} {text} {prose(-doc_id, 40)}"
        for doc_id, text in samples.items()
    }
    results = collect_by_id(
        find_leaks(
            texts(spark, documents.items()),
            frame(spark, ITEM_SCHEMA, [(7, ORIGINAL_QUESTION)]),
        )
    )
    assert {doc_id for doc_id, row in results.items() if row.contaminated} == {
        1,
        2,
        3,
        4,
    }
    for doc_id in (1, 2, 3, 4):
        [leak] = results[doc_id].leaks
        assert (leak.item_id, leak.reparameterised) == (7, doc_id > 2)
        assert documents[doc_id][leak.start : leak.end] == samples[doc_id].rstrip(".")


def test_slot_heavy_questions_match_reparameterised_but_tables_only_verbatim(spark):
    template = "{} has {} kg, {} has {} kg and {} has {} kg. How many kg do they have?"
    table = "1 kg 2 kg 3 kg 4 kg 5 kg 6 kg 7 kg 8 kg"
    items = [(1, template.format("Tom", 3, "Ann", 5, "Bob", 7)), (2, table)]
    documents = [
        template.format("Raj", 4, "Mia", 6, "Leo", 9),
        table,
        "1 kg 2 kg 3 kg 4 kg 15 kg 16 kg 17 kg 18 kg",
    ]
    results = collect_by_id(
        find_leaks(texts(spark, enumerate(documents)), frame(spark, ITEM_SCHEMA, items))
    )
    assert [results[doc_id].leaked_words for doc_id in range(3)] == [19, 16, 0]
    assert results[0].leaks[0].reparameterised


def test_checks_every_item_that_shares_a_template(spark, at_any_size):
    template = (
        "A garden is {} meters long and {} meters wide. What is the area of the garden?"
    )
    items = [
        (1, template.format(5, 5)),
        (2, template.format(3, 7)),
        (3, template.format(6, 8)),
    ]
    documents_df = texts(spark, [(0, template.format(4, 9)), *items])
    leaks_df = find_leaks(documents_df, frame(spark, ITEM_SCHEMA, items))
    assert dict(leaks_df.select("doc_id", "leaks.item_id").collect()) == {
        0: [2],
        1: [1],
        2: [2],
        3: [3],
    }


def test_verbatim_overlaps_match_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(4)
    items = [words(("item", size), size) for size in range(3, 40)]
    documents, expected = [], {}
    for doc_id in range(400):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 1, 4]) :][: rng.choice([7, 12, 13, 14, 40])]
        documents.append(
            (
                doc_id,
                " ".join(
                    words(doc_id, doc_id % 9) + excerpt + words(-doc_id, doc_id % 7)
                ),
            )
        )
        expected[doc_id] = len(excerpt) * (
            len(excerpt) >= 13 or excerpt == item and len(item) >= 5
        )
    leaks_df = find_leaks(
        texts(spark, documents),
        frame(spark, ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert {
        doc_id: row.leaked_words for doc_id, row in collect_by_id(leaks_df).items()
    } == expected


def test_detects_edited_items_but_ignores_common_prefixes_and_numeric_tables(spark):
    prefix = "which of the following statements is true of the"
    items = [(i, f"{prefix} {prose(i, 30)}") for i in range(300)] + [
        (300, "1 kg 2 kg 3 kg 4 kg 5 kg 6 kg 7 kg 8 kg")
    ]
    edited_words = [
        "x" if pos % 10 == 9 else word for pos, word in enumerate(words(5, 30))
    ]
    documents = [(i, f"{prefix} {prose(-i, 30)}") for i in range(1, 300)]
    documents += [
        (-1, items[200][1]),
        (-2, " ".join(edited_words)),
        (-3, "9 m 8 m 7 m 6 m 5 m 4 m 3 m 2 m"),
    ]
    contaminated_df = find_leaks(
        texts(spark, documents), frame(spark, ITEM_SCHEMA, items)
    ).where("contaminated")
    assert dict(contaminated_df.select("doc_id", "leaks.item_id").collect()) == {
        -1: [200],
        -2: [5],
    }


def test_handles_nulls_duplicates_column_collisions_and_empty_inputs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(0, 200_000)} {ORIGINAL_QUESTION}"),
        (4, "fine"),
        (4, "fine"),
        (None, "no id"),
    ]
    documents_df = texts(spark, [*rows, (5, prose("unnamed", 20))]).withColumns(
        {"leaks": F.lit(0), "hash": F.lit(0)}
    )
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
        (None, prose("unnamed", 20)),
    ]
    benchmark_df = frame(spark, ITEM_SCHEMA, items).withColumn("doc_id", F.lit(0))
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns and set(
        collect_by_id(clean_df)
    ) == {1, 2, 4}
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 5
    assert find_leaks(documents_df.limit(0), benchmark_df).isEmpty()
