import random
from decimal import Decimal

import pytest

from martwright.plans.census import profiles
from martwright.plans.census.outline import build_outline_paths
from tests.support import assert_rows_equal, frame


def rule(rule_no, action, new_value=None, profile="social", **conditions):
    conditions = {"percent_missing": False} | conditions
    return dict(
        rule_no=rule_no,
        profile=profile,
        action=action,
        new_value=new_value,
        **conditions,
    )


def reference_rule_matches(rule, row):
    condition_cols = [
        name[3:] for name in rule if name.startswith("if_") and rule[name] is not None
    ]
    return (
        all(row[name] == rule[f"if_{name}"] for name in condition_cols)
        and (
            rule["estimate_not"] is None
            or row["estimate"] not in (None, rule["estimate_not"])
        )
        and (not rule["percent_missing"] or row["percent"] is None)
        and row["profile"] == rule["profile"]
    )


def reference_classify(rows, rules):
    """Apply the rules sequentially to the whole table, as a series of UPDATE and DELETE statements would."""
    rows = [
        row | dict.fromkeys(profiles.CATEGORY_LEVELS) | {"country": "US"}
        for row in rows
    ]
    for rule in sorted(rules, key=lambda rule: rule["rule_no"]):
        if rule["action"] == "delete":
            rows = [row for row in rows if not reference_rule_matches(rule, row)]
        elif rule["action"] in profiles.CATEGORY_LEVELS:
            rows = [
                (
                    row | {rule["action"]: rule["new_value"]}
                    if reference_rule_matches(rule, row)
                    else row
                )
                for row in rows
            ]
    rows = [
        row | {"percent": None} if row["percent"] == row["estimate"] else row
        for row in rows
    ]
    prune_rules = [rule for rule in rules if rule["action"] == "prune"]
    retained_rows = [
        row
        for row in rows
        if not any(reference_rule_matches(rule, row) for rule in prune_rules)
    ]
    return {
        tuple(row[name] for name in profiles.PROFILE_COLUMNS) for row in retained_rows
    }


@pytest.mark.parametrize("seed", range(3))
def test_single_pass_classification_matches_sequential_reference(spark, seed):
    rng = random.Random(seed)

    def choose_or_none(*values):
        return rng.choice(values) if rng.random() < 0.25 else None

    def make_random_rule(rule_no):
        action = rng.choice(
            [*profiles.CATEGORY_LEVELS * 4, "delete", "prune", "unknown"]
        )
        numeric_conditions = (
            "if_estimate",
            "if_error_margin",
            "if_percent",
            "estimate_not",
        )
        return rule(
            rule_no,
            action,
            rng.choice(["x", "y", None]),
            rng.choice(["social", "housing"]),
            if_label=rng.choice(
                [*"abcd", "a" if action in ("delete", "prune") else None]
            ),
            if_subcategory=choose_or_none("x", "y"),
            percent_missing=bool(choose_or_none(True)),
            **{
                name: choose_or_none(Decimal(1), Decimal(2))
                for name in numeric_conditions
            },
        )

    rules = [make_random_rule(rule_no) for rule_no in rng.sample(range(-100, 100), 120)]
    raw_rows = [
        (rng.choice([*"abcde", None]), *rng.choices(["1", "2.0", None], k=4))
        for _ in range(400)
    ]
    lines_df = frame(
        spark,
        "census_profiles",
        [("US", "social", n, *row) for n, row in enumerate(raw_rows)],
    )

    expected = reference_classify(
        [row.asDict() for row in profiles.clean_profile_lines(lines_df).collect()],
        rules,
    )
    assert len(expected) > 50
    assert_rows_equal(
        profiles.select_profile_rows(
            profiles.classify_lines(lines_df, frame(spark, "profile_rules", rules))
        ),
        expected,
    )


def test_build_profiles_writes_per_profile_tables_and_quality_reports(spark, warehouse):
    # Synthetic rows, with one deliberately malformed numeric value.
    raw_rows = [
        ("social", "HEADING", None, "(X)", None, "1"),
        ("social", "\xa0\xa0Total", "1000", "*****", "1,000", None),
        ("social", "  Total", "1000", "*****", "1,000", None),
        ("social", "Men", "492", "±1,234", "49.2%", None),
        ("social", "Men", "380", "4.1.7", "38%", None),
        ("travel", "Trips", "5", None, None, None),
    ]
    lines_df = frame(
        spark,
        "census_profiles",
        [("US", profile, n, *rest) for n, (profile, *rest) in enumerate(raw_rows)],
    )
    rules_df = frame(
        spark,
        "profile_rules",
        [rule(1, "category", "people"), rule(2, "delete", if_label="Mne")],
    )
    locations_df = frame(spark, "locations", [dict(id=1, country="Chad")])

    counts = warehouse.apply(profiles.build_profiles, lines_df, rules_df, locations_df)
    assert counts["rows_of_unknown_country"] == counts[profiles.ALL_PROFILES] == 4
    assert_rows_equal(
        warehouse.read("mart.social").select(
            "category", "label", "error_margin", "percent"
        ),
        [
            ("people", "Total", None, None),
            ("people", "Men", 1234, Decimal("49.2")),
            ("people", "Men", None, 38),
        ],
    )
    assert_rows_equal(warehouse.read("mart.housing"), [])
    assert_rows_equal(warehouse.read(profiles.UNUSED_RULES).select("rule_no"), [(2,)])
    assert_rows_equal(
        warehouse.read(profiles.UNCLASSIFIED_ROWS).select("profile", "label"),
        [("travel", "Trips")],
    )
    assert_rows_equal(
        warehouse.read(profiles.DUPLICATE_PROFILE_KEYS).select("label", "count"),
        [("Men", 2)],
    )
    assert_rows_equal(
        warehouse.read(profiles.UNPARSEABLE_VALUES), [("social", "error_margin", 1)]
    )


def test_outline_paths_handle_uneven_indents_and_skip_blank_labels(spark):
    labels = [
        "  Orphan",
        "Top",
        "\xa0\xa0\xa0\xa0Deep ",
        " \t",
        None,
        "  Less deep",
        "   Child",
    ]
    lines = [
        dict(area="US", profile="social", line_no=n, label=label)
        for n, label in enumerate(labels, start=1)
    ]
    assert_rows_equal(
        build_outline_paths(frame(spark, "census_profiles", lines)).drop(
            "area", "profile"
        ),
        [
            (1, "Orphan", 2, None, 0, "Orphan"),
            (2, "Top", 0, None, 0, "Top"),
            (3, "Deep", 4, 2, 1, "Top > Deep"),
            (6, "Less deep", 2, 2, 1, "Top > Less deep"),
            (7, "Child", 3, 6, 2, "Top > Less deep > Child"),
        ],
    )
