"""Tests for URL filtering, validated against a brute-force matcher. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from martwright.llm.ranges import match_prefixes
from martwright.llm.url_filter import filter_urls
from tests.support import assert_rows_equal, frame, get_physical_plan

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_url_filter(page_id, url, rules):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return page_id, host, path, rule, verdict


def test_deeply_nested_rules_match_brute_force(spark, at_any_size):
    rng = random.Random(1)

    def make_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def make_path() -> str:
        return rng.choice(
            ["", "/" + "".join(rng.choices("/ab😀", k=rng.randint(0, 4)))]
        )

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [
        (i, f"http://{make_host()}{make_path()}{rng.choice(['', '?q=/a', '#/b'])}")
        for i in range(1500)
    ]
    result_df = filter_urls(frame(spark, PAGES, pages), frame(spark, RULES, rules))
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian|Broadcast",
        get_physical_plan(result_df),
    )
    assert_rows_equal(result_df, [reference_url_filter(*page, rules) for page in pages])


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/x" * 200_000
    pages = [
        (1, None),
        (2, ""),
        (3, "example.org/x"),
        (4, "HTTP://WWW.Example.ORG/X?y"),
        (4, "HTTP://WWW.Example.ORG/X?y"),
        (5, "http://badexample.org/x"),
        (6, "http://example.org"),
        (7, f"http://example.org{long_path}"),
        (None, "http://ÄB.net?to=http://example.org/x"),
    ]
    rules = [
        ("Example.org", "/x", "allow"),
        ("example.org", "/x", "block"),
        ("example.org", None, "allow"),
        (None, "/", "allow"),
        ("net", "", None),
    ]
    conflicting_columns_df = frame(spark, PAGES, pages).withColumns(
        {name: F.lit(0) for name in ("host", "key", "row", "verdict")}
    )
    assert_rows_equal(
        filter_urls(
            conflicting_columns_df,
            frame(spark, RULES, rules).withColumn("value", F.lit(0)),
            default="block",
        ),
        [
            *[(page_id, "", "", None, "block") for page_id in (1, 2, 3)],
            (4, "www.example.org", "/X", "example.org", "allow"),
            (5, "badexample.org", "/x", None, "block"),
            (6, "example.org", "", "example.org", "allow"),
            (7, "example.org", long_path, "example.org/x", "block"),
            (None, "Äb.net", "", None, "block"),
        ],
    )


def test_handles_empty_input(spark):
    pages_df = frame(spark, PAGES, [(1, "a://b/c")])
    rules_df = frame(spark, RULES, [("b", "/", "block")])
    assert_rows_equal(
        filter_urls(pages_df, rules_df.limit(0)), [(1, "b", "/c", None, "allow")]
    )
    assert filter_urls(pages_df.limit(0), rules_df).isEmpty()


def test_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8000).select(
        F.lit(b"abc").alias("key"), F.struct("id").alias("row")
    )
    matched_df = match_prefixes(
        skewed_df,
        frame(spark, "key binary, value int", [(b"a", 1), (b"abc", 2), (b"abd", 3)]),
    )
    partition_counts = (
        matched_df.groupBy(F.spark_partition_id(), "stack").count().collect()
    )
    assert {tuple(row.stack) for row in partition_counts} == {(1, 2)}
    assert max(row["count"] for row in partition_counts) < 3200
