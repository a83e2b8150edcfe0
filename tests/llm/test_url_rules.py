"""Tests for URL rule matching against a brute-force check of every rule on every page."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tallyhall.llm.queries import URL_RULES, url_verdicts
from tallyhall.llm.ranges import RangePartitioner
from tallyhall.llm.url_rules import drop_blocked, apply_url_rules
from tests.llm.support import assert_query_matches_sql, with_clashing_columns
from tests.support import final_plan, make_df, collect_sorted

RULES_SCHEMA = "verdict string, host string, path string"


def make_pages(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "page_id long, url string"))


def crawl_rules(spark):
    return make_df(spark, [tuple(rule.values()) for rule in URL_RULES], RULES_SCHEMA)


def test_url_verdicts_match_reference_sql(spark, sample):
    assert_query_matches_sql(spark, url_verdicts, sample)


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        (
            "HTTP://Example.COM/en/#top",
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://a.www.example.com/en/1?x",
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://example.com./en/", "example.com.", "/en/", None, "allow"),
        (
            "x://É..net/es/\U0010ffff\n://com/",
            "É..net",
            "/es/\U0010ffff\n://com/",
            "net/es/",
            "block",
        ),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        (
            f"http://m.example.com{long_path}",
            "m.example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    ]
    rows = [(page_id or None, case[0]) for page_id, case in enumerate(cases)]
    verdicts = apply_url_rules(make_pages(spark, rows * 2), crawl_rules(spark))
    assert collect_sorted(verdicts) == collect_sorted(
        (page_id or None, *case[1:]) for page_id, case in enumerate(cases)
    )
    assert not re.search("Python|Arrow|Broadcast|Cartesian", final_plan(verdicts))

    allowed = [row for row, case in zip(rows, cases) if case[-1] == "allow"]
    assert collect_sorted(
        drop_blocked(make_pages(spark, rows * 2), crawl_rules(spark))
    ) == collect_sorted(make_pages(spark, allowed * 2))


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, 6)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(700)
    ] + [("allow", "a", None)]
    url_parts = [random_host_and_path() for _ in range(1_000)] + [("b.a", "/x/")] * 500
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule_host + (prefix or "")),
                len(rule_host),
                verdict,
                rule_host + (prefix or ""),
            )
            for verdict, rule_host, prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix or "")
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    urls = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    rules_df = make_df(
        spark, rules + [(None, "b", "/"), ("allow", None, "/")], RULES_SCHEMA
    )
    assert (
        collect_sorted(
            apply_url_rules(make_pages(spark, urls), rules_df, default="block")
        )
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(make_pages(spark, []), crawl_rules(spark)).isEmpty()
    verdicts = apply_url_rules(
        make_pages(spark, [(1, "http://a.com/")]), make_df(spark, [], RULES_SCHEMA)
    )
    assert collect_sorted(verdicts) == [(1, "a.com", "/", None, "allow")]


def test_range_partitions_are_ordered_and_balanced_with_skewed_key(spark):
    df = spark.range(30_000).selectExpr(
        "struct(if(id % 3 = 0, 777, id * id) as key, id) as position"
    )
    assignments = df.select(
        "position",
        RangePartitioner(df, "position", max_weight=3_001).of(col("position")),
    ).collect()
    partition_ids = [partition_id for _, partition_id in sorted(assignments)]
    assert (
        partition_ids == sorted(partition_ids)
        and set(partition_ids) == set(range(10))
        and max(Counter(partition_ids).values()) < 5_000
    )
