import random
import re

import pytest
from pyspark.sql import functions as F

from dialhouse.llm.bloom_cascade import build_cascade
from dialhouse.llm.queries import URL_RULES
from dialhouse.llm.url_filter import classify_urls
from tests.llm.corpus import sorted_rows, with_conflicting_columns

RULE_SCHEMA = "verdict string, host string, path string"


def make_pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "x" * 200_000
    expected = [
        (
            "https://A.Example.ORG/es/1?x=/y#z",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "x://É.com/de/\n/http://org/",
            "É.com",
            "/de/\n/http://org/",
            "com/de/",
            "block",
        ),
        (f"://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = classify_urls(
        with_conflicting_columns(
            make_pages(spark, [row[0] for row in expected]), "key", "Rule"
        ),
        spark.sql(URL_RULES),
    )
    assert sorted_rows(
        result.select("url", "host", "path", "rule", "verdict").collect()
    ) == sorted_rows(expected)
    assert result.select("key", "`odd.name`").distinct().collect() == [("mine", "mine")]
    assert not re.search(
        "Join|Exchange|EvalPython",
        result._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 100])
def test_single_and_multi_pass_classification_match_brute_force(spark, rules_per_pass):
    rng = random.Random(3)

    def random_host_and_path(num_labels, path_length):
        return ".".join(rng.choices("abcde", k=num_labels)), "/" + "".join(
            rng.choices("xyz/", k=path_length)
        )

    rules = {
        random_host_and_path(rng.randint(1, 3), rng.randint(1, 4)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(200)
    }
    expected = []
    for host, path in (
        random_host_and_path(rng.randint(1, 4), rng.randrange(7)) for _ in range(1500)
    ):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )
    rules_df = spark.createDataFrame(
        [(verdict, *rule) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    result = classify_urls(
        make_pages(spark, [row[0] for row in expected]),
        rules_df,
        "block",
        rules_per_pass,
    )
    assert sorted_rows(result.collect()) == sorted_rows(expected)


def test_handles_edge_case_rules_and_empty_inputs(spark):
    edge_case_rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        (None, "b.org", "/"),
        ("block", None, "/"),
    ]
    urls = make_pages(spark, ["http://a.org", "http://b.org/"])
    result = classify_urls(urls, spark.createDataFrame(edge_case_rules, RULE_SCHEMA))
    assert sorted_rows(result.select("rule", "verdict").collect()) == [
        ("a.org", "block"),
        (None, "allow"),
    ]
    assert {
        row.verdict
        for row in classify_urls(urls, spark.createDataFrame([], RULE_SCHEMA)).collect()
    } == {"allow"}
    assert classify_urls(make_pages(spark, []), spark.sql(URL_RULES)).collect() == []


def test_bloom_cascade_eliminates_false_positives(spark):
    universe = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    members = universe.filter("int(key) % 10 = 0")
    cascade = build_cascade(members, universe)
    assert len(cascade.levels) >= 3
    assert universe.filter(cascade.levels[0].passes(F.col("key"))).count() > 6000
    assert universe.filter(
        cascade.contains(F.col("key")) != F.expr("int(key) % 10 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members, universe, max_bytes=100)
