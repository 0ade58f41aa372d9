"""URL allowlist and blocklist matching by host and path, using only built-in functions and no joins."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.functions.logic import as_column
from dialhouse.llm.bloom_cascade import build_cascade
from dialhouse.session import materialize

ALLOW, BLOCK = "allow", "block"
# Number of rules per Bloom filter cascade. A cascade of this size takes about 5 MB for a trillion pages.
RULES_PER_PASS = 1_000_000

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return ``pages`` with the ``host`` and ``path`` of each ``url``, its matching ``rule`` and the ``verdict``.

    ``rules`` has a ``host``, a ``path`` that is empty or starts with a slash, and a ``verdict``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with ties
    broken by the longer host. A rule listed with both verdicts blocks; rules without a host or a valid verdict
    are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Each row is classified independently.

    Each URL is expanded into candidate rule keys. A Bloom filter cascade built over all those keys tests which
    of them exist, so the pages are never shuffled. They are scanned three times and must not change between
    scans. If there are more than ``rules_per_pass`` rules, they are hash-partitioned across multiple passes.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default!r}")
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.concat_ws("", _ascii_lower(F.col("host")), "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length(F.concat_ws("", "path")).alias("path_length"),
        "verdict",
    )
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    default_columns = {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    pages = pages.withColumns(
        {"host": _ascii_lower(host), "path": path} | default_columns
    )
    num_passes = math.ceil(rules.count() / rules_per_pass)
    for pass_index in range(num_passes):
        pass_rules_df = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        pages = _apply_rules(materialize(pages) if pass_index else pages, pass_rules_df)
    return pages


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page with its longest match in ``rules``, unless its current rule takes precedence."""
    candidate_keys = _candidate_rule_keys(
        *rules.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    )
    rule_cascade = build_cascade(
        rules.select("key"), pages.select(F.explode(candidate_keys).alias("key"))
    )
    blocklist_cascade = build_cascade(
        rules.filter(F.col("verdict") == BLOCK).select("key"), rules.select("key")
    )

    def build_match(key: Column) -> Column:
        return _rule_precedence(
            key, F.when(blocklist_cascade.contains(key), BLOCK).otherwise(ALLOW)
        )

    matches = F.array_append(
        F.transform(F.filter(candidate_keys, rule_cascade.contains), build_match),
        _rule_precedence("rule", "verdict"),
    )
    best_match_df = pages.select(
        F.struct("*").alias("page"), F.array_max(matches).alias("best")
    )
    updated_page = (
        F.col("page")
        .withField("rule", F.col("best.rule"))
        .withField("verdict", F.col("best.verdict"))
    )
    return best_match_df.select(updated_page.alias("page")).select("page.*")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _candidate_rule_keys(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Return every combination of ``host`` suffix and ``path`` prefix, limited to the lengths used by the rules."""
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    )
    host_suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda n: F.left("path", n))
    )
    keys = F.transform(
        F.array_distinct(host_suffixes),
        lambda host: F.transform(path_prefixes, lambda path: F.concat(host, path)),
    )
    return F.flatten(keys)


def _rule_precedence(rule: Column | str, verdict: Column | str) -> Column:
    """Wrap a rule and its verdict in a struct that sorts by increasing precedence. A null rule sorts lowest."""
    lengths = F.array(F.length(rule), F.length(F.substring_index(rule, "/", 1)))
    return F.struct(
        lengths.alias("lengths"),
        as_column(rule).alias("rule"),
        as_column(verdict).alias("verdict"),
    )
