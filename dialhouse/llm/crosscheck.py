"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to verify results."""

from dialhouse.llm.queries import URL_RULES

_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_CASES}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
WITH parts AS (
    SELECT row_number() OVER () AS place, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASES}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN ({URL_RULES}) rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS place, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT place, start, size, array_to_string(onward[:size], ' ') AS phrase
    FROM (
        SELECT place, start,
            list(word) OVER (PARTITION BY place ORDER BY start ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS onward
        FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    ) JOIN (SELECT DISTINCT size FROM windows) ON size <= len(onward)
),
hits AS (
    SELECT place, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT place, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (place)
"""

# Assumes that doc_id is unique and non-null.
LINE_DEDUP = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT *, lead(line) OVER own AS second, lead(line, 2) OVER own AS third
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY n)
),
ranked AS (
    SELECT *, third IS NOT NULL AND row_number() OVER (PARTITION BY line, second, third ORDER BY doc_id, n) > 1 AS later
    FROM windows
),
judged AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY n ROWS 2 PRECEDING) AS gone FROM ranked)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (gone) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT gone), any_value(left(text, 0))) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
