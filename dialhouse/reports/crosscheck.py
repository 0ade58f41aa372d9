"""The reports as DuckDB SQL, for the tests to compare with."""

from dialhouse.feeds.contact_columns import LEVEL_COLUMNS
from dialhouse.feeds.crosscheck import (
    DEDUP_CONTACT_VERSIONS,
    CURRENT_ANALYSES,
    CURRENT_CONTACTS,
    CURRENT_EVALUATIONS,
    FLAT_CONTACTS,
    score_sql,
)
from dialhouse.functions.crosscheck import (
    clean,
    json_value,
    cast_text,
    valid_json_or_null,
)
from dialhouse.reports.journeys import WITHHELD_ADDRESSES

QUEUE_DAILY_SERVICE = f"""
WITH {CURRENT_CONTACTS}
SELECT initiation_timestamp::date AS local_date, queue_name, count(*) AS contacts, count(agent_arn) AS answered,
       count(*) - count(agent_arn) AS abandoned, avg(queue_duration) AS mean_wait_seconds,
       max(queue_duration) AS max_wait_seconds, avg(agent_interaction_duration) AS mean_talk_seconds
FROM current_contacts WHERE queue_name IS NOT NULL AND initiation_timestamp IS NOT NULL GROUP BY 1, 2
"""

QUEUE_PEAK_WAITING = f"""
WITH {CURRENT_CONTACTS},
steps AS (
    SELECT queue_name, unnest([queue_enqueue_timestamp, queue_dequeue_timestamp]) AS time, unnest([1, -1]) AS step
    FROM current_contacts WHERE queue_name IS NOT NULL AND queue_enqueue_timestamp < queue_dequeue_timestamp)
SELECT time::date AS local_date, queue_name, count(*) AS waiting_contacts, max(line)::bigint AS longest_line
FROM (SELECT *, sum(step) OVER (PARTITION BY queue_name ORDER BY time) AS line FROM steps)
WHERE step = 1 GROUP BY 1, 2
"""

REPEAT_CONTACT_RATES = f"""
WITH {CURRENT_CONTACTS},
calls AS (
    SELECT queue_name, coalesce(lower(customer_endpoint_address) NOT IN {WITHHELD_ADDRESSES}, false) AS known,
        count(*) OVER (
            PARTITION BY customer_endpoint_address ORDER BY initiation_timestamp
            RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 1 DAY FOLLOWING) AS soon_after
    FROM current_contacts
    WHERE previous_contact_id IS NULL AND initiation_timestamp IS NOT NULL)
SELECT queue_name, count(*) FILTER (known) AS contacts, count(*) FILTER (known AND soon_after > 0) AS repeated,
       count(*) FILTER (NOT known) AS unidentified, repeated / nullif(contacts, 0) AS repeat_rate
FROM calls GROUP BY queue_name
"""

HIERARCHY_WORKLOAD = f"""
WITH {CURRENT_CONTACTS}
SELECT depth, {", ".join(f"IF({n} <= depth, {name}, NULL) AS level_{n}" for n, name in LEVEL_COLUMNS.items())},
       count(*) AS contacts, count(DISTINCT agent_arn) AS agents,
       coalesce(sum(agent_interaction_duration), 0)::bigint AS talk_seconds
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM current_contacts WHERE agent_arn IS NOT NULL) GROUP BY ALL
"""

_SENTIMENT = cast_text(
    json_value(
        "conversationcharacteristics", "Sentiment", "OverallSentiment", "CUSTOMER"
    ),
    "double",
)

CONTACT_OVERVIEW = f"""
WITH {CURRENT_CONTACTS}, {CURRENT_EVALUATIONS}, {CURRENT_ANALYSES}
SELECT c.contact_id, c.channel, queue_name, agent_username, initiation_timestamp,
       count(evaluation_id) AS evaluation_count, avg(evaluation_score_percentage) AS mean_score,
       a.contact_id IS NOT NULL AS has_analysis, jobstatus, {_SENTIMENT} AS customer_sentiment
FROM current_contacts c
LEFT JOIN current_evaluations e ON {clean("e.contact_id")} = c.contact_id
LEFT JOIN current_analyses a ON a.contact_id = c.contact_id
GROUP BY ALL
"""

AGENT_SCORECARD = f"""
WITH {CURRENT_CONTACTS}, {CURRENT_EVALUATIONS}
SELECT agent_id, count(contact_id) AS contacts, avg(agent_interaction_duration) AS mean_talk_seconds,
       count(evaluation_id) AS evaluations, avg(evaluation_score_percentage) AS mean_score,
       max(evaluation_submit_timestamp) AS last_submitted
FROM (SELECT string_split(agent_arn, '/')[-1] AS agent_id, contact_id, agent_interaction_duration FROM current_contacts
      UNION ALL BY NAME
      SELECT {clean("agent_id")} AS agent_id, evaluation_id, evaluation_score_percentage, evaluation_submit_timestamp
      FROM current_evaluations)
WHERE agent_id <> '' GROUP BY agent_id
"""

EVALUATION_QUESTION_RESULTS = f"""
WITH {CURRENT_EVALUATIONS},
items AS (
    SELECT evaluation_definition_id, unnest(json_extract({valid_json_or_null("questions")}, '$[*]')) AS item
    FROM current_evaluations),
counts AS (
    SELECT {clean("evaluation_definition_id")} AS form_id, {clean(json_value("item", "questionRefId"))} AS question_id,
           {clean(json_value("item", "answer", "value"))} AS answer_value, count(*) AS answer_count
    FROM items WHERE json_type(item) = 'OBJECT' GROUP BY ALL)
SELECT *, answer_count / sum(answer_count) OVER (PARTITION BY form_id, question_id) AS answer_share FROM counts
"""

EVALUATION_SECTION_SCORES = f"""
WITH {CURRENT_EVALUATIONS},
items AS (
    SELECT evaluation_definition_id, unnest(json_extract({valid_json_or_null("sections")}, '$[*]')) AS item
    FROM current_evaluations)
SELECT {clean("evaluation_definition_id")} AS form_id, {clean(json_value("item", "sectionRefId"))} AS section_id,
       count(*) AS section_count, count(score) AS scored_count, avg(score) AS mean_score,
       min(score) AS least_score, max(score) AS greatest_score
FROM (SELECT *, {score_sql("item")} AS score FROM items WHERE json_type(item) = 'OBJECT') GROUP BY 1, 2
"""

ANALYTICS_CATEGORY_TRENDS = f"""
WITH {CURRENT_ANALYSES},
matches AS (
    SELECT contact_id, year, month, day, {_SENTIMENT} AS sentiment,
           unnest(json_extract_string({valid_json_or_null("categories")}, '$.MatchedCategories[*]')) AS name
    FROM current_analyses)
SELECT year, month, day, category, count(*) AS conversations, avg(sentiment) AS mean_customer_sentiment
FROM (SELECT DISTINCT * EXCLUDE (name), {clean("name")} AS category FROM matches)
WHERE category IS NOT NULL GROUP BY ALL
"""

TRANSCRIPT_SENTIMENT_BY_QUEUE = f"""
WITH {CURRENT_CONTACTS}, {CURRENT_ANALYSES},
items AS (SELECT contact_id, unnest(json_extract({valid_json_or_null("transcript")}, '$[*]')) AS item FROM current_analyses)
SELECT queue_name, {clean(json_value("item", "ParticipantId"))} AS speaker,
       count(DISTINCT contact_id) AS conversations, count(*) AS turns,
       count(*) FILTER ({json_value("item", "Sentiment")} = 'NEGATIVE') AS negative_turns,
       count(*) FILTER ({json_value("item", "Sentiment")} = 'POSITIVE') AS positive_turns
FROM items LEFT JOIN current_contacts USING (contact_id) WHERE json_type(item) = 'OBJECT' GROUP BY 1, 2
"""

_AUDIO_SIDES = " UNION ALL ".join(
    f"""SELECT contact_id, '{side}' AS side, agent_device_operating_system AS operating_system,
        agent_device_platform_name AS platform_name, agent_device_platform_version AS platform_version,
        CASE WHEN isfinite(quality_{side}_audio_score) THEN quality_{side}_audio_score END AS score,
        list_distinct([{clean("name")} FOR name IN json_extract_string(quality_{side}_audio_issues, '$[*]')]) AS issues
    FROM current_contacts"""
    for side in ("agent", "customer")
)
_DEVICE_GROUP_KEYS = "side, operating_system, platform_name, platform_version"

AUDIO_QUALITY_BY_DEVICE = f"""
WITH {CURRENT_CONTACTS},
measured AS (
    SELECT *, count(*) OVER (PARTITION BY {_DEVICE_GROUP_KEYS}) AS measured_contacts FROM ({_AUDIO_SIDES})
    WHERE score IS NOT NULL OR len(issues) > 0)
SELECT {_DEVICE_GROUP_KEYS}, issue, count(*) AS contacts, measured_contacts, count(*) / measured_contacts AS issue_share,
       avg(score) AS mean_score
FROM (SELECT *, unnest(IF(len(issues) > 0, issues, [NULL])) AS issue FROM measured)
GROUP BY {_DEVICE_GROUP_KEYS}, issue, measured_contacts
"""

CONTACT_VERSION_HISTORY = f"""
WITH {FLAT_CONTACTS},
versions AS (
    SELECT *, count(*) OVER (PARTITION BY contact_id, last_update_timestamp) AS copies FROM flat_contacts
    WHERE contact_id IS NOT NULL AND last_update_timestamp IS NOT NULL {DEDUP_CONTACT_VERSIONS})
SELECT contact_id, row_number() OVER in_time AS version_no, last_update_timestamp AS valid_from,
       lead(last_update_timestamp) OVER in_time AS valid_to, copies, agent_username, queue_name, recording_status
FROM versions WINDOW in_time AS (PARTITION BY contact_id ORDER BY last_update_timestamp)
"""

CONTACT_TRANSFER_CHAINS = f"""
WITH RECURSIVE {CURRENT_CONTACTS},
links AS MATERIALIZED (SELECT contact_id, previous_contact_id FROM current_contacts),
reached AS (
    SELECT contact_id, contact_id AS root_contact_id, 0::bigint AS hops,
           IF(previous_contact_id IS NULL, 'complete', 'cut') AS status
    FROM links WHERE previous_contact_id IS NULL OR previous_contact_id NOT IN (SELECT contact_id FROM links)
    UNION ALL
    SELECT links.contact_id, root_contact_id, hops + 1, status
    FROM reached JOIN links ON links.previous_contact_id = reached.contact_id)
SELECT contact_id, root_contact_id, hops, coalesce(status, 'circular') AS chain_status
FROM links LEFT JOIN reached USING (contact_id)
"""

CONTACT_CASE_GROUPS = f"""
WITH RECURSIVE {CURRENT_CONTACTS},
named AS (
    SELECT contact_id AS a, unnest([initial_contact_id, previous_contact_id, next_contact_id, related_contact_id]) AS b
    FROM current_contacts),
known AS (SELECT a, b FROM named WHERE b IN (SELECT contact_id FROM current_contacts)),
links AS MATERIALIZED (SELECT a, b FROM known UNION SELECT b, a FROM known),
reached(contact_id, origin) AS (
    SELECT contact_id, contact_id FROM current_contacts
    UNION SELECT b, origin FROM reached JOIN links ON a = contact_id WHERE origin < b)
SELECT contact_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY contact_id
"""
