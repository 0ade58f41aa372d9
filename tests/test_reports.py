import json
import os
import random
from datetime import date, datetime, timedelta

import pytest

from dialhouse.reports import abandonment, journeys, quality, service
from dialhouse.reports.queries import abandonment_model
from tests.helpers import (
    make_analysis,
    analysis_records,
    make_contact,
    contact_records,
    evaluation,
    evaluation_records,
    make_df,
    local_time_at,
    rows,
)

CUTOFF = datetime(2026, 9, 1)
BEFORE = "2026-08-31T21:59:59Z"
AFTER = "2026-08-31T22:00:00Z"


def test_queue_metrics_count_each_contact_once_by_local_date(spark):
    answered_fields = {
        "agent": {"ARN": "x/1", "AgentInteractionDuration": 30},
        "initiationtimestamp": AFTER,
    }
    contacts_df = contact_records(
        spark,
        make_contact("a", 9, "old queue", initiationtimestamp=AFTER),
        make_contact("a", 10, "q", **answered_fields),
        make_contact("b", 10, "q", initiationtimestamp=AFTER),
        make_contact("c", 9, "left the queue", initiationtimestamp=AFTER),
        make_contact("c", 10, None, initiationtimestamp=AFTER),
    )
    assert rows(service.daily_queue_metrics(contacts_df)) == [
        (date(2026, 9, 1), "q", 2, 1, 1, None, None, 30.0)
    ]


def test_contact_with_multiple_audio_issues_counts_once_in_total(spark):
    audio_type = "struct<Audio struct<QualityScore double, PotentialQualityIssues array<string>>>"
    ddl = f"contactid string, qualitymetrics struct<Agent {audio_type}, Customer {audio_type}>"

    def make_metrics(
        participant: str, score: float | None, issues: list | None
    ) -> dict:
        return {
            participant: {
                "Audio": {"QualityScore": score, "PotentialQualityIssues": issues}
            }
        }

    calls = [
        (
            "a",
            make_metrics("Agent", 2.0, ["Jitter", " Jitter ", "Loss", " ", None])
            | make_metrics("Customer", 5.0, []),
        ),
        ("b", make_metrics("Agent", float("nan"), ["Loss"])),
        ("c", make_metrics("Agent", 4.0, None)),
        ("d", make_metrics("Agent", 3.0, [""])),
        ("not measured", make_metrics("Agent", float("-inf"), [])),
        ("no audio", None),
    ]
    assert rows(quality.audio_by_device(make_df(spark, ddl, calls))) == [
        ("agent", None, None, None, None, 2, 4, 0.5, 3.5),
        ("agent", None, None, None, "Jitter", 1, 4, 0.25, 2.0),
        ("agent", None, None, None, "Loss", 2, 4, 0.5, 2.0),
        ("customer", None, None, None, None, 1, 1, 1.0, 5.0),
    ]


def test_peak_queue_length_matches_brute_force_count(spark):
    rng = random.Random(9)
    midnight = datetime.fromisoformat(AFTER)
    waits = [
        (start, start + rng.randrange(-5, 200))
        for start in rng.choices(range(-300, 30), k=200)
    ]

    def make_call(index: int, *minutes: int) -> dict:
        timestamps = (
            (midnight + timedelta(minutes=minute)).isoformat() for minute in minutes
        )
        queue = dict(
            zip(("EnqueueTimestamp", "DequeueTimestamp"), timestamps), Name="q"
        )
        return make_contact(f"c{index}") | {"queue": queue}

    def make_expected_row(day: date, arrivals: list[int]) -> tuple:
        queue_lengths = [
            sum(start <= arrival < end for start, end in waits) for arrival in arrivals
        ]
        return day, "q", len(queue_lengths), max(queue_lengths)

    contacts_df = contact_records(
        spark, *(make_call(i, *wait) for i, wait in enumerate(waits)), make_call(-1, 0)
    )
    assert rows(service.daily_queue_peaks(contacts_df)) == [
        make_expected_row(
            date(2026, 8, 31), [start for start, end in waits if start < min(end, 0)]
        ),
        make_expected_row(
            date(2026, 9, 1), [start for start, end in waits if 0 <= start < end]
        ),
    ]


def test_repeat_rates_exclude_transfers_and_simultaneous_contacts(spark):
    def make_call(queue: str, start_time: str, **fields) -> dict:
        base_fields = {
            "customerendpoint": {"Address": "caller"},
            "initiationtimestamp": f"2026-08-{start_time}",
        }
        return make_contact(queue, 1, queue, **base_fields, **fields)

    contacts_df = contact_records(
        spark,
        make_call("first", "01 10:00:00"),
        make_call("next day", "02 10:00:00"),
        make_call("same time", "02 10:00:00"),
        make_call("transfer", "02 10:05:00", previouscontactid="next day"),
        make_call("too late", "03 10:00:01"),
    )
    repeats = rows(journeys.repeat_rates(contacts_df), "queue_name", "repeated")
    assert repeats == [("first", 1), ("next day", 0), ("same time", 0), ("too late", 0)]


def test_anonymous_callers_are_not_counted_as_repeats(spark):
    addresses = ["anonymous", "anonymous", "Anonymous", None, "caller", "caller"]
    calls = (
        make_contact(
            str(n),
            1,
            "q",
            customerendpoint={"Address": address},
            initiationtimestamp=f"2026-08-01 10:0{n}:00",
        )
        for n, address in enumerate(addresses)
    )
    rates_df = journeys.repeat_rates(contact_records(spark, *calls))
    assert rows(rates_df, "contacts", "repeated", "unidentified", "repeat_rate") == [
        (2, 1, 4, 0.5)
    ]


def test_scorecard_includes_agents_from_contacts_or_evaluations(spark):
    contacts_df = contact_records(
        spark,
        make_contact("a", agent={"ARN": "x/busy"}),
        make_contact("b", agent={"ARN": "x/"}),
    )
    evaluations_df = evaluation_records(
        spark, evaluation("e", score=80, metadata={"agentId": " new "}), evaluation("f")
    )
    scorecard_df = quality.scorecard(contacts_df, evaluations_df).select(
        "agent_id", "contacts", "evaluations", "mean_score"
    )
    assert rows(scorecard_df) == [("busy", 1, 0, None), ("new", 0, 1, 80.0)]


def test_malformed_answers_count_as_null(spark):
    answers = [
        {"value": " yes "},
        {"value": "yes"},
        "plain text",
        [{"value": "in a list"}],
    ]
    questions = json.dumps(
        [7, None, *({"answer": answer, "questionRefId": "q"} for answer in answers)]
    )
    evaluations_df = evaluation_records(
        spark,
        evaluation("e", questions=questions),
        evaluation("revised", 9, questions=questions),
        evaluation("revised", 10, questions=questions[:-1]),
    )
    assert rows(quality.answer_distribution(evaluations_df)) == [
        (None, "q", None, 2, 0.5),
        (None, "q", "yes", 2, 0.5),
    ]


def test_section_scores_are_unwrapped(spark):
    sections = json.dumps(
        [
            {"sectionRefId": "s", "score": {"percentage": score}}
            for score in (40, {"int": 60}, None)
        ]
    )
    evaluations_df = evaluation_records(
        spark,
        evaluation("e", sections=sections, metadata={"evaluationDefinitionId": "form"}),
    )
    assert rows(quality.section_scores(evaluations_df)) == [
        ("form", "s", 3, 2, 50.0, 40.0, 60.0)
    ]


def test_conversation_counts_once_per_category(spark):
    categories = json.dumps({"MatchedCategories": ["billing", " billing", "", None]})
    analyses_df = analysis_records(
        spark,
        *[make_analysis("a", categories=categories)] * 2,
        make_analysis("b", categories="{"),
    )
    assert rows(
        quality.daily_category_metrics(analyses_df), "category", "conversations"
    ) == [("billing", 1)]


def test_sentiment_for_unmatched_contacts_has_null_queue(spark):
    # Synthetic chat turns.
    turns = [
        {"ParticipantId": "CUSTOMER", "Sentiment": label}
        for label in ("NEGATIVE", "negative", "POSITIVE")
    ]
    analyses_df = analysis_records(
        spark,
        *(
            make_analysis(contact_id, transcript=json.dumps([*turns, "noise"]))
            for contact_id in "ab"
        ),
    )
    sentiment_df = quality.sentiment_by_queue(
        analyses_df, contact_records(spark, make_contact("a", 10, "q"))
    )
    assert rows(sentiment_df) == [
        (None, "CUSTOMER", 1, 3, 1, 1),
        ("q", "CUSTOMER", 1, 3, 1, 1),
    ]


def test_version_history_has_contiguous_validity_intervals(spark):
    contacts_df = contact_records(
        spark,
        make_contact("a", 11),
        make_contact("a", 9, "q"),
        make_contact("a", 9),
        make_contact("a"),
    )
    history_df = journeys.version_history(contacts_df, ["queue_name"]).drop(
        "contact_id"
    )
    assert rows(history_df) == [
        (1, local_time_at(9), local_time_at(11), 2, "q"),
        (2, local_time_at(11), None, 1, None),
    ]


def test_transfer_chains_and_case_groups_handle_missing_parents_and_cycles(spark):
    parents = {
        "a": None,
        "b": "a",
        "c": " b ",
        "cut": "gone",
        "cut too": "gone",
        "loop": "loop",
        "tail": "loop",
    }
    contacts_df = contact_records(
        spark,
        *(
            make_contact(child, previouscontactid=parent)
            for child, parent in parents.items()
        ),
    )
    assert rows(journeys.transfer_chains(contacts_df)) == [
        *(
            ("a", "a", 0, "complete"),
            ("b", "a", 1, "complete"),
            ("c", "a", 2, "complete"),
        ),
        *(("cut", "cut", 0, "cut"), ("cut too", "cut too", 0, "cut")),
        *(("loop", None, None, "circular"), ("tail", None, None, "circular")),
    ]
    assert rows(journeys.case_groups(contacts_df)) == [
        *(("a", "a", 3), ("b", "a", 3), ("c", "a", 3)),
        *(
            ("cut", "cut", 1),
            ("cut too", "cut too", 1),
            ("loop", "loop", 2),
            ("tail", "loop", 2),
        ),
    ]


def test_abandonment_model_is_accurate_on_held_out_days(spark):
    predictions = abandonment_model(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).toPandas()
    num_abandoned = predictions["abandoned"].sum()
    num_answered = (~predictions["abandoned"]).sum()
    rank_sum = predictions["probability"].rank()[predictions["abandoned"]].sum()
    roc_auc = (rank_sum - num_abandoned * (num_abandoned + 1) / 2) / (
        num_abandoned * num_answered
    )
    assert roc_auc >= 0.67
    assert predictions["probability"].mean() == pytest.approx(
        predictions["abandoned"].mean(), abs=0.04
    )
    assert predictions["contact_id"].is_unique


def test_abandonment_model_has_no_label_leakage(spark):
    answered_fields = {"agent": {"ARN": "x/1"}}
    training_rows = [
        make_contact(f"slow {n}", 1, "slow", initiationtimestamp=BEFORE)
        for n in range(20)
    ]
    training_rows += [
        make_contact(
            f"fast {n}", 1, "fast", initiationtimestamp=BEFORE, **answered_fields
        )
        for n in range(20)
    ]

    def predict_probabilities(outcome: dict) -> dict:
        queues = ("slow", "fast", "unseen")
        scoring_rows = [
            make_contact(queue, 1, queue, initiationtimestamp=AFTER, **outcome)
            for queue in queues
        ]
        scored_df = abandonment.score_recent(
            contact_records(spark, *training_rows, *scoring_rows), CUTOFF
        )
        return dict(rows(scored_df, "contact_id", "probability"))

    probabilities = predict_probabilities({})
    assert probabilities == predict_probabilities(answered_fields)
    assert (
        0 < probabilities["fast"] < probabilities["unseen"] < probabilities["slow"] < 1
    )


def test_probability_defaults_to_half_without_training_data(spark):
    contacts_df = contact_records(
        spark, make_contact("a", 1, "q", initiationtimestamp=AFTER)
    )
    assert rows(abandonment.score_recent(contacts_df, CUTOFF)) == [("a", True, 0.5)]
