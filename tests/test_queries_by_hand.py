"""Test reporting and monitoring queries against hand-computed results on small synthetic datasets."""

from datetime import date, timedelta

import pytest

from callaudit.queries.catalog import all_queries
from callaudit.schemas import TABLES
from tests.helpers import nulls_first, collect_rows
from tests.made_up import (
    BATCH,
    BATCH_ID,
    EARLIER,
    account,
    call,
    landed,
    make_prompt,
    recording,
    make_scenario,
    script,
    verdict,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, columns, **tables):
        rows = collect_rows(
            all_queries()[name](
                spark,
                write_tables(tmp_path / name, **dict.fromkeys(TABLES, []) | tables),
            )
        )
        return sorted(
            (tuple(row[column] for column in columns.split()) for row in rows),
            key=nulls_first,
        )

    return run_query


def timestamp_after(**offset):
    return EARLIER + timedelta(**offset)


def outcome(item_id, status, minutes=0, **overrides):
    return {
        "item_id": item_id,
        "account_name": "Acme",
        "component_name": "Archive",
        "file_name": "f",
        "status": status,
        "logged_at": timestamp_after(minutes=minutes),
    } | overrides


def test_scorecard_counts_only_applicable_questions(result):
    scenarios = [
        make_scenario(1, criticality=" CRITICAL"),
        make_scenario(1),
        make_scenario(2),
        make_scenario(3, is_unauth_tag=True),
    ]
    verdicts = [
        verdict(call_id, tag, status, scenario_id=scenario_id)
        for call_id in ("known", "unknown", "missing")
        for tag, status, scenario_id in [
            ("a", "No", 1),
            ("b", "Yes", 2),
            ("c", "N/A", 2),
            ("d", "Yes", 3),
        ]
    ]
    calls = [call("known"), call("unknown", is_unauthenticated=None)]
    assert result(
        "call_scorecards",
        "script_id n_questions n_passed n_failed n_critical_failed score",
        verdicts=verdicts,
        scenarios=scenarios,
        redacted_calls=calls,
    ) == [("known", 3, 1, 1, 1, 0.5), ("unknown", 4, 2, 1, 1, 2 / 3)]


@pytest.mark.parametrize("name", ["question_pass_rates", "stream_pass_rates"])
def test_pass_rates_count_reevaluated_call_once(result, name):
    verdicts = [
        verdict("s1", "Hello ", "No"),
        verdict("s1", status=" YES", updated_at=timestamp_after(days=1)),
        verdict("s2", status="no"),
        verdict("s2", updated_at=timestamp_after(days=1), is_enabled=False),
        verdict("s3", status="Yes."),
        verdict(tag="x", status=""),
    ]
    assert result(
        name, "tag n_calls n_passed n_failed pass_rate", verdicts=verdicts
    ) == [("hello", 3, 1, 1, 0.5), ("x", 1, 0, 0, None)]


def test_category_rollup_counts_call_once_per_level(result):
    verdicts = [verdict(), verdict(tag="other", status="No", scenario_id=9)]
    scenarios = [make_scenario(category="Opening"), make_scenario(category="Tone")]
    assert result(
        "category_rollup",
        "level category n_calls n_verdicts pass_rate",
        verdicts=verdicts,
        scenarios=scenarios,
    ) == [
        (0, None, 1, 2, 0.5),
        (1, None, 1, 2, 0.5),
        (2, "Opening", 1, 1, 1.0),
        (2, "unknown", 1, 1, 0.0),
        (3, "Opening", 1, 1, 1.0),
        (3, "unknown", 1, 1, 0.0),
    ]


def test_four_week_lookback_includes_empty_weeks(result):
    statuses = {
        0: ["Yes"] * 3,
        4: ["Yes", "Yes", "No"],
        5: ["Yes", "Yes", "No", "No"],
        10: ["No"] * 3,
    }
    verdicts = [
        verdict(f"s{week}{i}", status=status, created_at=timestamp_after(weeks=week))
        for week in statuses
        for i, status in enumerate(statuses[week])
    ]
    assert result(
        "weekly_pass_trend", "week_start n_prior prior_rate is_drop", verdicts=verdicts
    ) == [
        (date(2024, 1, 8), 0, None, False),
        (date(2024, 2, 5), 3, 1.0, True),
        (date(2024, 2, 12), 3, 2 / 3, False),
        (date(2024, 3, 18), 0, None, False),
    ]


def test_accounts_with_equal_pass_rates_share_rank(result):
    statuses = {"A": ["Yes", "No"], "B": ["Yes", "No"] * 2, "C": ["No", "N/A"]}
    verdicts = [
        verdict(f"s{i}", status=status, account_id=account_id)
        for account_id in statuses
        for i, status in enumerate(statuses[account_id])
    ]
    tags = [
        {"tag_id": 1, "tag": "Hello", "is_standard": True},
        {"tag_id": 2, "tag": "own", "is_standard": False},
    ]
    assert result(
        "rank_accounts_on_standard_tags",
        "account_id peer_rate rank_no",
        verdicts=[*verdicts, verdict(tag="own")],
        evaluation_tags=tags,
    ) == [("A", 0.4, 1), ("B", 1 / 3, 1), ("C", 0.5, 3)]


def test_review_queue_ranks_by_critical_failures_first(result):
    failures = {
        "s1": {"a": 1},
        "s2": {"a": 1, "b": 2, "c": 2},
        "s3": {"b": 1, "a": 1},
        "s4": {"c": 2},
    }
    verdicts = [
        verdict(script_id, tag, "No", scenario_id=scenario_id)
        for script_id in failures
        for tag, scenario_id in failures[script_id].items()
    ]
    assert result(
        "critical_review_queue",
        "rank_no script_id n_failed critical_tags",
        verdicts=verdicts,
        scenarios=[make_scenario(criticality="Critical")] * 2,
    ) == [(1, "s3", 2, ["a", "b"]), (2, "s2", 3, ["a"]), (3, "s1", 1, ["a"])]


def test_pivot_distinguishes_empty_status_from_null(result):
    verdicts = [
        verdict(tag="Full_Name", status=""),
        verdict(tag="your_consent", status=" No"),
        verdict(),
    ]
    assert result(
        "pivot_verdicts_by_call",
        "full_name your_consent ticket_number n_other",
        verdicts=verdicts,
    ) == [("", " No", None, 1)]


def test_reverted_verdict_counts_as_two_changes(result):
    verdicts = [
        verdict(status=status, updated_at=timestamp_after(days=day))
        for day, status in enumerate(["yes", "Yes", "No", "Yes"])
    ]
    assert result(
        "changed_verdicts", "changed_at old_status status", verdicts=verdicts
    ) == [
        (timestamp_after(days=2), "yes", "no"),
        (timestamp_after(days=3), "no", "yes"),
    ]


def test_prompt_versions_are_compared_pairwise(result):
    statuses = {"s1": ["Yes", "No", "Yes"], "s2": ["No", "No", "N/A"]}
    verdicts = [
        verdict(script_id, status=status, prompt_id=i)
        for script_id in statuses
        for i, status in enumerate(statuses[script_id], 1)
    ]
    assert result(
        "compare_prompt_versions",
        "old_prompt_id new_prompt_id n_pairs n_yes_to_no n_no_to_yes agreement",
        verdicts=verdicts,
    ) == [(1, 2, 2, 1, 0, 0.5), (1, 3, 1, 0, 0, 1.0), (2, 3, 1, 0, 1, 0.0)]


def test_top_status_spelling_breaks_ties_by_code_point(result):
    verdicts = [
        *(verdict(status=status) for status in ["yes", "YES", "Yes ", "Yes."]),
        verdict(is_enabled=False),
    ]
    assert result(
        "status_vocabulary", "status share n_spellings top_spelling", verdicts=verdicts
    ) == [("yes", 0.75, 3, "YES"), ("yes.", 0.25, 1, "Yes.")]


def test_sample_weights_sum_to_stratum_sizes(result):
    verdicts = [verdict(f"s{i}", status="Yes" if i < 8 else "No") for i in range(10)]
    assert (
        result("sample_verdicts_for_review", "outcome weight", verdicts=verdicts)
        == [("failed", 1.0)] * 2 + [("passed", 1.6)] * 5
    )


def test_call_completion_requires_45_verdicts(result):
    verdicts = [
        verdict(f"s{count}", created_at=timestamp_after(minutes=i // 2))
        for count in (44, 45)
        for i in range(count)
    ]
    assert (
        result("complete_call_verdicts", "script_id n_verdicts", verdicts=verdicts)
        == [("s45", 45)] * 45
    )
    assert result(
        "stream_call_completion",
        "script_id first_at is_complete completed_at",
        verdicts=verdicts,
    ) == [
        ("s44", EARLIER, False, None),
        ("s45", EARLIER, True, timestamp_after(minutes=22)),
    ]


def test_success_resolves_failure_with_same_timestamp(result):
    steps = [
        outcome("a", "Failed"),
        outcome("a", "Succeeded"),
        outcome("b", "Failed"),
        outcome("b", "Failed"),
        outcome("b", "?", 1),
        outcome("b", "Succeeded", 2),
        outcome("b", "Failed", 3),
    ]
    assert result(
        "failure_episodes",
        "item_id started_at n_failures recovery_us",
        step_outcomes=steps,
    ) == [
        ("a", EARLIER, 1, 0),
        ("b", EARLIER, 2, 120_000_000),
        ("b", timestamp_after(minutes=3), 1, None),
    ]
    assert result(
        "summarize_stage_runs",
        "n_attempts n_items n_failed_items run_status",
        step_outcomes=steps,
    ) == [(6, 2, 1, "Failed")]
    assert result(
        "stream_open_failures",
        "item_id n_failures first_failed_at",
        step_outcomes=steps,
    ) == [("b", 1, timestamp_after(minutes=3))]


def test_one_hour_session_gap_is_inclusive_and_window_end_is_exclusive(result):
    steps = [
        outcome(item_id, "Failed", minutes)
        for item_id, minutes in zip("abcde", [0, 0, 0, 60, 121])
    ]
    assert result(
        "stream_stage_runs", "started_at n_attempts", step_outcomes=steps
    ) == [(EARLIER, 4), (timestamp_after(minutes=121), 1)]
    assert result(
        "stream_failure_windows", "window_start n_failed is_outage", step_outcomes=steps
    ) == [
        (timestamp_after(minutes=start), *((3, True) if start <= 0 else (1, False)))
        for start in range(-45, 121, 15)
    ]


def test_batch_archive_status_uses_latest_outcome_per_file(result):
    steps = [
        outcome(BATCH, "Failed", details="mended"),
        outcome(BATCH, "Succeeded"),
        outcome(BATCH, "Succeeded", file_name="g"),
        outcome(BATCH, "Failed", 1, file_name="g", details="Lost"),
    ]
    scripts = [script(), script("s2", batch_id="quiet")]
    assert result(
        "batch_archive_status",
        "batch_id n_files n_failed status details",
        step_outcomes=steps,
        scripts=scripts,
    ) == [(BATCH_ID, 2, 1, "Failed", "Lost"), ("quiet", 0, 0, "", None)]


def test_backlog_assigns_each_call_to_first_matching_stage(result):
    scripts = [
        script("1", is_error=True),
        script("2"),
        *(script(script_id, is_redacted=True) for script_id in "345678"),
    ]
    calls = [
        call("2"),
        call("4", is_agent_redacted=False),
        call("5"),
        call("6", is_evaluated=None),
        call("7", is_evaluated=True),
        call("8", is_evaluated=True),
    ]
    verdicts = [verdict("7", is_enabled=False), verdict("8")]
    assert dict(
        result(
            "stage_backlog",
            "stage n_calls",
            scripts=scripts,
            redacted_calls=calls,
            verdicts=verdicts,
        )
    ) == {
        "error": 1,
        "awaiting_redaction": 1,
        "redaction_lost": 2,
        "awaiting_evaluation": 1,
        "state_unknown": 1,
        "verdicts_lost": 1,
        "done": 1,
    }


def test_landing_file_counts_reconciliation_and_delays(result):
    files = [
        recording("7.WAV"),
        recording("7.WAV"),
        recording("v1.0/8", None),
        recording("172.wav", b"ab"),
        landed("a/8.wav.json", "é", modified_at=timestamp_after(hours=24)),
        landed("b/8.json.bak", modified_at=timestamp_after(hours=-1)),
    ]
    assert result(
        "list_landing_files", "extension n_files n_json n_bytes", landing_files=files
    ) == [("", 1, 0, 0), ("bak", 1, 1, 0), ("json", 1, 1, 2), ("wav", 2, 0, 46)]
    assert result(
        "reconcile_recordings",
        "audio_id n_transcripts state",
        landing_files=files,
        scripts=[script()],
    ) == [
        ("172", 0, "awaiting_transcription"),
        ("7", 0, "ingested"),
        ("8", 2, "awaiting_ingestion"),
    ]
    assert result(
        "stream_transcription_delays",
        "path transcript_path delay_us",
        landing_files=files,
    ) == [
        ("172.wav", None, None),
        ("7.WAV", None, None),
        ("v1.0/8", "a/8.wav.json", 86_400_000_000),
    ]
    assert result(
        "match_audio_by_substring",
        "path audio_id n_matches has_stem_match",
        landing_files=files,
        scripts=[script(), script("s2", audio_id="17")],
    ) == [("172.wav", "17", 2, False), ("7.WAV", "7", 1, True)]


def test_duplicate_script_rows_are_not_redeliveries(result):
    scripts = [
        script("b"),
        script("a", created_at=timestamp_after(days=1), account_name="ACME"),
        *[script("c", audio_id="8")] * 2,
    ]
    assert result(
        "redelivered_recordings",
        "delivery_no script_id original_script_id n_deliveries",
        scripts=scripts,
    ) == [(1, "b", "b", 2), (2, "a", "b", 2)]


def test_constraint_check_reports_null_orphan_and_duplicate_keys(result):
    tables = {
        "accounts": [account()],
        "scripts": [script(account_id="-1")] * 2,
        "scenarios": [make_scenario(None)],
    }
    assert result(
        "check_constraints", "table_name column_name rule value n_rows", **tables
    ) == [
        ("scenarios", "scenario_id", "null", None, 1),
        ("scripts", "account_id", "orphan", "-1", 2),
        ("scripts", "script_id", "duplicate", "s1", 2),
    ]


def test_request_is_oversize_only_above_threshold(result):
    calls = [
        call("s1", agent_text="a\xa0" * 2996),
        call("s2", agent_text="a " * 2997),
        call("done", is_evaluated=True),
    ]
    assert result(
        "estimate_model_workload",
        "n_calls n_requests n_words max_words n_oversize",
        redacted_calls=calls,
        prompts=[make_prompt()] * 2,
    ) == [(2, 2, 6001, 3001, 1)]


def test_compaction_deduplicates_only_target_month(result):
    december_scripts = [
        script(period="202312"),
        script(period="202312", created_at=timestamp_after(days=1), agent_text=None),
    ]
    assert result(
        "compact_script_month",
        "period n_rows n_chars",
        scripts=[*december_scripts, script(), script()],
    ) == [("202312", 1, 15), ("202401", 2, 68)]
