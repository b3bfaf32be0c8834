"""The main flow on a handful of made-up calls."""

from contextlib import AbstractContextManager
from datetime import timedelta

import pytest

from callaudit.models.stand_ins import keyword_evaluator
from callaudit.plans import audit
from callaudit.plans.evaluate import evaluate_pending_calls
from callaudit.plans.run import Run
from callaudit.plans.verdicts import store_verdicts
from callaudit.schemas import TABLES
from callaudit.sources.folders import Folders
from callaudit.sources.tables import Warehouse
from tests.helpers import assert_same_rows, collect_rows, values
from tests.made_up import (
    BATCH,
    BATCH_ID,
    EARLIER,
    NOW,
    call,
    make_transcript_json,
    make_df,
    landed,
    make_prompt,
    recording,
    make_run,
    script,
    make_small_rubric,
    verdict,
)

NEW_CALL_ID = f"acme_{BATCH_ID}_1"
INITIAL_TABLES = make_small_rubric() | {
    "landing_files": [
        landed(
            f"{BATCH}/1.wav.json",
            make_transcript_json("Thanks, I am Ana.", "Hello and goodbye."),
        ),
        landed(f"{BATCH}/2.wav.json", "{cut"),
        recording("1.wav"),
        recording("2.wav"),
    ],
    "scripts": [script("one-sided", agent_text=None, batch_id=None)],
    "redacted_calls": [call("waiting")],
    "verdicts": [
        verdict("waiting", "Hello ", "No", is_enabled=False),
        verdict("other", period="202301"),
    ],
}


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    run = make_run(spark, tmp_path_factory.mktemp("unbroken"), **INITIAL_TABLES)
    seen = []

    def evaluator(requests):
        seen.extend(values(requests, "call_text"))
        return keyword_evaluator(requests)

    return run, audit.audit_calls(run, evaluator), seen


def test_flags_follow_what_each_call_went_through(unbroken):
    run, _, _ = unbroken
    flags = values(
        run.read("scripts"),
        "audio_id",
        "is_error",
        "is_redacted",
        "is_audio_archived",
        "is_transcript_archived",
    )
    assert flags == [
        ("1", False, True, True, True),
        ("2", True, False, False, True),
        ("7", False, False, False, False),
    ]
    calls = values(run.read("redacted_calls"), "script_id", "is_evaluated")
    assert calls == [(NEW_CALL_ID, True), ("one-sided", False), ("waiting", True)]
    assert values(run.read("responses"), "script_id", "is_split") == [
        (NEW_CALL_ID, True),
        ("waiting", True),
    ]
    assert values(run.read("landing_files"), "path") == ["2.wav"]


def test_the_evaluator_and_the_trail_never_see_personal_data(unbroken):
    run, _, seen = unbroken
    assert seen == ["Hello and goodbye.", "Hello.", "Thanks, I am <PERSON>.", "Thanks."]
    findings = [
        finding
        for row in collect_rows(run.read("pii_trail"))
        for finding in row["findings"]
    ]
    assert values(findings, "side", "entity_type", "value") == [
        ("customer", "NUMBER", None),
        ("customer", "PERSON", None),
    ]


def test_a_stored_verdict_is_updated_in_place(unbroken):
    run, _, _ = unbroken
    stored = {row["verdict_id"]: row for row in collect_rows(run.read("verdicts"))}
    updated, untouched = INITIAL_TABLES["verdicts"]
    changes = {
        "status": "Yes",
        "summary": "Listened for: hello",
        "is_enabled": True,
        "updated_at": NOW,
    }
    assert (
        stored[updated["verdict_id"]] == updated | changes
        and updated["created_at"] == EARLIER
    )
    assert stored[untouched["verdict_id"]] == untouched and len(stored) == 7


def test_failed_items_are_reported(unbroken):
    _, outcome, _ = unbroken
    assert outcome.has_failed and outcome.failures == {
        "Transcript": 1,
        "PII transcript": 1,
    }


def test_a_later_run_rewrites_nothing_of_the_finished_calls(spark, tmp_path):
    run = make_run(spark, tmp_path, **INITIAL_TABLES)
    audit.audit_calls(run, keyword_evaluator)
    run.files.add(
        make_df(
            spark,
            "landing_files",
            [landed(f"{BATCH}/3.wav.json", make_transcript_json()), recording("3.wav")],
        )
    )
    before = {table: set(run.read(table).inputFiles()) for table in TABLES}
    audit.audit_calls(Run(run.warehouse, NOW + timedelta(hours=1)), keyword_evaluator)

    def written(table, column):
        files = set(run.read(table).inputFiles()) - before[table]
        return set(values(spark.read.parquet(*files), column)) if files else set()

    added = f"acme_{BATCH_ID}_3"
    for table in ("scripts", "answers", "responses", "verdicts"):
        assert written(table, "script_id") == {added}
    assert (
        written("redacted_calls", "script_id")
        == written("pii_trail", "script_id")
        == {added, "one-sided"}
    )
    assert written("audit_log", "item_id") == {added, "3", BATCH_ID, "one-sided"}
    assert not written("landing_files", "path")


@pytest.mark.parametrize(
    "route", [audit.record_evaluation, lambda run, _: store_verdicts(run)]
)
def test_a_tag_without_a_verdict_is_quarantined_and_reported_on_either_route(
    spark, tmp_path, route
):
    tables = make_small_rubric() | {
        "prompts": [
            make_prompt(1, ["hello", "unknown", "unused"]),
            make_prompt(2, ["goodbye"]),
        ]
    }
    tables["evaluation_tags"].append({"tag_id": 9, "tag": "unused"})
    run = make_run(spark, tmp_path, redacted_calls=[call()], **tables)
    assert values(
        route(run, evaluate_pending_calls(run, keyword_evaluator)), "tag"
    ) == ["goodbye", "hello"]
    assert values(run.read("responses"), "agent_prompt_id", "is_split") == [
        (1, False),
        (2, True),
    ]
    assert values(run.read("redacted_calls"), "is_evaluated") == [False]
    [faults] = values(run.read("quarantine"), "faults")
    assert values(faults, "tag", "reason") == [
        ("unknown", "unregistered_tag"),
        ("unused", "no_scenario"),
    ]
    assert audit.count_failures_by_stage(run) == {"Promptsresults table insert": 1}


# The stage, and the table whose write it does not get to finish.
FAILURE_POINTS = [
    ("ingest_transcripts", "scripts"),
    ("archive_audio", "landing_files"),
    ("archive_audio", "audit_log"),
    ("store_redacted_calls", "pii_trail"),
    ("archive_transcripts", "audit_log"),
    ("open_scripts", "scripts"),
    ("record_evaluation", "redacted_calls"),
]


def test_a_run_that_is_stopped_in_every_stage_ends_like_an_unbroken_one(
    spark, tmp_path, monkeypatch, unbroken
):
    """Each stop falls after a write's files are on disk and before they join their table."""
    start = make_run(spark, tmp_path, **INITIAL_TABLES).warehouse
    publish = Folders.create_text

    def restart():
        run = Run(Warehouse(spark, start.root, start.seed_folder), NOW)
        audit.audit_calls(run, keyword_evaluator)
        return run

    def stopping(stage, table):
        def publish_or_stop(files, folder, *file):
            if folder.endswith(f"/{table}/_versions"):
                raise InterruptedError
            publish(files, folder, *file)

        def run_stage(*arguments, **options):
            monkeypatch.setattr(Folders, "create_text", publish_or_stop)
            result = stage(*arguments, **options)
            assert isinstance(
                result, AbstractContextManager
            ), f"{stage.__name__} never wrote {table}"
            return result

        return run_stage

    for stage, table in FAILURE_POINTS:
        monkeypatch.setattr(audit, stage, stopping(getattr(audit, stage), table))
        with pytest.raises(InterruptedError):
            restart()
        monkeypatch.undo()
    finished = restart()
    for table in TABLES:
        assert_same_rows(finished.read(table), unbroken[0].read(table))
