"""Tests for the output and rerun behavior of individual jobs. All data is synthetic."""

import csv
import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from callaudit.models.speech import Transcriber
from callaudit.models.stand_ins import header_recognizer
from callaudit.operators.audit_log import Stage
from callaudit.operators.ordering import with_serial
from callaudit.operators.prompts import resolve_conflicts_sequentially
from callaudit.operators.report import QUESTION_COLUMNS
from callaudit.plans import (
    archive,
    evaluate,
    ingest,
    maintenance,
    redact,
    report,
    rubric,
    verdicts,
)
from callaudit.plans.run import Run
from callaudit.sources.landing import PackedFiles
from callaudit.sources.tables import Table
from tests.helpers import assert_same_rows, collect_rows, values
from tests.made_up import (
    BATCH,
    BATCH_ID,
    EARLIER,
    NOW,
    WAV,
    account,
    call,
    make_transcript_json,
    make_df,
    landed,
    make_prompt,
    recording,
    response,
    make_run,
    make_scenario,
    script,
    make_small_rubric,
    verdict,
)


def make_next_day_run(run, **options):
    return Run(run.warehouse, run.time + timedelta(days=1), **options)


def stop(*_arguments, **_options):
    raise InterruptedError


def test_ingestion_is_idempotent(spark, tmp_path):
    files = [
        landed(f"{BATCH}/{folder}/7.wav.json", make_transcript_json(folder))
        for folder in "ba"
    ]
    files.append(landed(f"{BATCH}/8.wav.json"))
    existing_script = script(f"acme_{BATCH_ID}_8", period="202301")
    run = make_run(spark, tmp_path, landing_files=files, scripts=[existing_script])
    inserted_df = ingest.ingest_transcripts(run)
    assert values(
        inserted_df, "customer_text", "account_id", "created_at", "period"
    ) == [("a", "-1", NOW, "202402")]
    assert ingest.ingest_transcripts(make_next_day_run(run)).count() == 0
    assert_same_rows(run.read("scripts"), [existing_script, *collect_rows(inserted_df)])


def test_ingestion_supports_custom_phrases_key(spark, tmp_path):
    body = make_transcript_json("Hi.").replace(
        "combinedRecognizedPhrases", "all phrases"
    )
    run = make_run(spark, tmp_path, landing_files=[landed(f"{BATCH}/7.wav.json", body)])
    assert values(
        ingest.ingest_transcripts(run, phrases_key="all phrases"), "customer_text"
    ) == ["Hi."]


def test_run_filters_by_account(spark, tmp_path):
    files = [
        landed(f"{BATCH}/7.wav.json", make_transcript_json(), account_name=name)
        for name in ("ACME", "other")
    ]
    run = make_run(
        spark,
        tmp_path,
        landing_files=files,
        accounts=[account(), account("B", "other")],
    )
    assert values(
        ingest.ingest_transcripts(make_next_day_run(run, accounts=" Acme")),
        "account_id",
    ) == ["A"]
    with pytest.raises(ValueError, match="nobody"):
        make_next_day_run(run, accounts="acme,nobody")


def test_run_filters_by_period(spark, tmp_path):
    december_fields = {"period": "202312", "created_at": EARLIER - timedelta(days=30)}
    scripts = [
        script("december", **december_fields),
        script("january"),
        script("superseded", **december_fields),
        script("superseded"),
    ]
    calls = [call("waiting")]
    run = make_next_day_run(
        make_run(
            spark,
            tmp_path,
            scripts=scripts,
            redacted_calls=calls,
            **make_small_rubric(),
        ),
        periods=["202312"],
    )
    assert values(redact.redact_pending_scripts(run), "script_id") == ["december"]
    assert set(values(evaluate.build_pending_requests(run), "script_id")) == {
        "december"
    }


def test_require_settings_limits_stage_to_enabled_accounts(spark, tmp_path):
    files = [
        landed(f"{BATCH}/7.wav.json", make_transcript_json(), account_name=name)
        for name in ("ACME", "other", "unknown")
    ]
    accounts = [
        account(**{Stage.INGEST: {}}),
        account("B", "other", **{Stage.ARCHIVE: {}}),
    ]
    run = make_next_day_run(
        make_run(spark, tmp_path, landing_files=files, accounts=accounts),
        require_settings=True,
    )
    assert values(ingest.ingest_transcripts(run), "account_id") == ["A"]
    assert archive.archive_transcripts(run).files.count() == 0
    assert run.warehouse["landing_files"].version().number == 0


def test_ingestion_flags_invalid_json_and_non_string_call_text(spark, tmp_path):
    non_string_body = make_transcript_json(customer={"a": 1})
    bodies = [
        make_transcript_json() + ',{"end":{}}',
        make_transcript_json() + ',{"end":{}}]}',
        non_string_body,
        non_string_body.replace("[", "[7, "),
        make_transcript_json(5),
    ]
    run = make_run(
        spark,
        tmp_path,
        landing_files=[
            landed(f"{BATCH}/{i}.json", body) for i, body in enumerate(bodies)
        ],
    )
    assert [
        row[1:]
        for row in values(
            ingest.ingest_transcripts(run), "audio_id", "customer_text", "details"
        )
    ] == [
        *[(None, "Invalid JSON")] * 2,
        *[(None, "Json is not in expected format")] * 3,
    ]


def test_failed_transcriptions_can_be_retried(spark, tmp_path):
    run = make_run(spark, tmp_path, landing_files=[recording("1.wav")])
    transcriber = Transcriber(header_recognizer)
    assert values(
        ingest.transcribe_recordings(run, Transcriber(lambda *_: None)), "status"
    ) == ["Failed"]
    assert (
        ingest.transcribe_recordings(make_next_day_run(run), transcriber).count() == 0
    )
    assert values(
        ingest.transcribe_recordings(
            make_next_day_run(run), transcriber, retry_failed=True
        ),
        "status",
    ) == ["Succeeded"]
    assert (
        ingest.transcribe_recordings(
            make_next_day_run(run), transcriber, retry_failed=True
        ).count()
        == 0
    )


def test_recordings_are_transcribed_once_and_ingested(spark, tmp_path):
    run = make_run(
        spark,
        tmp_path,
        landing_files=[
            recording("a/1.wav"),
            recording("a/2.wav", None),
            recording("ab/3.wav"),
        ],
    )
    transcriber = Transcriber(header_recognizer, locale="de-DE")
    first_batch_df = ingest.transcribe_recordings(run, transcriber, path="a")
    assert values(first_batch_df, "path", "status") == [
        ("a/1.wav", "Succeeded"),
        ("a/2.wav", "Failed"),
    ]
    assert values(ingest.transcribe_recordings(run, transcriber), "path") == [
        "ab/3.wav"
    ]
    for _ in range(2):
        ingest.land_transcripts(run)
    assert run.files.waiting("transcripts").count() == 3
    assert values(
        ingest.ingest_transcripts(run), "audio_id", "agent_text", "details"
    ) == [
        ("1", "Speech in de-DE", None),
        ("2", None, "The recording is not a WAV file"),
        ("3", "Speech in de-DE", None),
    ]


def test_archive_audio_does_not_overwrite_a_different_recording(spark, tmp_path):
    archived_file = recording("8.wav", b"other") | {
        "destination": "8.wav",
        "n_bytes": 5,
    }
    files = [recording(name) for name in ("7.wav", "8.wav", "77.wav")]
    run = make_run(
        spark,
        tmp_path,
        landing_files=files,
        scripts=[script(), script("s2", audio_id="8")],
        archived_files=[archived_file],
    )
    assert values(archive.archive_audio(run), "path") == ["7.wav"]
    assert values(run.read("landing_files"), "path") == ["77.wav", "8.wav"]
    assert values(run.read("archived_files"), "destination", "content") == [
        ("7.wav", WAV),
        ("8.wav", b"other"),
    ]
    assert values(run.read("scripts"), "audio_id", "is_audio_archived") == [
        ("7", True),
        ("8", False),
    ]
    assert archive.archive_audio(make_next_day_run(run)).count() == 0


def test_archive_audio_keeps_source_when_copy_is_corrupt(spark, tmp_path, monkeypatch):
    run = make_run(
        spark, tmp_path, landing_files=[recording("7.wav")], scripts=[script()]
    )
    original_writing = Table.writing
    monkeypatch.setattr(
        Table,
        "writing",
        lambda table, df: original_writing(
            table, df.withColumn("content", F.lit(b"cut"))
        ),
    )
    with pytest.raises(OSError, match="differs"):
        archive.archive_audio(run)
    assert (
        values(run.read("landing_files"), "content") == [WAV]
        and run.read("archived_files").count() == 0
    )


def test_archive_audio_supports_substring_matching(spark, tmp_path):
    run = make_run(
        spark,
        tmp_path,
        landing_files=[recording("copy of 7.wav"), recording("8.wav")],
        scripts=[script()],
    )
    assert values(
        archive.archive_audio(run, match_substring=True), "path", "audio_id"
    ) == [("copy of 7.wav", "7")]
    assert values(run.read("scripts"), "is_audio_archived") == [True]


def test_archive_audio_raises_on_missing_locations(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        archive.archive_audio(make_run(spark, tmp_path, scripts=[script()]))


def test_batch_is_not_marked_archived_if_any_file_fails(spark, tmp_path):
    files = [landed(f"{BATCH}/{path}") for path in ("a/7.json", "b/7.json", "8.json")]
    run = make_run(
        spark,
        tmp_path,
        landing_files=files,
        scripts=[script(), script("s2", batch_id="f" * 32)],
    )
    batches_df = archive.archive_transcripts(run).batches
    assert values(batches_df, "batch_id", "batch_status") == [
        (BATCH_ID, "Failed"),
        ("f" * 32, ""),
    ]
    assert values(run.read("archived_files"), "destination") == [
        f"20240201/{BATCH}/8.json"
    ]
    assert values(run.read("audit_log"), "status") == ["Failed", "Failed", "Succeeded"]
    assert values(run.read("scripts"), "is_transcript_archived") == [False, False]


def test_redaction_retries_only_incomplete_calls_and_optionally_keeps_pii_values(
    spark, tmp_path
):
    run = make_run(spark, tmp_path, scripts=[script(), script("s2", agent_text=None)])
    redact.redact_pending_scripts(run)
    assert values(
        redact.redact_pending_scripts(make_next_day_run(run), keep_values=True),
        "script_id",
    ) == ["s2"]
    pii_by_script = {
        row["script_id"]: values(row["findings"], "value")
        for row in collect_rows(run.read("pii_trail"))
    }
    assert pii_by_script == {"s1": [None], "s2": ["1234"]}


def test_repair_resets_only_calls_with_pii_leaks(spark, tmp_path):
    clean_call = call("clean", is_evaluated=True)
    leaking_call = call("leaking", is_evaluated=True, agent_text="<PERSON>, Ana")
    run = make_run(
        spark,
        tmp_path,
        redacted_calls=[clean_call, leaking_call],
        **make_small_rubric(),
    )
    redact.repair_redacted_calls(run)
    repaired_call = leaking_call | {
        "agent_text": "<PERSON>, <PERSON>",
        "is_evaluated": False,
        "redacted_at": NOW,
    }
    assert_same_rows(run.read("redacted_calls"), [clean_call, repaired_call])
    assert redact.repair_redacted_calls(run).count() == 0


def test_requests_are_exported_per_account_with_their_instructions(spark, tmp_path):
    evaluate.export_evaluation_requests(
        make_run(spark, tmp_path, redacted_calls=[call()], **make_small_rubric()),
        f"{tmp_path}/out",
    )
    requests = [
        json.loads(line)
        for file in tmp_path.glob("out/account=A/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {request["call_text"]: request["questions"][-1] for request in requests} == {
        "Hello.": {"tag": "hello", "instruction": "Was it said?"},
        "Thanks.": {"tag": "thanks", "instruction": "Was it said?"},
    }


def test_valid_retry_supersedes_invalid_and_late_arriving_responses(spark, tmp_path):
    invalid_response = response("r1", {"hello": "Yes", "unknown": "No"}, minute=1)
    run = make_run(
        spark,
        tmp_path,
        model_responses=[invalid_response],
        redacted_calls=[call()],
        **make_small_rubric(),
    )

    def process_responses(*responses):
        run.warehouse["model_responses"].append(
            make_df(spark, "model_responses", responses)
        )
        return verdicts.store_verdicts(run)

    verdicts.store_verdicts(run)
    [initial_verdict] = collect_rows(run.read("verdicts"))
    assert (
        initial_verdict["status"],
        initial_verdict["tag_id"],
        initial_verdict["period"],
    ) == ("Yes", 1, "202401")
    assert values(run.read("quarantine"), "payload") == [invalid_response["payload"]]
    assert values(run.read("redacted_calls"), "is_evaluated") == [False]

    process_responses(response("r2", {"hello": "No"}, minute=2))
    process_responses(response("r0", {"hello": "Stale"}), invalid_response)
    assert collect_rows(run.read("verdicts")) == [initial_verdict | {"status": "No"}]
    stored_responses = values(
        run.read("responses"),
        "response_id",
        "last_response_id",
        "n_deliveries",
        "is_split",
    )
    assert stored_responses == [("r0", "r2", 3, True)]
    assert values(run.read("redacted_calls"), "is_evaluated") == [True]
    assert process_responses().count() == 0


def test_quarantined_responses_can_be_retried_after_rubric_fix(spark, tmp_path):
    run = make_run(
        spark,
        tmp_path,
        model_responses=[response()],
        **make_small_rubric() | {"scenarios": []},
    )
    assert verdicts.store_verdicts(run).count() == 0
    run.warehouse["scenarios"].append(make_df(spark, "scenarios", [make_scenario()]))
    assert verdicts.store_verdicts(run, retry_quarantined=True).count() == 1
    assert run.read("quarantine").count() == 0


def test_upsert_responses_is_idempotent_on_batch_replay(spark, tmp_path):
    run = make_run(spark, tmp_path, **make_small_rubric())
    batches = [
        make_df(spark, "model_responses", [response(f"r{minute}", minute=minute)])
        for minute in (1, 2)
    ]
    for batch_df in batches:
        verdicts.upsert_responses(run, batch_df)
    before_replay = collect_rows(run.read("responses"))
    verdicts.upsert_responses(run, batches[0])
    assert collect_rows(run.read("responses")) == before_replay and values(
        before_replay, "n_deliveries"
    ) == [2]


def test_only_stale_calls_are_requeued(spark, tmp_path):
    calls = [call(name, is_evaluated=True) for name in ("fresh", "stale")]
    run = make_run(
        spark,
        tmp_path,
        redacted_calls=calls,
        verdicts=[verdict("fresh"), verdict("stale", prompt_id=9)],
        **make_small_rubric(),
    )
    verdicts.requeue_stale_calls(run)
    assert_same_rows(run.read("redacted_calls"), [calls[0], call("stale")])


def test_retrying_interrupted_upload_does_not_duplicate_scenarios(
    spark, tmp_path, monkeypatch
):
    scenario_tags = [("11", "Closing"), ("10", "Hold"), ("12", " HELLO"), ("x", "bad")]
    upload_rows = [
        {"upload_file": "f", "row_no": row_no, "scenario_id": scenario_id, "tag": tag}
        for row_no, (scenario_id, tag) in enumerate(scenario_tags)
    ]
    run = make_run(spark, tmp_path, **make_small_rubric())
    uploads_df = make_df(spark, "rubric_uploads", upload_rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", stop)
        rubric.upload_rubric(run, uploads_df)
    result = rubric.upload_rubric(make_next_day_run(run), uploads_df)
    assert values(result.rows, "reason") == [
        None,
        None,
        "Cannot read scenario_id",
        "The tag is already registered",
    ]
    assert [(row["tag_id"], row["tag"]) for row in collect_rows(result.latest_tags)][
        :2
    ] == [(5, "closing"), (4, "hold")]
    assert "added" not in values(
        rubric.upload_rubric(make_next_day_run(run), uploads_df).rows, "outcome"
    )
    assert values(
        run.read("scenarios").filter("scenario_id > 3"), "tag", "updated_at"
    ) == [("closing", NOW), ("hold", NOW)]


def test_prompt_file_is_registered_once_after_interrupted_move(
    spark, tmp_path, monkeypatch
):
    texts = {
        "a": "{'Hello': 'Was it said?',}",
        "b": '"hello": "Again?"',
        "c": '"goodbye": "' + "word " * 9999 + 'more"',
    }
    files = [
        landed(f"Agent_prompts_source/{name}.txt", text, "prompts")
        for name, text in texts.items()
    ]
    run = make_run(
        spark,
        tmp_path,
        landing_files=files,
        **make_small_rubric() | {"prompts": [make_prompt(4, is_enabled=False)]},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PackedFiles, "move", stop)
        rubric.register_prompts(run)
    assert values(rubric.register_prompts(run), "outcome", "prompt_id") == [
        ("accepted", 5),
        ("conflict", None),
        ("too_long", None),
    ]
    assert values(run.read("prompts").filter("is_enabled"), "prompt_text") == [
        texts["a"]
    ]
    assert values(run.read("archived_files"), "destination") == [
        "Agent_prompts_archive/20240201/a.txt"
    ]
    assert values(run.read("audit_log"), "component_id", "status") == [
        (5, "Succeeded"),
        (6, "Failed"),
        (6, "Failed"),
        (6, "Succeeded"),
    ]


def test_archive_preserves_subfolders_for_prompt_files_with_same_name(spark, tmp_path):
    files = [
        landed(
            f"agent_prompts_source/{folder}/a.txt",
            f'"{tag}": "Was it said?"',
            "prompts",
        )
        for folder, tag in [("opening", "hello"), ("closing/new", "goodbye")]
    ]
    run = make_run(
        spark, tmp_path, landing_files=files, **make_small_rubric() | {"prompts": []}
    )
    expected_paths = [
        "agent_prompts_archive/20240201/closing/new/a.txt",
        "agent_prompts_archive/20240201/opening/a.txt",
    ]
    assert values(rubric.register_prompts(run), "archive_path") == expected_paths
    assert values(run.read("archived_files"), "destination") == expected_paths
    assert run.files.waiting("prompts").isEmpty()


def test_chained_prompt_conflicts_are_resolved_over_multiple_steps(spark):
    prompt_files = [
        (f"{n}.txt", "acme", "A", "agent", None, False, [f"tag {n}", f"tag {n + 1}"])
        for n in range(6)
    ]
    schema = """path string, account_name string, account_id string, verification_type string, fault string,
                 is_asked boolean, tags array<string>"""
    resolved_df = resolve_conflicts_sequentially(
        spark.createDataFrame(prompt_files, schema), files_per_step=2
    )
    assert values(resolved_df, "path", "blocked_by") == [
        (f"{n}.txt", f"{n - 1}.txt" if n % 2 else None) for n in range(6)
    ]


def test_republishing_report_inserts_rows_only_for_changed_verdicts(
    spark, tmp_path, monkeypatch
):
    sort_input_columns = set()
    monkeypatch.setattr(
        "callaudit.operators.report.with_serial",
        lambda df, *args: sort_input_columns.update(df.columns)
        or with_serial(df, *args),
    )
    tables = make_small_rubric()
    tables["accounts"].append(account("B", "other"))
    tables["scenarios"].append(make_scenario(account_id="B"))
    verdict_rows = [
        verdict(),
        verdict(tag="goodbye", scenario_id=2),
        verdict("s2", account_id="B"),
    ]
    run = make_run(
        spark,
        tmp_path,
        verdicts=verdict_rows,
        redacted_calls=[call(), call("s2")],
        **tables,
    )
    report.publish_report(run)
    run.warehouse["verdicts"].replace(
        make_df(spark, "verdicts", [verdict(status="No"), *verdict_rows[1:]])
    )
    second_run = make_next_day_run(run, accounts="acme")
    report.publish_report(second_run)
    assert values(
        run.read("report"), "account_name", "tag", "status", "executed_at"
    ) == [
        ("acme", "goodbye", "Yes", second_run.time),
        ("acme", "hello", "No", second_run.time),
        ("acme", "hello", "Yes", NOW),
        ("other", "hello", "Yes", NOW),
    ]
    assert values(run.read("report"), "serial_no", "script_id") == [
        (1, "s1"),
        (2, "s1"),
        (3, "s1"),
        (4, "s2"),
    ]
    assert sort_input_columns and not sort_input_columns & set(QUESTION_COLUMNS)


def test_export_report_writes_rows_in_serial_order(spark, tmp_path, many_tasks):
    summaries = sorted(
        [
            "",
            ' a "b", c ',
            "line\r\nbreak\n",
            "\r",
            "back\\slash",
            "#é😀",
            *map(str, range(40)),
        ]
    )
    run = make_run(
        spark,
        tmp_path,
        verdicts=[verdict(summary=text) for text in summaries],
        redacted_calls=[call()],
        **make_small_rubric(),
    )
    exported_df = report.export_report(run, f"{tmp_path}/out")
    files, rows = sorted(tmp_path.glob("out/*.csv")), []
    for file in files:
        with file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert len(files) > 1
    assert [(int(row["serial_no"]), row["summary"]) for row in rows] == list(
        enumerate(summaries, 1)
    )
    assert values(exported_df, "summary", "category") == [
        (text, None) for text in summaries
    ]


def test_audit_log_normalizes_and_deduplicates_outcomes(spark, tmp_path):
    base_outcome = {
        "item_id": "s1",
        "account_name": "ACME",
        "component_name": "archive",
        "file_name": "f",
        "status": "Failed",
        "logged_at": EARLIER,
    }
    overrides = [
        {"details": "It's"},
        {"details": "It's"},
        {"details": "its"},
        {"details": ""},
        {},
        {"component_name": " Audio", "account_name": "x"},
    ]
    run = make_run(
        spark,
        tmp_path,
        step_outcomes=[base_outcome | override for override in overrides],
        **make_small_rubric(),
    )
    for _ in range(2):
        maintenance.write_audit_log(run.warehouse, run.read("step_outcomes"))
    log_entries = values(run.read("audit_log"), "account_id", "component_id", "details")
    assert log_entries == [
        ("-1", -1, None),
        ("A", 4, None),
        ("A", 4, ""),
        ("A", 4, "its"),
        ("A", 4, "its"),
    ]
    assert len(set(values(run.read("audit_log"), "log_id"))) == 5


def test_migration_merges_monthly_tables_and_casts_columns(spark, tmp_path):
    schema = "script_id string, details string, is_error string, is_unauthenticated string, created_at string"
    for table_name, row in {
        "scripts_122023": ("NA", "old", "True", "True", "2023-12-31 23:59:59"),
        "scripts_012024": ("NA", "NA", "False", "NA", "2024-01-10 00:00:00.000001"),
        "scripts_backup": ("other", "NA", "False", "NA", "2024-01-10 00:00:00"),
    }.items():
        spark.createDataFrame([row], schema).write.parquet(
            f"{tmp_path}/old/{table_name}"
        )
    migrated_df = maintenance.migrate_monthly_scripts(
        make_run(spark, tmp_path).warehouse, f"{tmp_path}/old"
    )
    columns = [
        "script_id",
        "details",
        "is_error",
        "is_unauthenticated",
        "created_at",
        "period",
        "n_copies",
    ]
    assert values(migrated_df, *columns) == [
        ("NA", None, False, None, EARLIER + timedelta(microseconds=1), "202312", 2)
    ]
