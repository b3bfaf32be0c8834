"""Tests that the audit respects per-account stage settings, using synthetic calls."""

from collections import Counter
from datetime import timedelta

from callaudit.models.stand_ins import keyword_evaluator
from callaudit.operators.accounts import get_stage_statuses
from callaudit.plans.audit import audit_calls, stage_report
from callaudit.plans.run import Run
from callaudit.queries.evaluation import run_enabled_stages
from tests.brute_force import audit
from tests.brute_force.basics import (
    get_latest_rows,
    distinct,
    resolve_account_id,
    find_stage_entry,
)
from tests.brute_force.privacy import filter_pending_redaction
from tests.helpers import group_rows, values
from tests.made_up import (
    BATCH,
    EARLIER,
    NOW,
    account,
    call,
    make_transcript_json,
    make_df,
    landed,
    recording,
    make_run,
    script,
    make_small_rubric,
)

TABLES = "sf0.01"
STAGES = [
    "Transcript",
    "Audio Archive",
    "PII transcript",
    "Archive",
    "Promptsresults table insert",
]


def make_account_with_stages(account_id, name, stages):
    return account(account_id, name, **{stage: {} for stage in stages})


def get_stage_values_by_account(report, column):
    rows_by_account = group_rows(
        values(report, "account_id", "stage_no", column), lambda row: row[0]
    )
    return {
        account_id: [value for *_, value in stages]
        for account_id, stages in rows_by_account.items()
    }


def test_account_stops_at_first_disabled_or_unconfigured_stage(spark):
    last_stage_disabled = make_account_with_stages("C", "c", STAGES)
    last_stage_disabled["settings"][4]["is_enabled"] = None
    accounts = make_df(
        spark,
        "accounts",
        [
            make_account_with_stages("A", "a", STAGES) | {"is_enabled": False},
            make_account_with_stages(
                "B", "b", [STAGES[0], "audio archive", *STAGES[2:]]
            ),
            last_stage_disabled,
            account("D", None) | {"settings": None},
        ],
    )
    assert get_stage_values_by_account(get_stage_statuses(accounts), "status") == {
        "A": ["ran"] * 5,
        "B": ["ran", "disabled"] + ["not_started"] * 3,
        "C": ["ran"] * 4 + ["disabled"],
        "D": ["disabled"] + ["not_started"] * 4,
    }
    assert set(
        values(get_stage_statuses(accounts, require_settings=False), "status")
    ) == {"ran"}


def test_items_excluded_by_settings_or_periods_are_processed_in_later_run(
    spark, tmp_path
):
    files = [
        file | {"account_name": name}
        for name in ("acme", "ACME", "bolt", "unknown")
        for file in (
            landed(f"{BATCH}/1.wav.json", make_transcript_json()),
            recording("1.wav"),
        )
    ]
    december_columns = {"period": "202312", "batch_id": None}
    seed_run = make_run(
        spark,
        tmp_path,
        **make_small_rubric()
        | {
            "accounts": [
                make_account_with_stages("A", "acme", STAGES),
                make_account_with_stages("B", "bolt", STAGES[:1] + STAGES[2:]),
            ],
            "landing_files": [
                *files,
                landed(f"{BATCH}/2.wav.json", "{cut"),
                recording("7.wav"),
            ],
            "scripts": [
                script("old", **december_columns),
                script("restated", batch_id=None),
                script(
                    "restated",
                    created_at=EARLIER + timedelta(days=1),
                    **december_columns,
                ),
                script("one-sided", agent_text=None, batch_id=None, audio_id="9"),
            ],
            "redacted_calls": [call("waiting"), call("long waiting", period="202312")],
        },
    )
    run = Run(
        seed_run.warehouse, NOW, periods=["202401", "202402"], require_settings=True
    )
    report = stage_report(run, audit_calls(run, keyword_evaluator))
    assert get_stage_values_by_account(report, "n_done") == {
        "A": [3, 2, 2, 3, 9],
        "B": [1, 0, 0, 0, 0],
    }

    all_enabled = [
        make_account_with_stages("A", "acme", STAGES),
        make_account_with_stages("B", "bolt", STAGES),
    ]
    run.warehouse["accounts"].replace(make_df(spark, "accounts", all_enabled))
    run = Run(run.warehouse, NOW + timedelta(hours=1), require_settings=True)
    report = stage_report(run, audit_calls(run, keyword_evaluator))
    assert get_stage_values_by_account(report, "n_done") == {
        "A": [0, 1, 2, 0, 9],
        "B": [0, 1, 1, 1, 0],
    }
    assert values(run.read("landing_files"), "account_name") == ["unknown"] * 2


def test_stage_counts_match_reference_implementation(spark, snapshot):
    accounts = {row["account_id"]: row for row in snapshot["accounts"]}

    def reaches_stage(account_id, stage_no):
        return all(
            find_stage_entry(accounts.get(account_id), stage)
            for stage in STAGES[:stage_no]
        )

    def filter_recent_periods(rows):
        return [row for row in rows if row["period"] in ("202401", "202402")]

    ingest_defaults = dict(
        period="202402",
        is_redacted=False,
        is_audio_archived=False,
        is_transcript_archived=False,
    )
    new_scripts = [
        row | ingest_defaults
        for row in audit.ingest(snapshot)
        if reaches_stage(row["account_id"], 1)
    ]
    scripts = (
        filter_recent_periods(
            get_latest_rows(snapshot["scripts"], "created_at").values()
        )
        + new_scripts
    )
    scripts_by_account = group_rows(scripts, lambda row: row["account_name"].lower())

    def should_archive(file, row):
        if file["container"] == "audio":
            stem = file["path"].split("/")[-1].split(".")[0]
            return (
                not row["is_error"]
                and not row["is_audio_archived"]
                and row["audio_id"] == stem
            )
        batch_id = (row["batch_id"] or "").lower()
        batch_uuid = "-".join(
            [
                batch_id[:8],
                batch_id[8:12],
                batch_id[12:16],
                batch_id[16:20],
                batch_id[20:],
            ]
        )
        return (
            not row["is_transcript_archived"]
            and len(batch_id) == 32
            and batch_uuid in file["path"]
        )

    files_to_archive = group_rows(
        [
            file
            | {
                "account_id": resolve_account_id(
                    file["account_name"], snapshot["accounts"]
                ),
                "parts": file["path"].split("/"),
            }
            for file in distinct(snapshot["landing_files"])
            if any(
                should_archive(file, row)
                for row in scripts_by_account[file["account_name"].lower()]
            )
        ],
        lambda file: file["container"],
    )
    files_by_destination = group_rows(
        files_to_archive["transcripts"],
        lambda file: (file["account_name"], file["parts"][0], file["parts"][-1]),
    )

    calls = get_latest_rows(snapshot["redacted_calls"], "redacted_at")
    redacted = []
    for row in filter_pending_redaction(
        [row for row in scripts if reaches_stage(row["account_id"], 3)]
    ):
        has_both_sides = None not in (row["agent_text"], row["customer_text"])
        calls[row["script_id"]] = call(
            row["script_id"],
            account_id=row["account_id"],
            is_agent_redacted=has_both_sides,
        )
        redacted += [row] * has_both_sides
    verdicts = audit.verdicts(
        audit.awaiting_evaluation(filter_recent_periods(calls.values())), snapshot
    )

    stage_outputs = [
        new_scripts,
        files_to_archive["audio"],
        redacted,
        [files[0] for files in files_by_destination.values() if len(files) == 1],
        verdicts,
    ]
    counts = Counter(
        (row["account_id"], stage_no)
        for stage_no, rows in enumerate(stage_outputs, 1)
        for row in rows
    )
    assert get_stage_values_by_account(
        run_enabled_stages(spark, snapshot.folder), "n_done"
    ) == {
        account_id: [
            counts[account_id, stage_no] * reaches_stage(account_id, stage_no)
            for stage_no in range(1, 6)
        ]
        for account_id in accounts
    }
