"""End-to-end CLI tests on synthetic files, from an empty warehouse to an exported report."""

import csv

from callaudit.cli import main
from callaudit.queries.catalog import all_queries
from tests.made_up import (
    BATCH,
    WAV,
    account,
    make_transcript_json,
    write_files,
    write_tables,
)


def test_fresh_install_runs_from_rubric_upload_to_report(spark, tmp_path):
    write_files(
        tmp_path / "landing",
        {
            "acme/prompts/agent_prompts_source/greeting.txt": b'"Hello": "Did the agent say hello?"',
            f"acme/transcripts/{BATCH}/7.wav.json": make_transcript_json().encode(),
            "acme/audio/7.wav": WAV,
        },
    )
    write_files(tmp_path / "archive", {})
    write_files(
        tmp_path / "sheets",
        {
            "rubric.json": b"""
        {"scenario_id": 1, "account_id": "A", "tag": "Hello", "verification_type": "agent", "is_unauth_tag": "no"}
    """.strip()
        },
    )
    seed_folder = write_tables(tmp_path / "seed", accounts=[account()])
    path_args = [
        "--warehouse",
        f"{tmp_path}/tables",
        "--seed",
        seed_folder,
        "--folders",
        f"{tmp_path}/landing",
        f"{tmp_path}/archive",
    ]

    assert (
        main(["upload-rubric", f"{tmp_path}/sheets", "--format", "json", *path_args])
        == 0
    )
    assert main(["register-prompts", *path_args]) == 0
    assert (
        main(
            [
                "audit",
                "--evaluator",
                "callaudit.models.stand_ins:keyword_evaluator",
                *path_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "report",
                "--accounts",
                "ACME",
                "--export",
                f"{tmp_path}/report",
                *path_args,
            ]
        )
        == 0
    )

    rows = [
        row
        for file in tmp_path.glob("report/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["serial_no"], row["tag"], row["status"]) for row in rows] == [
        ("1", "hello", "Yes")
    ]
    archived = sorted(
        file.name for file in tmp_path.glob("archive/**/*") if file.is_file()
    )
    assert archived == ["7.wav", "7.wav.json", "greeting.txt"]

    assert main(["released-files", f"{tmp_path}/released", *path_args]) == 0
    released = [
        line
        for file in tmp_path.glob("released/*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(released) == sorted(
        str(file) for file in tmp_path.glob("landing/**/*") if file.is_file()
    )


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert all(query.__doc__ for query in all_queries().values())
