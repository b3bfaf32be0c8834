"""File I/O tests on the local filesystem. All file contents, including malformed ones, are synthetic."""

import csv
import json
import threading

import pytest
from pyarrow import fs

from callaudit.plans.archive import archive_audio
from callaudit.plans.ingest import ingest_transcripts
from callaudit.plans.run import Run
from callaudit.schemas import SCENARIO_COLUMNS
from callaudit.sources.file_tree import FileTree, _copy_file, list_files
from callaudit.sources.sheets import read_rubric_sheets
from tests.helpers import values
from tests.made_up import (
    BATCH,
    NOW,
    WAV,
    make_transcript_json,
    make_df,
    landed,
    make_run,
    make_scenario,
    script,
    write_files,
    write_tables,
)


def read_files(root):
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


def make_file_tree_run(spark, folder, **tables):
    warehouse = make_run(spark, folder, **tables).warehouse
    return Run(
        warehouse, NOW, FileTree(warehouse, f"{folder}/landing", f"{folder}/archive")
    )


def test_every_transcript_file_is_ingested_as_a_script(spark, tmp_path):
    write_files(
        tmp_path / "landing",
        {
            f"a b/transcripts/inbox/{BATCH}/deep/_é 1%.wav.json": make_transcript_json().encode(
                "utf-8-sig"
            ),
            f"a b/transcripts/{BATCH}/empty.wav.json": b"",
            f"a b/transcripts/{BATCH}/binary.wav.json": b"\xff\xfe",
            f"a b/transcripts/{BATCH}/notes.log": b"done",
            "acme/transcripts/loose.wav.json": make_transcript_json().encode(),
            "quiet/audio/1.wav": WAV,
        },
    )
    scripts = ingest_transcripts(make_file_tree_run(spark, tmp_path))
    assert values(scripts, "account_name", "audio_id", "details") == [
        ("a b", "_é 1%", None),
        ("a b", "binary", "Invalid JSON"),
        ("a b", "empty", "Invalid JSON"),
        ("acme", "loose", "Batch id not found"),
    ]


def test_recordings_are_copied_and_released_but_never_deleted_or_overwritten(
    spark, tmp_path
):
    landing_files = {
        "acme/audio/x/1.wav": WAV,
        "acme/audio/2.wav.gz": b"",
        "acme/audio/3.wav": WAV,
        "acme/audio/4.wav": WAV,
    }
    already_archived = {
        "acme/audio/3.wav": WAV,
        "acme/audio/4.wav": b"another recording",
    }
    write_files(tmp_path / "landing", landing_files)
    run = make_file_tree_run(
        spark, tmp_path, scripts=[script(name, audio_id=name) for name in "1234"]
    )
    with pytest.raises(FileNotFoundError, match="archive"):
        archive_audio(run)

    write_files(tmp_path / "archive", already_archived)
    assert values(archive_audio(run), "audio_id", "n_bytes") == [
        ("1", 44),
        ("2", 0),
        ("3", 44),
    ]
    assert (
        read_files(tmp_path / "archive") == landing_files | already_archived
        and read_files(tmp_path / "landing") == landing_files
    )
    assert values(run.files.waiting("audio"), "path") == ["4.wav"]
    assert values(run.files.released("audio"), "path") == [
        "2.wav.gz",
        "3.wav",
        "x/1.wav",
    ]
    assert values(run.read("scripts").filter("is_audio_archived"), "audio_id") == [
        "1",
        "2",
        "3",
    ]


def test_large_recording_is_fully_copied_without_spawning_threads(
    tmp_path, monkeypatch
):
    landing_files = {"acme/audio/1.wav": WAV * 100_000}
    started_threads = []
    original_start = threading.Thread.start
    write_files(tmp_path / "landing", landing_files)
    write_files(tmp_path / "archive", {})
    monkeypatch.setattr(
        threading.Thread,
        "start",
        lambda thread: started_threads.append(thread) or original_start(thread),
    )
    filesystems = [
        fs.SubTreeFileSystem(str(tmp_path / name), fs.LocalFileSystem())
        for name in ("landing", "archive")
    ]
    move = {
        "account_name": "acme",
        "container": "audio",
        "path": "1.wav",
        "destination": "1.wav",
    }
    assert list(_copy_file(move, *filesystems)) == [{"n_bytes": 4_400_000}]
    assert read_files(tmp_path / "archive") == landing_files and not started_threads


def test_batch_folders_under_one_inbox_are_listed_in_parallel(spark, tmp_path):
    write_files(
        tmp_path, {f"acme/transcripts/inbox/batch {i}/1.json": b"{}" for i in range(50)}
    )
    partition_ids = values(
        list_files(spark, str(tmp_path), "transcripts").selectExpr(
            "spark_partition_id() AS task"
        ),
        "task",
    )
    assert len(partition_ids) == 50 and len(set(partition_ids)) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_added_files_are_listed(spark, tmp_path):
    write_files(tmp_path / "landing", {})
    file_tree = make_file_tree_run(spark, tmp_path).files
    assert file_tree.waiting("transcripts").count() == 0
    file_tree.add(make_df(spark, "landing_files", [landed("a/1.json", "é")]))
    assert values(
        file_tree.load(file_tree.waiting("transcripts"), "transcripts"), "path", "body"
    ) == [("a/1.json", "é")]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_sheet_reader_preserves_cell_values_and_row_order(spark, tmp_path, file_format):
    questions = [' "Quoted", with\na break ', "back\\slash", "third"]
    for name in "ab":
        with (tmp_path / f"{name}.{file_format}").open("w", newline="") as file:
            rows = [
                {"scenario_id": 7, "tag": name, "question": question}
                for question in questions
            ]
            if file_format == "json":
                file.writelines(json.dumps(row) + "\n" for row in rows)
            else:
                writer = csv.DictWriter(file, SCENARIO_COLUMNS)
                writer.writeheader()
                writer.writerows(rows)
    actual = values(
        read_rubric_sheets(spark, str(tmp_path), file_format),
        "tag",
        "row_no",
        "scenario_id",
        "question",
    )
    assert actual == [
        (name, row_no, "7", question)
        for name in "ab"
        for row_no, question in enumerate(questions, 1)
    ]


def test_typed_parquet_sheets_are_read_as_strings(spark, tmp_path):
    sheets = read_rubric_sheets(
        spark, write_tables(tmp_path, scenarios=[make_scenario()]), "parquet"
    )
    assert values(sheets, "row_no", "scenario_id", "is_enabled") == [(1, "1", "true")]


def test_sheet_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "askew.csv").write_text(",".join(reversed(SCENARIO_COLUMNS)) + "\n1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_rubric_sheets(spark, str(tmp_path))
