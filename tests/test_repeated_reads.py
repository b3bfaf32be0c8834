"""Test that jobs avoid redundant scans of large tables. All calls, answers and files are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from callaudit.plans import audit
from callaudit.plans.open_scripts import OpenScripts
from callaudit.plans.redact import draft_redacted_calls
from callaudit.plans.verdicts import upsert_verdicts
from tests.helpers import assert_same_rows, values
from tests.made_up import (
    EARLIER,
    NOW,
    make_df,
    make_prompt,
    make_run,
    make_scenario,
    script,
    verdict,
)


class FileScanRecorder(list):
    """Record the root paths of each file scan in a physical plan."""

    def note(self, df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                self.append(leaf.relation().location().rootPaths().mkString(" "))

    def of(self, table):
        return sum(
            f"/{table}.parquet" in paths or f"/{table}/load=" in paths for paths in self
        )


@pytest.fixture
def scans(spark, monkeypatch):
    recorder = FileScanRecorder()
    dataframe_cls = type(spark.range(0))

    def with_scan_recording(action):
        def wrapper(target, *args, **kwargs):
            recorder.note(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    for cls, name in [
        (DataFrameWriter, "parquet"),
        (dataframe_cls, "checkpoint"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "toArrow"),
    ]:
        monkeypatch.setattr(cls, name, with_scan_recording(getattr(cls, name)))
    return recorder


def test_progress_counts_prompted_and_unprompted_verdicts_in_one_scan(
    spark, tmp_path, scans
):
    prompted = [(scenario_id, "hello") for scenario_id in range(100, 170)] + [
        (100, "goodbye")
    ]
    unprompted = [
        (scenario_id, tag)
        for scenario_id in (-63, -1, 0, 1, 2, 63, 2**40 + 1)
        for tag in ("hello", "retired")
    ]
    excluded = [(100, " Hello "), (1, "retired"), (None, "hello"), (101, None)]
    verdicts = [
        verdict("s1", tag, scenario_id=scenario_id, updated_at=NOW)
        for scenario_id, tag in prompted + unprompted + excluded
    ]
    verdicts += [
        verdicts[0] | {column: None}
        for column in ("script_id", "account_id", "prompt_id", "verification_type")
    ]
    run = make_run(
        spark,
        tmp_path,
        scripts=[script("s1"), script("s1"), script("s2")],
        verdicts=verdicts,
        answers=[{"script_id": "s1", "prompt_id": 1, "side": "agent"}] * 2,
        scenarios=[
            make_scenario(*question)
            for question in [*prompted, prompted[0], (None, "hello")]
        ],
        prompts=[make_prompt(1, ["hello", "goodbye"])] * 2,
    )
    progress = values(audit.get_call_progress(run), "script_id", "n_new_verdicts")
    assert progress == [("s1", len(prompted) + len(unprompted)), ("s2", 0)]
    assert scans.of("verdicts") == 1


def upsert(run, verdicts):
    df = make_df(run.warehouse.spark, "verdicts", verdicts).drop(
        "verdict_id", "created_at", "updated_at"
    )
    return upsert_verdicts(run, df, df, audit.ANSWER_KEY)


def test_upsert_scans_existing_verdicts_only_to_match_fetch_and_rewrite(
    spark, tmp_path, scans
):
    duplicates = [
        verdict("known", " Hello ", "No", is_enabled=False),
        verdict("known", period="202312", summary=None),
    ]
    unchanged = [
        verdict("known", scenario_id=None),
        verdict("known", period=None),
        verdict(None),
        verdict("other"),
        verdict("extended", period="202301"),
    ]
    inserts = [
        verdict("known", scenario_id=None),
        verdict(None),
        verdict("extended", scenario_id=2),
        verdict("new"),
    ]
    run = make_run(spark, tmp_path, verdicts=duplicates + unchanged)
    changes_df = upsert(run, [verdict("known", status="Maybe"), *inserts])
    n_scans = scans.of("verdicts")

    assert values(changes_df, "change", "created_at") == [("inserted", NOW)] * len(
        inserts
    ) + [("updated", EARLIER)]
    updates = {"status": "Maybe", "summary": "", "is_enabled": True, "updated_at": NOW}
    upserted = [row | updates for row in duplicates] + [
        row | {"created_at": NOW, "updated_at": NOW} for row in inserts
    ]
    actual_df = run.read("verdicts").dropna(subset="period")
    assert_same_rows(
        actual_df,
        [row for row in unchanged if row["period"]] + upserted,
        ignoring=["verdict_id"],
    )
    assert run.warehouse["verdicts"].version().replaced_in_seed == ["202312", "202401"]
    assert n_scans == 3


def test_verdicts_for_new_calls_are_inserted_without_staging(spark, tmp_path):
    run = make_run(spark, tmp_path)
    assert upsert(run, []).isEmpty()
    inserted_df = upsert(run, [verdict("s1"), verdict("s2")])
    assert values(upsert(run, [verdict("s1", status="No")]), "change") == ["updated"]
    assert values(run.read("verdicts"), "script_id", "status") == [
        ("s1", "No"),
        ("s2", "Yes"),
    ]
    assert run.read("verdicts").columns == run.warehouse["verdicts"].columns
    assert values(inserted_df, "status", "change") == [("Yes", "inserted")] * 2
    assert spark.read.parquet(*inserted_df.inputFiles()).isEmpty()


def test_open_scripts_are_selected_and_ranked_once_for_all_stages(
    spark, tmp_path, scans
):
    done_flags = dict.fromkeys(
        ["is_redacted", "is_audio_archived", "is_transcript_archived"], True
    )
    script_rows = [
        script("single"),
        script("twice"),
        script("twice"),
        script(None),
        script("one-sided", agent_text=None),
        script("tied", agent_text="a"),
        script("tied", agent_text="b"),
        script("superseded"),
        script(
            "superseded", audio_id="1", created_at=NOW, period="202402", **done_flags
        ),
        script("unredacted", audio_id=None, period="202305", **done_flags)
        | {"is_redacted": False},
        script("unarchived", account_name=None, period="202304", **done_flags)
        | {"is_transcript_archived": False},
        script("same recording", account_name="ACME", period="202303", **done_flags),
        script(
            "unknown state", audio_id="2", period="202302", **dict.fromkeys(done_flags)
        ),
        script("finished", audio_id="3", period="202301", **done_flags),
    ]
    run = make_run(
        spark,
        tmp_path,
        scripts=script_rows,
        pii_terms=[{"term": "Ana", "entity_type": "PERSON"}],
    )
    scripts = OpenScripts(run)
    assert values(scripts.states, "script_id") == [
        None,
        "one-sided",
        "same recording",
        "single",
        "superseded",
        "tied",
        "twice",
        "unarchived",
        "unredacted",
    ]
    default_text_rows = [
        (script_id, "Hello, this is <PERSON>.")
        for script_id in ("single", "twice", "unredacted")
    ]
    drafts = values(draft_redacted_calls(run, scripts), "script_id", "agent_text")
    assert drafts == sorted([*default_text_rows, ("one-sided", ""), ("tied", "b")])
    assert scans.of("scripts") == 8


def test_empty_table_has_no_open_scripts(spark, tmp_path):
    run = make_run(spark, tmp_path)
    scripts = OpenScripts(run)
    assert scripts.states.isEmpty() and draft_redacted_calls(run, scripts).isEmpty()
