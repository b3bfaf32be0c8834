"""Test that jobs shuffle keys rather than text payloads. All calls, answers and files are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from callaudit.models.evaluators import RuleEvaluator
from callaudit.models.stand_ins import keyword_evaluator
from callaudit.operators.audit_log import Stage
from callaudit.plans import audit
from callaudit.plans.evaluate import evaluate_pending_calls
from callaudit.plans.open_scripts import open_scripts
from callaudit.plans.run import Run
from callaudit.plans.verdicts import store_verdicts
from callaudit.schemas import TableLayout
from callaudit.sources.tables import Table
from tests.helpers import values
from tests.made_up import (
    NOW,
    call,
    response,
    make_run,
    make_scenario,
    script,
    make_small_rubric,
    verdict,
)

LONG_TEXT = "word " * 4000


def measure_shuffle_bytes(df):
    """Execute `df` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@pytest.fixture(autouse=True)
def large_tables(configure, monkeypatch):
    """Disable automatic broadcast joins to simulate large tables, but still broadcast accounts and the tag registry."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def read(run, table):
        df = run.warehouse.read(table)
        return F.broadcast(df) if table in ("accounts", "evaluation_tags") else df

    monkeypatch.setattr(Run, "read", read)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the bytes shuffled by each Parquet write, keyed by output path."""
    bytes_by_path = {}
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, output_path, **options):
        bytes_by_path[output_path] = measure_shuffle_bytes(writer._df)
        original_write(writer, output_path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return bytes_by_path


def test_update_and_upsert_do_not_shuffle_existing_text(spark, tmp_path, shuffled):
    table = Table(
        spark,
        str(tmp_path),
        TableLayout("id bigint, note string, mark string, period string", "period"),
    )
    table.append(
        spark.range(0, 600, 1, 2).withColumns(
            {"note": F.lit(LONG_TEXT), "period": F.expr("string(id % 2)")}
        )
    )
    table.update(spark.range(0, 600, 3), {"mark": "updated"})
    table.upsert(
        spark.range(0, 700, 7).withColumns(
            {"mark": F.lit("new"), "period": F.lit("2")}
        ),
        ["id"],
    )
    expected = dict.fromkeys(range(600)) | dict.fromkeys(range(0, 600, 3), "updated")
    assert values(table.read(), "id", "mark") == sorted(
        (expected | dict.fromkeys(range(0, 700, 7), "new")).items()
    )
    assert sum(shuffled.values()) < len(LONG_TEXT)


def test_write_uses_concurrent_file_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_values = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *_, **__: observed_values.append(int(spark.conf.get(config_key))),
    )
    Table(
        spark, str(tmp_path), TableLayout("id bigint, period string", "period")
    ).append(spark.range(1))
    assert observed_values[0] > 1 and spark.conf.get(config_key, None) is None


def test_text_is_shuffled_only_for_duplicate_scripts(spark, tmp_path, shuffled):
    unique_scripts = [script(f"s{i}", agent_text=LONG_TEXT) for i in range(50)]
    tied_scripts = [
        script("tied", agent_text="a"),
        script("tied", agent_text="b", is_error=True),
    ]
    run = make_run(spark, tmp_path, scripts=unique_scripts + tied_scripts)
    with open_scripts(run) as scripts:
        assert (
            values(scripts.states.filter("is_error"), "script_id") == ["tied"]
            and scripts.states.count() == 51
        )
        scripts.mark("is_redacted", scripts.states.filter("script_id = 's1'"))
        scripts.mark(
            "is_audio_archived", scripts.states.filter("script_id IN ('s1', 's2')")
        )
    flagged_df = run.read("scripts").filter("is_redacted OR is_audio_archived")
    assert values(flagged_df, "script_id", "is_redacted", "is_audio_archived") == [
        ("s1", True, True),
        ("s2", False, True),
    ]
    assert sum(shuffled.values()) < len(LONG_TEXT)


def test_progress_counts_distinct_verdicts_without_shuffling_every_row(spark, tmp_path):
    script_ids = [f"s{i}" for i in range(40)]
    verdicts = [
        verdict(script_id, scenario_id=i, updated_at=NOW)
        for script_id in script_ids
        for i in [*range(130), 0, None]
    ]
    answers = [
        {"script_id": script_id, "prompt_id": 1, "side": "agent"}
        for script_id in script_ids[1:]
    ]
    progress_df = audit.get_call_progress(
        make_run(
            spark,
            tmp_path,
            scripts=map(script, script_ids),
            verdicts=verdicts,
            answers=answers,
        )
    )
    assert measure_shuffle_bytes(progress_df) < 10 * len(verdicts)
    assert values(progress_df, "n_new_verdicts") == [0] + [130] * 39


def test_evaluation_does_not_shuffle_call_text(spark, tmp_path, shuffled):
    calls = [call(f"s{i}", agent_text=LONG_TEXT) for i in range(5)]
    run = make_run(spark, tmp_path, redacted_calls=calls, **make_small_rubric())
    assert evaluate_pending_calls(run, keyword_evaluator).responses.count() == 5
    assert sum(shuffled.values()) < len(LONG_TEXT)


def test_answers_for_new_calls_are_written_without_shuffle(spark, tmp_path, request):
    calls = [call("known"), call("new", agent_text=LONG_TEXT)]
    run = make_run(
        spark,
        tmp_path,
        redacted_calls=calls,
        verdicts=[verdict("known")],
        **make_small_rubric(),
    )
    evaluation = evaluate_pending_calls(
        run, RuleEvaluator(lambda text, *_: (F.lit("Yes"), text))
    )
    shuffled = request.getfixturevalue("shuffled")
    assert values(audit.record_evaluation(run, evaluation), "change") == [
        "inserted"
    ] * 5 + ["updated"]
    assert values(run.read("verdicts").filter("script_id = 'new'"), "summary") == [
        "thanks.",
        LONG_TEXT,
        LONG_TEXT,
    ]
    assert sum(shuffled.values()) < len(LONG_TEXT)


def test_stage_does_not_shuffle_audit_log_rows_from_other_stages(
    spark, tmp_path, request
):
    run = make_run(spark, tmp_path, redacted_calls=[call()], **make_small_rubric())
    items_df = spark.range(5000).selectExpr(
        "'A' AS account_id", "string(id) AS item", "IF(id < 2, 'cut', NULL) AS why"
    )
    run.log(run.outcomes(Stage.INGEST, items_df, "item", "why"))
    shuffled = request.getfixturevalue("shuffled")
    evaluate_pending_calls(run, keyword_evaluator)
    assert run.read("audit_log").count() == 5001 and audit.count_failures_by_stage(
        run
    ) == {Stage.INGEST: 2}
    assert sum(shuffled.values()) < 5000


def test_response_is_shuffled_once_unless_answers_conflict(spark, tmp_path, shuffled):
    customer_prompt = {
        "prompt_ids_json": '{"agent_prompts_id": "", "customer_prompts_id": 2}'
    }
    responses = [
        response("alone", {"thanks": LONG_TEXT.strip()}, **customer_prompt),
        response("first", {"thanks": "Old"}, script_id="retried", **customer_prompt),
        *[
            response(
                "again",
                {"thanks": "New"},
                minute=1,
                script_id="retried",
                **customer_prompt,
            )
        ]
        * 2,
        response(
            "both", {"hello": "Earlier", "goodbye": "Later"}, script_id="two tags"
        ),
    ]
    scenarios = [
        make_scenario(1, "hello"),
        make_scenario(1, "goodbye"),
        make_scenario(2, "thanks", verification_type="customer"),
    ]
    tables = make_small_rubric() | {
        "scenarios": scenarios,
        "model_responses": responses,
        "redacted_calls": [call()],
    }
    assert values(
        store_verdicts(make_run(spark, tmp_path, **tables)),
        "script_id",
        "status",
        "period",
    ) == [
        ("retried", "New", "202402"),
        ("s1", LONG_TEXT.strip(), "202401"),
        ("two tags", "Later", "202402"),
    ]
    assert sum(shuffled.values()) < 2 * len(LONG_TEXT)
