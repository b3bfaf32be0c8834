"""Tests for physical plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from callaudit.operators.evaluation import filter_pending_evaluation
from callaudit.operators.keyed import skew_join
from callaudit.operators.transcripts import find_new_transcripts
from callaudit.queries.catalog import all_queries
from callaudit.queries.snapshot import new_run
from callaudit.session import broadcast_if_small
from tests.made_up import call, make_df

LAZY_QUERIES = """
    list_landing_files transcript_error_rates reconcile_recordings detect_pii_spans pii_exposure_by_account
    redact_by_account_policy redact_verdict_summaries rubric_coverage attach_stage_settings estimate_model_workload
    explode_responses complete_call_verdicts missing_verdicts call_scorecards question_pass_rates category_rollup
    weekly_pass_trend rank_accounts_on_standard_tags critical_review_queue pivot_verdicts_by_call
    compare_prompt_versions status_vocabulary sample_verdicts_for_review summarize_stage_runs batch_archive_status
    stage_backlog approx_frequent_errors approx_turnaround_quantiles approx_call_length_quantiles
    approx_distinct_callers match_audio_by_substring
""".split()


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        query = (
            all_queries()[query](spark, str(data_root / "sf0.001"))
            if isinstance(query, str)
            else query
        )
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(plan_of, name):
    assert not re.search(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoop|SinglePartition",
        plan_of(name),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    pass_rates_plan = plan_of("question_pass_rates")
    assert (
        "summary" not in pass_rates_plan
        and "EqualTo(is_enabled,true)" in pass_rates_plan
    )
    assert not re.search("body|content|_text", plan_of("reconcile_recordings"))
    assert "_text" not in plan_of("attach_stage_settings")


@pytest.mark.parametrize(
    "name", ["critical_review_queue", "sample_verdicts_for_review"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(df.join(broadcast_if_small(lookup_df), "id"))
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(lookup_df, limit_bytes=10), "id")
    )


def test_filter_pending_evaluation_is_lazy(spark):
    failing_df = (
        make_df(spark, "redacted_calls", [call()])
        .repartition(2)
        .withColumn("script_id", F.raise_error(F.lit("read")).cast("string"))
    )
    assert "script_id" in filter_pending_evaluation(failing_df).columns


def test_file_contents_are_shuffled_once_and_never_sorted(
    spark, data_root, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    run = new_run(spark, str(data_root / "sf0.01"))
    files_df = run.files.load(
        find_new_transcripts(run.files.waiting("transcripts"), run.read("scripts")),
        "transcripts",
    )
    assert re.findall(
        r"(Exchange|Sort)\nInput .*(?:body|content)", plan_of(files_df)
    ) == ["Exchange"]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    key_counts_df = skewed_df.groupBy(F.col("key").cast("int").alias("key")).count()
    result_df = (
        skew_join(skewed_df, key_counts_df, ["key"])
        .groupBy("key", "count")
        .agg(F.sum("id"))
    )
    assert len(result_df.collect()) == 101 and "skew=true" in plan_of(result_df)
