"""Evaluate calls against the enabled prompts. The evaluator only ever receives redacted text."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.models.evaluators import Evaluator
from callaudit.operators.accounts import attach_settings
from callaudit.operators.audit_log import Stage
from callaudit.operators.evaluation import (
    assemble_responses,
    is_pending_evaluation,
    build_requests,
    filter_pending_evaluation,
)
from callaudit.operators.keyed import distinct_keys, flag_repeats
from callaudit.plans.run import Run
from callaudit.session import broadcast_if_small, materialize_parquet


class EvaluationResult(NamedTuple):
    """The evaluator's `answers`, one row per request, and the `responses` assembled from them."""

    answers: DataFrame
    responses: DataFrame
    n_failed_calls: int

    @property
    def has_failed(self) -> bool:
        return self.n_failed_calls > 0


def build_pending_requests(run: Run) -> DataFrame:
    """Build the requests for all of the run's calls that are pending evaluation."""
    table = run.warehouse["redacted_calls"]
    calls = table.around(
        table.read(run.periods).filter(is_pending_evaluation()).select("script_id")
    )
    pending = filter_pending_evaluation(flag_repeats(calls, ["script_id"]))
    return build_requests(run.served(pending, Stage.EVALUATE), run.read("prompts"))


def evaluate_pending_calls(
    run: Run, evaluator: Evaluator, waves: int = 1
) -> EvaluationResult:
    """Evaluate every pending call and append the responses to `model_responses` for splitting.

    Requests carry their account's model, timeout and size threshold. Answers are persisted before
    use, and a request that already succeeded is not sent again. With an expensive model, set `waves`
    to checkpoint in several batches, so that an interruption loses at most one. An error affects
    only its own call, which produces no response and stays pending.
    """
    requests = attach_settings(
        build_pending_requests(run), run.read("accounts"), Stage.EVALUATE
    )
    answers = _evaluate_and_store_answers(run, requests, evaluator, waves)
    calls = answers.groupBy("account_id", "script_id").agg(
        F.min("error").alias("error")
    )
    failed_calls = broadcast_if_small(
        distinct_keys(answers.filter("error IS NOT NULL"), ["script_id"])
    )

    responses_table = run.warehouse["model_responses"]
    is_current_run = F.col("received_at") == run.now
    responses = assemble_responses(
        answers.join(failed_calls, "script_id", "left_anti"), run.now
    )
    *_, n_failed = run.together(
        lambda: responses_table.append_new(
            responses, ["response_id"], among=is_current_run
        ),
        lambda: run.log(
            run.outcomes(Stage.EVALUATE, calls, "script_id", "error"), Stage.EVALUATE
        ),
        failed_calls.count,
    )
    stored_responses = responses_table.matching(
        answers.select("script_id", "account_id")
    ).filter(is_current_run)
    return EvaluationResult(answers, stored_responses, n_failed)


def _evaluate_and_store_answers(
    run: Run, requests: DataFrame, evaluator: Evaluator, waves: int
) -> DataFrame:
    table, answer_dfs = run.warehouse["answers"], []
    if table.has_files() or waves > 1:
        requests = materialize_parquet(requests)
        existing = table.matching(requests.select("request_id")).filter("error IS NULL")
        existing = existing.select("request_id", "answers", "error", "evaluated_at")
        answer_dfs.append(
            materialize_parquet(
                requests.join(existing, "request_id").select(*table.columns)
            )
        )
        requests = requests.join(answer_dfs[0], "request_id", "left_anti")

    # Request ids are uniformly distributed hex digests, so equal-width ranges give batches of about equal size.
    bounds = [f"{index * 0x10000 // waves:04x}" for index in range(waves)] + ["g"]
    for low, high in pairwise(bounds):
        batch = (
            requests
            if waves == 1
            else requests.filter(
                (F.col("request_id") >= low) & (F.col("request_id") < high)
            )
        )
        answer_dfs.append(
            table.append(
                evaluator(batch)
                .withColumn("evaluated_at", run.now)
                .select(*table.columns)
            )
        )
    return reduce(DataFrame.union, answer_dfs)


def export_evaluation_requests(run: Run, output_dir: str) -> DataFrame:
    """Write the pending requests to a new directory as JSON Lines, partitioned by account, and read them back.

    Use this for a model that runs outside the job and writes to `model_responses` later.
    """
    requests = build_pending_requests(run).drop("period")
    requests.withColumn("account", F.col("account_id")).write.partitionBy(
        "account"
    ).json(output_dir)
    return (
        run.warehouse.spark.read.schema(requests.schema)
        .option("recursiveFileLookup", True)
        .json(output_dir)
    )
