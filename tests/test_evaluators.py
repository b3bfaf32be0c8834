"""Tests for evaluators, using synthetic calls and fake models and services."""

import json
import re
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callaudit.models.evaluators import ChunkedEvaluator, ModelEvaluator
from callaudit.models.hosted import HostedEvaluator, RateLimitError
from callaudit.models.stand_ins import keyword_client, keyword_evaluator
from callaudit.operators.accounts import attach_settings
from callaudit.operators.audit_log import Stage
from callaudit.operators.evaluation import build_requests
from callaudit.plans.evaluate import evaluate_pending_calls
from callaudit.plans.verdicts import store_verdicts
from tests.helpers import collect_rows, values
from tests.made_up import (
    account,
    call,
    make_df,
    make_prompt,
    make_run,
    make_scenario,
    make_small_rubric,
)


@pytest.fixture
def requests(spark):
    def make_requests(texts, tags=("hello",), **parameters):
        calls = make_df(
            spark,
            "redacted_calls",
            [call(f"s{i}", agent_text=text) for i, text in enumerate(texts)],
        )
        accounts = make_df(spark, "accounts", [account(**{Stage.EVALUATE: parameters})])
        return attach_settings(
            build_requests(calls, make_df(spark, "prompts", [make_prompt(tags=tags)])),
            accounts,
            Stage.EVALUATE,
        )

    return make_requests


def outcomes(results_df):
    rows = sorted(collect_rows(results_df), key=lambda row: int(row["script_id"][1:]))
    return [
        row["error"] or [answer["status"] for answer in row["answers"]] for row in rows
    ]


def test_model_error_is_isolated_and_only_failed_request_is_retried(spark, tmp_path):
    def make_evaluator(failing_text, status):
        def predict(batch):
            if any(request["call_text"] == failing_text for request in batch):
                raise ValueError("too hard")
            return [
                {question["tag"]: (status, "") for question in request["questions"]}
                for request in batch
            ]

        return ModelEvaluator(lambda: predict)

    tables = make_small_rubric()
    tables["prompts"].append(make_prompt(3, ["thanks"], verification_type="customer"))
    run = make_run(
        spark,
        tmp_path,
        redacted_calls=[call("easy"), call("hard", agent_text="?")],
        **tables,
    )
    first_attempt = evaluate_pending_calls(run, make_evaluator("?", "first"))
    assert first_attempt.has_failed and values(
        first_attempt.responses, "script_id"
    ) == ["easy", "easy"]
    assert values(run.read("audit_log"), "item_id", "details") == [
        ("easy", None),
        ("hard", "valueerror: too hard"),
    ]

    assert not evaluate_pending_calls(run, make_evaluator(None, "second")).has_failed
    assert values(run.read("model_responses"), "script_id") == [
        "easy",
        "easy",
        "hard",
        "hard",
    ]
    verdicts = store_verdicts(run)
    assert values(verdicts.filter("status = 'second'"), "script_id", "tag") == [
        ("hard", "goodbye"),
        ("hard", "hello"),
    ]
    assert verdicts.count() == 8 and values(
        run.read("redacted_calls"), "is_evaluated"
    ) == [True, True]


@pytest.mark.parametrize(
    ("agent_tags", "n_responses"), [(["hello"], 2), (["hello", "goodbye"], 3)]
)
def test_shared_tag_keeps_separate_agent_and_customer_answers(
    spark, tmp_path, agent_tags, n_responses
):
    tables = make_small_rubric() | {
        "prompts": [
            make_prompt(1, agent_tags),
            make_prompt(2, ["hello"], verification_type="customer"),
        ]
    }
    tables["scenarios"].append(make_scenario(4, "hello", verification_type="customer"))
    run = make_run(spark, tmp_path, redacted_calls=[call()], **tables)
    assert (
        evaluate_pending_calls(run, keyword_evaluator).responses.count() == n_responses
    )
    verdicts = store_verdicts(run).filter("tag = 'hello'")
    assert values(verdicts, "scenario_id", "prompt_id", "status") == [
        (1, 1, "Yes"),
        (4, 2, "No"),
    ]


def test_restart_reprocesses_only_interrupted_batch(spark, tmp_path):
    run = make_run(
        spark,
        tmp_path,
        redacted_calls=[call(f"s{i}") for i in range(10)],
        **make_small_rubric(),
    )
    sent_batches = []

    def evaluator(batch):
        sent_batches.append(values(batch, "request_id"))
        if len(sent_batches) == 2:
            raise InterruptedError
        return keyword_evaluator(batch)

    with pytest.raises(InterruptedError):
        evaluate_pending_calls(run, evaluator, waves=2)
    assert evaluate_pending_calls(run, evaluator).answers.count() == 20
    assert (
        sent_batches[0]
        and sent_batches[2] == sent_batches[1]
        and values(run.read("answers"), "request_id")
        == sent_batches[0] + sent_batches[1]
    )


def test_hosted_evaluator_retries_only_transient_errors(requests):
    def connect():
        attempts = {}

        def client(model, message, timeout):
            text = message.rpartition("\n")[2]
            attempts[text] = attempts.get(text, 0) + 1
            if text == "busy" and attempts[text] < 3:
                raise RateLimitError(0.01)
            if text in ("down", "refused"):
                raise (TimeoutError if text == "down" else PermissionError)(
                    f"try {attempts[text]}"
                )
            answers = {
                tag: {"result": json.dumps({"Status": f"{model} {timeout}"})}
                for tag in ("Hello", "unasked")
            }
            return (
                "I cannot say."
                if text == "vague"
                else f"```json\n{json.dumps(answers)}\n```"
            )

        return client

    evaluator = HostedEvaluator(
        connect, requests_per_minute=1e6, first_pause_seconds=0.01
    )
    assert outcomes(
        evaluator(requests(["busy", "down", "refused", "vague"], model="large"))
    ) == [
        ["large 600"],
        "TimeoutError: try 4",
        "PermissionError: try 1",
        "No answer for hello",
    ]


def test_partial_response_keeps_valid_answers_and_retries_only_missing_tags(requests):
    def client(model, message, timeout):
        requested_tags = re.findall(r"^(\w+): ", message, re.MULTILINE)
        return json.dumps(
            {
                requested_tags[-1]: {
                    "result": json.dumps({"Status": f"of {len(requested_tags)}"})
                }
            }
        )

    evaluator = HostedEvaluator(lambda: client, requests_per_minute=1e6, connections=2)
    assert outcomes(evaluator(requests(["hello"], tags="abc"))) == [
        ["of 1", "of 2", "of 3"]
    ]


def test_account_uses_all_workers_with_concurrent_requests_per_worker(requests):
    def connect():
        return lambda *_: time.sleep(0.05) or json.dumps(
            {
                "hello": {
                    "result": json.dumps({"Status": threading.current_thread().name})
                }
            }
        )

    evaluator = HostedEvaluator(connect, 1e9)
    requests_df = requests(["hello"] * 100).withColumn("num_workers", F.lit(7))
    assert requests_df.select(evaluator.lane()).distinct().count() == 7
    assert (
        len({thread_name[-1] for [thread_name] in outcomes(evaluator(requests_df))})
        == evaluator.in_flight
    )


@pytest.mark.parametrize("limits", [(1200, None), (1e6, 1200 * 30)])
def test_rate_limit_is_enforced_across_tasks(requests, tmp_path, limits):
    """Each message has over 30 words, so either limit allows at most 20 requests per second."""
    log_path = str(tmp_path / "times")

    def connect():
        def client(*args):
            with open(log_path, "a") as file:
                file.write(f"{time.time()}\n")
            return keyword_client()(*args)

        return client

    evaluator = HostedEvaluator(connect, *limits, connections=4)
    assert outcomes(evaluator(requests(["hello"] * 40))) == [["Yes"]] * 40
    timestamps = sorted(map(float, Path(log_path).read_text().split()))
    assert (
        len(timestamps) == 40
        and max(
            sum(start <= ts < start + 1 for ts in timestamps) for start in timestamps
        )
        <= 20 + 4
    )


def test_chunks_fit_threshold_and_preserve_phrases_across_boundaries(requests):
    texts = ["", " "] + [
        "a\xa0" * offset + "my full name " + "b\n" * (40 - offset)
        for offset in range(41)
    ]
    long_calls = requests(texts, tags=["absent", "my_full_name"], threshold="20")
    evaluator = ChunkedEvaluator(keyword_evaluator, overlap=3)
    assert (
        max(
            len(text.split())
            for text in values(evaluator.chunks(long_calls), "call_text")
        )
        == 12
    )
    assert outcomes(evaluator(long_calls)) == [["No", "No"]] * 2 + [["No", "Yes"]] * 41


def test_chunk_error_fails_entire_request(requests):
    def failing_evaluator(chunks):
        error = F.when(F.col("chunk_no") == 1, "broken")
        return keyword_evaluator(chunks).withColumns(
            {"error": error, "answers": F.when(error.isNull(), F.col("answers"))}
        )

    results_df = ChunkedEvaluator(failing_evaluator, overlap=1)(
        requests(["hello", "hello " * 50], threshold="20")
    )
    assert outcomes(results_df) == [["Yes"], "broken"]
