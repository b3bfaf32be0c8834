"""Evaluate calls with a language model behind a rate-limited service."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import let
from callaudit.models.evaluators import REQUEST_CONTENT, format_questions
from callaudit.operators.responses import decode_answers, parse_payload_results
from callaudit.schemas import ANSWER_LIST_TYPE
from callaudit.session import checkpoint

# Sends one message to the named model, with a timeout in seconds, and returns the response.
Client = Callable[[str, str, int], str]

MESSAGE_TEMPLATE = """You audit the %s's side of a support call. Answer each question under its tag.
Reply with one JSON object like {"tag": {"result": "{'Status': 'Yes', 'Summary': 'One sentence.'}"}}.

Questions:
%s

Transcript:
%s"""


class RateLimitError(Exception):
    """Raised by a client when it is throttled. `retry_after` is the requested delay in seconds, if any."""

    def __init__(self, retry_after: float | None = None):
        super().__init__("The service is busy")
        self.retry_after = retry_after


@dataclass(frozen=True)
class HostedEvaluator:
    """Evaluates requests with a hosted model, calling `connect` to create one client per thread.

    Requests are distributed over `connections` tasks. Each task runs up to `in_flight` concurrent
    requests within its share of the rate limits. An account uses up to `num_workers` tasks, or all
    of them if that is unset. Timeouts, connection errors and `RateLimitError` are retried with
    exponential backoff. Valid answers in a partial response are kept and the remaining questions
    are resent up to `follow_ups` times. If any is still unanswered, the call gets an error.
    """

    connect: Callable[[], Client]
    requests_per_minute: float
    words_per_minute: float | None = None
    connections: int = 8
    in_flight: int = 4
    attempts: int = 4
    follow_ups: int = 2
    first_pause_seconds: float = 1.0
    default_model: str = "default"
    default_timeout_seconds: int = 600

    def __call__(self, requests: DataFrame) -> DataFrame:
        is_partial = F.col("error").isNull() & (F.array_size("questions") > 0)
        pending = requests.withColumn("answers", F.array().cast(ANSWER_LIST_TYPE))
        completed = []
        for _ in range(self.follow_ups + 1):
            responses = checkpoint(self._ask(pending))
            completed.append(responses.filter(~is_partial))
            pending = responses.filter(is_partial)
            if pending.isEmpty():
                break
        unanswered_error = F.concat(
            F.lit("No answer for "), F.array_join("questions.tag", ", ")
        )
        results = reduce(
            DataFrame.union, [*completed, pending.withColumn("error", unanswered_error)]
        )
        answers = F.when(F.col("error").isNull(), F.sort_array("answers"))
        return results.withColumn("answers", answers).drop(*REQUEST_CONTENT)

    def lane(self) -> Column:
        """Return a request's partition id. An account's ids are consecutive, so they never collide with each other."""
        num_partitions = F.least(
            F.when(F.col("num_workers") > 0, F.col("num_workers")),
            F.lit(self.connections),
        )
        first_partition = F.pmod(F.hash("account_id"), F.lit(self.connections))
        return (
            first_partition + F.pmod(F.hash("request_id"), num_partitions)
        ) % self.connections

    def _ask(self, requests: DataFrame) -> DataFrame:
        """Run one round of requests: append to `answers`, keep only unanswered `questions`, and set `error`."""
        # Serialize only the field values, since this package may not be installed on the executors.
        settings = SimpleNamespace(**vars(self))

        @F.arrow_udf("text string, error string")
        def send_requests(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client_pool = _RateLimitedClientPool(settings)
            with ThreadPoolExecutor(settings.in_flight) as thread_pool:
                for array in arrays:
                    responses = thread_pool.map(
                        lambda request: client_pool.ask(**request), array.to_pylist()
                    )
                    yield pa.array(
                        responses,
                        pa.struct([("text", pa.string()), ("error", pa.string())]),
                    )

        payload = F.struct(
            F.coalesce("model", F.lit(self.default_model)).alias("model"),
            F.format_string(
                MESSAGE_TEMPLATE, "side", format_questions(), "call_text"
            ).alias("message"),
            F.coalesce("timeout_seconds", F.lit(self.default_timeout_seconds)).alias(
                "timeout"
            ),
        )
        unanswered = let(
            F.col("answers.tag"),
            lambda tags: F.filter(
                "questions", lambda q: ~F.array_contains(tags, q["tag"])
            ),
        )
        return (
            requests.repartitionById(self.connections, self.lane())
            .withColumn("_reply", send_requests.asNondeterministic()(payload))
            .withColumn(
                "answers",
                F.concat(
                    "answers",
                    F.coalesce(_parse_answers(F.col("_reply.text")), F.array()),
                ),
            )
            .withColumns({"questions": unanswered, "error": F.col("_reply.error")})
            .withColumn(
                "call_text", F.when(F.array_size("questions") > 0, F.col("call_text"))
            )
            .drop("_reply")
        )


def _parse_answers(response: Column) -> Column:
    """Parse the valid answers to the request's questions, ignoring prose or code fences around the JSON."""
    answers = decode_answers(
        parse_payload_results(F.regexp_extract(response, r"(?s)\A[^{]*+(.*\})", 1))
    )
    return let(
        F.col("questions.tag"),
        lambda tags: F.filter(
            answers,
            lambda x: x["status"].isNotNull() & F.array_contains(tags, x["tag"]),
        ),
    )


class _RateLimitedClientPool:
    """Thread-local clients for one task, jointly throttled to that task's share of the rate limits."""

    def __init__(self, settings: SimpleNamespace):
        self.settings = settings
        self.own = threading.local()
        self.turn = threading.Lock()
        self.free_at = time.monotonic()

    def ask(self, model: str, message: str, timeout: int) -> dict:
        if not hasattr(self.own, "client"):
            self.own.client = self.settings.connect()
        for attempt in range(self.settings.attempts):
            self._wait_for_turn(message)
            try:
                return {"text": self.own.client(model, message, timeout)}
            except Exception as error:
                failure = {"error": f"{type(error).__name__}: {error}"}
                if not (
                    isinstance(error, TimeoutError | ConnectionError)
                    or hasattr(error, "retry_after")
                ):
                    break
                backoff_seconds = (
                    getattr(error, "retry_after", None)
                    or self.settings.first_pause_seconds * 2**attempt
                )
                with self.turn:
                    self.free_at = max(self.free_at, time.monotonic() + backoff_seconds)
        return failure

    def _wait_for_turn(self, message: str) -> None:
        limits = self.settings
        interval_minutes = 1 / limits.requests_per_minute
        if limits.words_per_minute:
            interval_minutes = max(
                interval_minutes, len(message.split()) / limits.words_per_minute
            )
        with self.turn:
            time.sleep(max(0.0, self.free_at - time.monotonic()))
            self.free_at = time.monotonic() + 60 * interval_minutes * limits.connections
