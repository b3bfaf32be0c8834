"""Evaluators that answer a prompt's questions about a call.

An evaluator takes a DataFrame of requests with the redacted `call_text` and the `questions`, and
replaces those two columns with `answers` and `error`. Exactly one of the two is non-null per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import let
from callaudit.functions.text import normalize_label, word_count
from callaudit.schemas import ANSWER_LIST_TYPE

Evaluator = Callable[[DataFrame], DataFrame]

# Takes requests as dicts with `call_text`, `questions` and the account's `model`, and returns one
# mapping of tag to (status, summary) per request.
BatchModel = Callable[[Sequence[dict]], Sequence[Mapping[str, tuple[str, str]]]]

REQUEST_CONTENT = ("call_text", "questions")


@dataclass(frozen=True)
class RuleEvaluator:
    """Evaluates requests with a native Column expression that runs entirely in the JVM.

    `rule(text, tag, instruction)` receives the lowercased text and returns a status and a summary.
    """

    rule: Callable[[Column, Column, Column], tuple[Column, Column]]

    def __call__(self, requests: DataFrame) -> DataFrame:
        def build_answer(text: Column, question: Column) -> Column:
            status, summary = self.rule(text, question["tag"], question["instruction"])
            return F.struct(
                question["tag"].alias("tag"),
                status.alias("status"),
                summary.alias("summary"),
            )

        answers = let(
            F.lower("call_text"),
            lambda text: F.transform("questions", lambda q: build_answer(text, q)),
        )
        return requests.withColumns(
            {"answers": answers, "error": F.lit(None).cast("string")}
        ).drop(*REQUEST_CONTENT)


@dataclass(frozen=True)
class ModelEvaluator:
    """Evaluates requests with a Python model, loaded once per task by `load_model`.

    A failed batch is retried one request at a time to isolate the error to the call that caused it.
    """

    load_model: Callable[[], BatchModel]
    batch_size: int = 64

    def __call__(self, requests: DataFrame) -> DataFrame:
        @F.arrow_udf(f"answers {ANSWER_LIST_TYPE}, error string")
        def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            answer_type = pa.struct(
                [(name, pa.string()) for name in ("tag", "status", "summary")]
            )
            result_type = pa.struct(
                [("answers", pa.list_(answer_type)), ("error", pa.string())]
            )
            model = self.load_model()
            for array in arrays:
                batches = batched(array.to_pylist(), self.batch_size)
                yield pa.array(
                    [
                        result
                        for batch in batches
                        for result in _evaluate_batch(model, batch)
                    ],
                    result_type,
                )

        evaluated = requests.withColumn(
            "_result", evaluate(F.struct(*REQUEST_CONTENT, "model"))
        )
        return evaluated.select("*", "_result.*").drop("_result", *REQUEST_CONTENT)


def _evaluate_batch(model: BatchModel, requests: Sequence[dict]) -> list[dict]:
    def to_answer_rows(
        request: dict, response: Mapping[str, tuple[str, str]]
    ) -> list[tuple[str, str, str]]:
        answers = [
            (question["tag"], response[question["tag"]])
            for question in request["questions"]
        ]
        return [(tag, str(status), str(summary)) for tag, (status, summary) in answers]

    try:
        return [
            {"answers": to_answer_rows(*pair)}
            for pair in zip(requests, model(requests), strict=True)
        ]
    except Exception as error:
        if len(requests) == 1:
            return [{"error": f"{type(error).__name__}: {error}"}]
        return [
            result
            for request in requests
            for result in _evaluate_batch(model, [request])
        ]


@dataclass(frozen=True)
class ChunkedEvaluator:
    """Splits long calls into chunks so each request to `inner` fits the account's word `threshold`.

    Chunks overlap, so a phrase of up to `overlap` words is never lost at a chunk boundary. For each
    question, the answer comes from the earliest chunk with the highest-priority status in
    `precedence`, so by default a "yes" in any chunk applies to the whole call. The chunk size is at
    least four times the overlap, even if the prompt leaves no room under the threshold.
    """

    inner: Evaluator
    overlap: int = 50
    precedence: Sequence[str] = ("yes", "no")

    def __call__(self, requests: DataFrame) -> DataFrame:
        def with_sort_key(answer: Column) -> Column:
            position = F.array_position(
                F.lit(list(self.precedence)), normalize_label(answer["status"])
            )
            rank = F.when(position > 0, position).otherwise(len(self.precedence) + 1)
            return F.struct(
                answer["tag"].alias("tag"),
                rank,
                F.col("chunk_no"),
                answer.alias("answer"),
            )

        def deduplicate_by_tag(ranked: Column) -> Column:
            return F.filter(
                ranked, lambda x, i: ~F.get(ranked, i - 1)["tag"].eqNullSafe(x["tag"])
            )["answer"]

        group_cols = [name for name in requests.columns if name not in REQUEST_CONTENT]
        merged = (
            self.inner(self.chunks(requests))
            .groupBy(*group_cols)
            .agg(
                F.sort_array(
                    F.flatten(F.collect_list(F.transform("answers", with_sort_key)))
                ).alias("answers"),
                F.min("error").alias("error"),
            )
        )
        return merged.withColumn(
            "answers",
            F.when(F.col("error").isNull(), let(F.col("answers"), deduplicate_by_tag)),
        )

    def chunks(self, requests: DataFrame) -> DataFrame:
        """Explode each request into one row per `chunk_no`. The chunks cover every character of the text."""
        chunk_size = F.greatest(
            F.col("threshold") - question_word_count(), F.lit(max(4 * self.overlap, 1))
        ).cast("int")

        def split_into_chunks(words: Column, size: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.array_size(words) - self.overlap, size - self.overlap
            )
            chunks = F.transform(
                starts, lambda start: F.array_join(F.slice(words, start, size), "")
            )
            return F.when(F.array_size(words) > size, chunks).otherwise(
                F.array("call_text")
            )

        words_with_spaces = F.regexp_extract_all(
            "call_text", F.lit(r"(?U)\G\s*\S+\s*"), 0
        )
        chunk_texts = let(
            chunk_size,
            lambda size: let(
                words_with_spaces, lambda words: split_into_chunks(words, size)
            ),
        )
        passthrough_cols = [name for name in requests.columns if name != "call_text"]
        return requests.select(
            *passthrough_cols, F.posexplode(chunk_texts).alias("chunk_no", "call_text")
        )


def format_questions() -> Column:
    """Format a request's questions for the model, one per line."""
    return F.array_join(
        F.transform(
            "questions", lambda q: F.concat_ws(": ", q["tag"], q["instruction"])
        ),
        "\n",
    )


def question_word_count() -> Column:
    return word_count(format_questions())
