"""Join redacted calls to prompts, and convert an evaluator's answers into responses and verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.functions.text import word_count
from callaudit.operators.accounts import DEFAULT_THRESHOLD
from callaudit.operators.keyed import (
    current_calls,
    filter_current_rows,
    distinct_keys,
    greatest_per_key,
    skew_join,
    split_by_keys,
)
from callaudit.operators.prompts import (
    QUESTION_KEY,
    explode_prompt_questions,
    filter_enabled_prompts,
)
from callaudit.operators.rubric import normalize_question_keys, get_registered_tags
from callaudit.schemas import SIDES
from callaudit.session import broadcast_if_small


def is_fully_redacted() -> Column:
    return F.col("is_agent_redacted") & F.col("is_customer_redacted")


def is_pending_evaluation() -> Column:
    return is_fully_redacted() & ~F.col("is_evaluated")


def filter_pending_evaluation(redacted_calls: DataFrame) -> DataFrame:
    """Return the current calls with both sides redacted and `is_evaluated` false. Nulls are excluded."""
    return filter_current_rows(redacted_calls, current_calls, is_pending_evaluation())


def _column_for_side(agent_col: str, customer_col: str) -> Column:
    return F.when(F.col("side") == "agent", F.col(agent_col)).otherwise(
        F.col(customer_col)
    )


def build_questionnaires(prompts: DataFrame) -> DataFrame:
    """Return one row per enabled prompt id and side, with its `questions` deduplicated and sorted by tag.

    A response references one prompt per side, so prompts with the same `response_no` share a response.
    """
    prompt_key = ["account_id", "side", "prompt_id"]
    questions = (
        explode_prompt_questions(prompts)
        .withColumnRenamed("verification_type", "side")
        .filter(F.col("side").isin(*SIDES))
    )
    deduplicated = greatest_per_key(questions, [*prompt_key, "tag"], ["position"])
    return (
        deduplicated.groupBy(*prompt_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("tag", "instruction"))).alias(
                "questions"
            )
        )
        .withColumn(
            "response_no",
            F.row_number().over(
                Window.partitionBy("account_id", "side").orderBy("prompt_id")
            ),
        )
    )


def build_requests(calls: DataFrame, prompts: DataFrame) -> DataFrame:
    """Build one request per redacted call and enabled prompt of its account, with the side's full text.

    `request_id` depends on the text and the questions, so a stored answer is reused only for
    an identical request.
    """
    questionnaires = build_questionnaires(prompts)
    questionnaires = questionnaires.withColumn(
        "_prompt", stable_id("account_id", "side", "prompt_id", F.to_json("questions"))
    )
    text = _column_for_side("agent_text", "customer_text")
    return skew_join(calls, broadcast_if_small(questionnaires), ["account_id"]).select(
        stable_id("script_id", "_prompt", F.xxhash64(text)).alias("request_id"),
        "script_id",
        "account_id",
        "prompt_id",
        "side",
        "response_no",
        "period",
        "questions",
        text.alias("call_text"),
    )


def assemble_responses(results: DataFrame, run_time: Column) -> DataFrame:
    """Convert answers to the `model_responses` schema, with one response per call and prompt pair.

    A payload has one entry per tag, so tags shared by both sides go into two additional responses,
    each referencing only its own side's prompt. Empty responses are dropped.
    """

    def first_for_side(side: str, name: str) -> Column:
        return F.first(F.when(F.col("side") == side, F.col(name)), ignorenulls=True)

    def to_payload_entry(answer: Column) -> Column:
        result = F.to_json(
            F.struct(
                answer["status"].alias("Status"), answer["summary"].alias("Summary")
            )
        )
        return F.struct(answer["tag"], F.struct(result.alias("result")))

    def build_response(*sides: str) -> Column:
        ids = [
            F.coalesce(
                F.when(F.lit(side in sides), F.col(f"{side}_prompt_id")), F.lit('""')
            )
            for side in SIDES
        ]
        answers = F.concat(
            *[F.coalesce(f"{side}_answers", F.array()) for side in sides]
        )
        return F.struct(
            F.format_string(
                '{"agent_prompts_id": %s, "customer_prompts_id": %s}', *ids
            ).alias("prompt_ids_json"),
            F.filter(
                answers,
                lambda x: F.array_contains("shared", x["tag"]) == (len(sides) == 1),
            ).alias("answers"),
        )

    pairs = results.withColumn("prompt_id", F.col("prompt_id").cast("string"))
    pairs = pairs.groupBy("script_id", "account_id", "response_no").agg(
        *[
            first_for_side(side, name).alias(f"{side}_{name}")
            for side in SIDES
            for name in ("prompt_id", "answers")
        ],
        F.bit_xor(F.xxhash64("request_id")).alias("requests"),
    )
    pairs = pairs.withColumn(
        "shared",
        F.coalesce(F.array_intersect(*[f"{s}_answers.tag" for s in SIDES]), F.array()),
    )
    responses = F.filter(
        F.array(build_response(*SIDES), *map(build_response, SIDES)),
        lambda x: F.array_size(x["answers"]) > 0,
    )
    return pairs.select(
        "script_id", "account_id", "requests", F.inline(responses)
    ).select(
        stable_id(
            "script_id", "requests", "prompt_ids_json", F.unix_micros(run_time)
        ).alias("response_id"),
        "script_id",
        "prompt_ids_json",
        F.to_json(F.map_from_entries(F.transform("answers", to_payload_entry))).alias(
            "payload"
        ),
        run_time.alias("received_at"),
        "account_id",
    )


def get_rubric_questions(scenarios: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the scenarios that have a registered tag, keyed by account, side and tag."""
    rubric = normalize_question_keys(scenarios).filter(F.col("scenario_id").isNotNull())
    return broadcast_if_small(
        distinct_keys(rubric, [*QUESTION_KEY, "scenario_id"]).join(
            get_registered_tags(tags), "tag"
        )
    )


def link_answers(results: DataFrame, questions: DataFrame) -> DataFrame:
    """Join answers to the questions from `get_rubric_questions`, returning one verdict per match."""
    answers = results.select(
        "script_id",
        "account_id",
        "prompt_id",
        F.col("side").alias("verification_type"),
        "period",
        F.inline_outer("answers"),
    )
    return skew_join(answers, questions, QUESTION_KEY)


def find_unlinked_answers(
    results: DataFrame, responses: DataFrame, questions: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the answers that get no verdict from `link_answers`, each with its `response_id` and a `reason`."""
    answer_tags = results.select(
        "script_id",
        "account_id",
        "prompt_id",
        F.col("side").alias("verification_type"),
        F.explode("answers.tag").alias("tag"),
    )
    unmatched = skew_join(
        skew_join(answer_tags, questions, QUESTION_KEY, "left_anti"),
        get_registered_tags(tags),
        ["tag"],
        "left",
    )
    side_prompts = [
        F.struct(
            F.lit(side).alias("verification_type"),
            F.col(f"{side}_prompt_id").alias("prompt_id"),
        )
        for side in SIDES
    ]
    affected_responses, _ = split_by_keys(responses, unmatched, ["script_id"])
    response_tags = affected_responses.select(
        "response_id",
        "script_id",
        F.json_object_keys("payload").alias("tags"),
        F.inline(F.array(*side_prompts)),
    )
    return (
        unmatched.join(response_tags, ["script_id", "verification_type", "prompt_id"])
        .filter(F.array_contains("tags", F.col("tag")))
        .selectExpr(
            "response_id",
            "tag",
            "script_id",
            "IF(tag_id IS NULL, 'unregistered_tag', 'no_scenario') AS reason",
        )
    )


def estimate_workload(
    calls: DataFrame, prompts: DataFrame, max_words: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimate the request and word counts needed to evaluate `calls`, per account and side."""
    enabled = (
        filter_enabled_prompts(prompts)
        .withColumnRenamed("verification_type", "side")
        .filter(F.col("side").isin(*SIDES))
    )
    prompt_sizes = distinct_keys(
        enabled, ["account_id", "side", "prompt_id", "prompt_text"]
    ).select(
        "account_id",
        "side",
        stable_id("prompt_id", "prompt_text").alias("prompt"),
        word_count("prompt_text").alias("prompt_words"),
    )
    call_sizes = (
        calls.select(
            "account_id", *[word_count(f"{side}_text").alias(side) for side in SIDES]
        )
        .unpivot("account_id", list(SIDES), "side", "call_words")
        .groupBy("account_id", "side", "call_words")
        .agg(F.count("*").alias("n"))
    )
    request_words = F.col("call_words") + F.col("prompt_words")
    # Within an account and side, every prompt joins to every call, so calls = requests / prompts.
    return (
        skew_join(call_sizes, prompt_sizes, ["account_id", "side"])
        .groupBy("account_id", "side")
        .agg(
            F.call_function("div", F.sum("n"), F.count_distinct("prompt")).alias(
                "n_calls"
            ),
            F.sum("n").alias("n_requests"),
            F.sum(F.col("n") * request_words).alias("n_words"),
            F.max(request_words).alias("max_words"),
            F.sum(F.when(request_words > max_words, F.col("n")).otherwise(0)).alias(
                "n_oversize"
            ),
        )
    )
