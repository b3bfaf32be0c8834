"""Validate raw model responses, split them by tag and link each answer to the rubric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions import json_objects as js
from callaudit.functions.expressions import last_where, let
from callaudit.functions.text import normalize_label, strip_white_space
from callaudit.functions.times import utc_period
from callaudit.operators.accounts import resolve_account
from callaudit.operators.keyed import (
    MAYBE_DUPLICATE,
    distinct_keys,
    flag_repeats,
    greatest_per_key,
    deduplicate_flagged,
    skew_join,
    split_by_keys,
)
from callaudit.operators.rubric import normalize_question_keys, get_registered_tags
from callaudit.schemas import SIDES
from callaudit.session import broadcast_if_small

RESPONSE_KEY = ("account_id", "script_id", "agent_prompt_id", "customer_prompt_id")
VERDICT_KEY = ("script_id", "scenario_id", "prompt_id")
NO_PROMPT_ID = 0

# Fast path: most results have only a status and a summary, with values that need no unescaping or stripping.
# Substituting the capture groups yields `status"summary` for those, and an empty string for any other text.
_PLAIN_VALUE_PATTERN = r'(?U:(?!\s))([^"\\\x00-\x1f]*)(?U:(?<!\s))'
_STATUS_KEY = r"(?i:[\w ]*?status)"
_SUMMARY_KEY = r"(?i:(?![\w ]*?status)[\w ]*?summary)"
_PLAIN_RESULT_PATTERN = rf'\A(?:\{{"{_STATUS_KEY}": ?"{_PLAIN_VALUE_PATTERN}("), ?"{_SUMMARY_KEY}": ?"{_PLAIN_VALUE_PATTERN}"\}}\z|(?s:.*))'


def deduplicate_deliveries(model_responses: DataFrame) -> DataFrame:
    """Deduplicate deliveries by response id. Rows with the same id are treated as duplicates."""
    return deduplicate_flagged(
        model_responses,
        lambda duplicates: greatest_per_key(duplicates, ["response_id"], []),
    )


def with_account(deliveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill in a missing `account_id` by looking up the delivery's account name."""
    resolved = resolve_account(deliveries, accounts, "_resolved")
    return resolved.withColumn(
        "account_id", F.coalesce("account_id", "_resolved")
    ).drop("_resolved")


def parse_prompt_ids(deliveries: DataFrame) -> DataFrame:
    """Add `agent_prompt_id` and `customer_prompt_id`: 0 for no prompt, null if missing or malformed."""

    def parse_prompt_id(side: str) -> Column:
        value = js.entry_value(F.col("id_entries"), f"{side}_prompts_id")
        return let(
            value,
            lambda v: F.when(js.as_string(v) == "", NO_PROMPT_ID).otherwise(
                js.as_integer(v)
            ),
        )

    parsed = deliveries.withColumn(
        "id_entries", js.parse_object_entries("prompt_ids_json")
    )
    return parsed.withColumns(
        {f"{side}_prompt_id": parse_prompt_id(side) for side in SIDES}
    )


def parse_payload_results(payload: Column | str) -> Column:
    """Return each payload key with its nested `result`, or null if the payload is not a JSON object."""
    return js.parse_nested_entries(payload, "result")


def decode_answers(results: Column | str) -> Column:
    """Decode the output of `parse_payload_results` into answers, preserving payload order.

    Only the last answer per normalized tag is kept. A malformed answer has a null status and summary.
    """

    def decode_answer(entry: Column) -> Column:
        def to_answer_struct(pair: Column) -> Column:
            return F.struct(
                normalize_label(entry["key"]).alias("tag"),
                pair[0].alias("status"),
                pair[1].alias("summary"),
            )

        return let(
            let(js.as_string(entry["value"]), _extract_status_and_summary),
            to_answer_struct,
        )

    def deduplicate_by_tag(answers: Column) -> Column:
        def keep_last(reversed_tags: Column) -> Column:
            size = F.array_size(answers)
            latest = F.filter(
                answers,
                lambda answer, index: F.array_position(reversed_tags, answer["tag"])
                == size - index,
            )
            return F.when(
                F.array_size(F.array_distinct(reversed_tags)) == size, answers
            ).otherwise(latest)

        return let(F.reverse(answers["tag"]), keep_last)

    return let(F.transform(results, decode_answer), deduplicate_by_tag)


def _extract_status_and_summary(result: Column) -> Column:
    """Return `[status, summary]`, taken from the last keys that contain "status" and "summary".

    A missing key yields an empty string. Return null if the result cannot be parsed or either value is not a string.
    """

    def extract_field(fields: Column, keyword: Column) -> Column:
        field = last_where(
            fields, lambda candidate: F.lower(candidate["key"]).contains(keyword)
        )
        return let(
            field,
            lambda f: F.when(f.isNull(), "").otherwise(
                strip_white_space(js.as_string(f["value"]))
            ),
        )

    def extract_pair(fields: Column) -> Column:
        pair = F.transform(
            F.lit(["status", "summary"]), lambda keyword: extract_field(fields, keyword)
        )
        return let(
            pair,
            lambda p: F.when(
                fields.isNotNull() & p[0].isNotNull() & p[1].isNotNull(), p
            ),
        )

    return let(
        F.regexp_replace(result, _PLAIN_RESULT_PATTERN, "$1$2$3"),
        lambda captured: F.when(captured != "", F.split(captured, '"')).otherwise(
            let(js.parse_object_entries(result), extract_pair)
        ),
    )


def validate_responses(deliveries: DataFrame) -> DataFrame:
    """Add the prompt ids, the payload's `entries`, and a `fault` code if the whole response is invalid."""
    parsed = parse_prompt_ids(deliveries).withColumn(
        "entries", parse_payload_results("payload")
    )
    fault = (
        F.when(F.col("id_entries").isNull() | F.col("entries").isNull(), "bad_json")
        .when(
            (F.array_size("id_entries") == 0) | (F.array_size("entries") == 0), "empty"
        )
        .when(
            F.col("agent_prompt_id").isNull() | F.col("customer_prompt_id").isNull(),
            "bad_prompt_ids",
        )
    )
    return parsed.withColumn("fault", fault).drop("id_entries")


def with_answers(validated: DataFrame) -> DataFrame:
    """Decode the `entries` of valid responses into `answers`."""
    return validated.withColumn(
        "answers", F.when(F.col("fault").isNull(), decode_answers("entries"))
    ).drop("entries")


def explode_answers(deliveries: DataFrame) -> DataFrame:
    """Return one row per response and tag, with its status and summary. Entries are parsed independently."""
    answers = deliveries.select(
        "response_id",
        "script_id",
        F.inline(decode_answers(parse_payload_results("payload"))),
    )
    return answers.select(
        "response_id",
        "tag",
        "script_id",
        "status",
        "summary",
        F.col("status").isNull().alias("is_malformed"),
    )


def build_rubric_links(scenarios: DataFrame, prompts: DataFrame) -> DataFrame:
    """Build a lookup from each rubric account and tag to `links`: its scenarios and the prompts that mention it."""
    rubric = normalize_question_keys(scenarios).filter("scenario_id IS NOT NULL")
    prompt_texts = prompts.select(
        "prompt_id",
        F.col("account_id").alias("owner"),
        normalize_label("verification_type").alias("side"),
        normalize_label("prompt_text").alias("text"),
    )
    mentions = rubric.join(
        prompt_texts,
        F.expr(
            "account_id = owner AND verification_type = side AND contains(text, tag)"
        ),
        "left",
    )
    link = F.when(
        F.col("prompt_id").isNotNull(),
        F.struct("scenario_id", "prompt_id", "verification_type"),
    )
    return broadcast_if_small(
        mentions.groupBy("account_id", "tag").agg(F.collect_set(link).alias("links"))
    )


def link_responses(
    decoded: DataFrame, tags: DataFrame, links: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per decoded answer, with its rubric `links` or a rejection `reason`.

    An invalid response yields a single row with a null tag. Extra response `columns` are passed through.
    """
    answers = decoded.select(
        "*", F.posexplode_outer("answers").alias("position", "answer")
    ).select(
        "response_id",
        "received_at",
        *RESPONSE_KEY,
        "fault",
        "position",
        "answer.*",
        *columns,
    )
    matching_links = F.filter(
        "links",
        lambda link: link["prompt_id"].isin(
            *[F.col(f"{side}_prompt_id") for side in SIDES]
        ),
    )
    reason = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("status").isNull(), "bad_result")
        .when(F.col("tag_id").isNull(), "unregistered_tag")
        .when(F.col("links").isNull(), "no_scenario")
        .when(F.array_size("links") == 0, "no_prompt")
    )
    return (
        skew_join(answers, get_registered_tags(tags), ["tag"], "left")
        .transform(skew_join, links, ["account_id", "tag"], "left")
        .withColumn("links", matching_links)
        .withColumn("reason", reason)
    )


def filter_rejected(linked: DataFrame) -> DataFrame:
    """Return the rejected responses and tags from `link_responses`, which produce no verdict."""
    return linked.filter(F.col("reason").isNotNull()).select(
        "response_id", "tag", "script_id", "reason"
    )


def build_quarantine_rows(rejected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build one quarantine row per rejected response, with its raw payload and the reason for each rejected tag."""
    faults = rejected.groupBy("response_id").agg(
        F.sort_array(F.collect_set(F.struct("tag", "reason"))).alias("faults")
    )
    rejected_deliveries, _ = split_by_keys(deliveries, rejected, ["response_id"])
    return rejected_deliveries.join(faults.hint("shuffle_hash"), "response_id").select(
        "response_id",
        "script_id",
        "faults",
        "prompt_ids_json",
        "payload",
        utc_period("received_at").alias("period"),
    )


def select_latest_verdicts(linked: DataFrame, *columns: str) -> DataFrame:
    """Return one verdict per call, scenario and prompt: the last answer of the latest response.

    Duplicates only arise if a call's prompt has several responses, or a scenario has several tags or
    sides. All other rows skip the deduplication shuffle. Extra `columns` are passed through.
    """
    candidates = linked.select(
        "script_id",
        "account_id",
        "tag_id",
        "tag",
        "status",
        "summary",
        "received_at",
        "response_id",
        "position",
        F.inline(F.when(F.col("reason").isNull(), F.col("links"))),
        *columns,
    )
    request_key = ["script_id", "prompt_id"]
    question_key = ["account_id", "scenario_id", "prompt_id"]
    flagged = (
        flag_repeats(
            candidates,
            request_key,
            distinct_keys(candidates, [*request_key, "response_id"]),
        )
        .withColumnRenamed(MAYBE_DUPLICATE, "is_retried")
        .transform(
            flag_repeats,
            question_key,
            distinct_keys(candidates, [*question_key, "tag", "verification_type"]),
        )
        .withColumn(MAYBE_DUPLICATE, F.col(MAYBE_DUPLICATE) | F.col("is_retried"))
        .drop("is_retried")
    )
    order_cols = ["received_at", "response_id", "position"]
    return deduplicate_flagged(
        flagged,
        lambda duplicates: greatest_per_key(duplicates, VERDICT_KEY, order_cols),
    )


def merge_responses(
    existing: DataFrame, valid_deliveries: DataFrame, prior_deliveries: DataFrame
) -> DataFrame:
    """Upsert `valid_deliveries` into `existing`, returning one row per account, call and prompt pair.

    A key's first delivery sets its id and creation time, and its last sets the payload and the split
    flag. `prior_deliveries` lists the existing keys' earlier deliveries, which keeps replays idempotent.
    """
    incoming = valid_deliveries.select(
        *RESPONSE_KEY,
        "response_id",
        "payload",
        "is_split",
        F.lit(True).alias("is_enabled"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        F.col("response_id").alias("last_response_id"),
        F.lit(True).alias("counts"),
    )
    history = (
        prior_deliveries.select(*RESPONSE_KEY, "response_id")
        .distinct()
        .join(valid_deliveries, "response_id", "left_anti")
    )
    versions = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .unionByName(
            history.select(*RESPONSE_KEY, F.lit(True).alias("counts")),
            allowMissingColumns=True,
        )
        .select(
            *RESPONSE_KEY,
            F.when(
                F.col("response_id").isNotNull(), F.struct("created_at", "response_id")
            ).alias("first"),
            F.struct(
                "updated_at", "last_response_id", "is_split", "is_enabled", "payload"
            ).alias("last"),
            F.col("counts").isNotNull().cast("bigint").alias("n_deliveries"),
        )
    )
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_deliveries").alias("n_deliveries"),
    ]
    merged = deduplicate_flagged(
        flag_repeats(versions, RESPONSE_KEY),
        lambda df: df.groupBy(*RESPONSE_KEY).agg(*agg_exprs),
    )
    period = utc_period("first.created_at").alias("period")
    return merged.select(*RESPONSE_KEY, "first.*", "last.*", "n_deliveries", period)


def summarize_split_progress(responses: DataFrame) -> DataFrame:
    """Count the total and the successfully split responses for each call."""
    return responses.groupBy("script_id").agg(
        F.count("*").alias("n_responses"), F.count_if("is_split").alias("n_split")
    )
