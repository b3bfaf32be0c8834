"""Parse and validate prompts, which are lists of `"tag": "instruction"` pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.json_objects import as_string, parse_object_entries
from callaudit.functions.text import normalize_label, word_count
from callaudit.operators.accounts import resolve_account
from callaudit.operators.keyed import (
    flag_matching_keys,
    least_per_key,
    skew_join,
    semi_join_keys,
    anti_join_keys,
)
from callaudit.operators.ordering import top_k_per_key, with_serial
from callaudit.operators.rubric import normalize_question_keys, get_registered_tags
from callaudit.session import checkpoint

MAX_PROMPT_WORDS = 10_000

# Identifies a question for an account and verification type. Only one enabled prompt may ask it.
QUESTION_KEY = ("account_id", "verification_type", "tag")
# Identifies a prompt file and defines the processing order.
FILE_ORDER = ("path", "account_name")

_SOURCE_FOLDER_PATTERN = r"\A([^/]*)_prompts_source/"


def parse_prompt_questions(text: Column) -> Column:
    """Parse a prompt into `(tag, instruction)` pairs with normalized tags, or null if it is malformed.

    Braces are optional around a prompt and common inside instructions, so all are ignored.
    """
    json_text = F.concat(
        F.lit("{"), F.replace(F.replace(text, F.lit("{")), F.lit("}")), F.lit("}")
    )
    return F.transform(
        parse_object_entries(json_text),
        lambda entry: F.struct(
            normalize_label(entry["key"]).alias("tag"),
            F.coalesce(as_string(entry["value"]), entry["value"]).alias("instruction"),
        ),
    )


def filter_enabled_prompts(prompts: DataFrame) -> DataFrame:
    """Return the enabled prompts with their verification type normalized."""
    return prompts.filter("is_enabled").withColumn(
        "verification_type", normalize_label("verification_type")
    )


def explode_prompt_questions(prompts: DataFrame) -> DataFrame:
    """Explode each enabled prompt into one row per tag."""
    questions = F.posexplode(parse_prompt_questions(F.col("prompt_text"))).alias(
        "position", "question"
    )
    exploded = filter_enabled_prompts(prompts).select(
        "account_id", "verification_type", "prompt_id", questions
    )
    return exploded.select("*", "question.*").drop("question")


def filter_prompt_files(files: DataFrame) -> DataFrame:
    """Return the deduplicated files in `<verification type>_prompts_source` folders, adding `verification_type`."""
    pending = files.filter(
        (F.col("container") == "prompts") & F.col("path").rlike(_SOURCE_FOLDER_PATTERN)
    )
    return least_per_key(pending, FILE_ORDER, []).withColumn(
        "verification_type", normalize_label(_raw_verification_type())
    )


def _raw_verification_type() -> Column:
    return F.regexp_extract("path", _SOURCE_FOLDER_PATTERN, 1)


def prompt_archive_path(day: str) -> Column:
    """Build the archive path for an accepted prompt file: `<type>_prompts_archive/<day>/<relative path>`."""
    relative_path = F.regexp_replace("path", _SOURCE_FOLDER_PATTERN, "")
    return F.concat(
        _raw_verification_type(), F.lit(f"_prompts_archive/{day}/"), relative_path
    )


def extract_prompt_tags(
    files: DataFrame, accounts: DataFrame, max_words: int = MAX_PROMPT_WORDS
) -> DataFrame:
    """Resolve each file's account, extract its distinct `tags` and record any validation error in `fault`."""
    text = F.coalesce("body", F.lit(""))
    # Each word but the last takes at least two bytes, so only long files need a word count.
    is_too_long = F.when(
        F.octet_length(text) > 2 * max_words, word_count(text) > max_words
    )
    validation_error = (
        F.when(is_too_long, "too_long")
        .when(F.col("tags").isNull(), "bad_format")
        .when(F.array_size("tags") == 0, "no_key")
    )
    tagged_files = resolve_account(files, accounts).withColumn(
        "tags", F.array_distinct(parse_prompt_questions(text)["tag"])
    )
    return tagged_files.select(
        *FILE_ORDER,
        "account_id",
        "verification_type",
        validation_error.alias("fault"),
        F.sort_array("tags").alias("tags"),
    )


def check_prompt_tags(
    tagged_files: DataFrame, tags: DataFrame, scenarios: DataFrame, prompts: DataFrame
) -> DataFrame:
    """Validate each file's tags against the registry, the account's rubric and its enabled prompts.

    Sets `fault` for unknown tags, and adds `is_asked`, true if a stored prompt already uses any of the tags.
    """
    file_tags = tagged_files.select("*", F.explode_outer("tags").alias("tag")).drop(
        "tags"
    )
    file_tags = flag_matching_keys(
        file_tags, get_registered_tags(tags), ["tag"], "is_registered"
    )
    file_tags = flag_matching_keys(
        file_tags, normalize_question_keys(scenarios), QUESTION_KEY, "is_in_rubric"
    )
    file_tags = flag_matching_keys(
        file_tags, explode_prompt_questions(prompts), QUESTION_KEY, "is_asked"
    )
    tag_error = F.when(~F.bool_and("is_registered"), "unregistered_tag").when(
        ~F.bool_and("is_in_rubric"), "not_in_rubric"
    )
    per_file = file_tags.groupBy(
        *FILE_ORDER, "account_id", "verification_type", "fault"
    ).agg(
        tag_error.alias("unknown_tag"),
        F.bool_or("is_asked").alias("is_asked"),
        F.sort_array(F.collect_list("tag")).alias("tags"),
    )
    return per_file.withColumn("fault", F.coalesce("fault", "unknown_tag")).drop(
        "unknown_tag"
    )


def _explode_file_tags(files: DataFrame) -> DataFrame:
    return files.select(
        *FILE_ORDER, "account_id", "verification_type", F.explode("tags").alias("tag")
    )


def _find_earliest_conflict(files: DataFrame, other_files: DataFrame) -> DataFrame:
    """For each file, find the earliest of `other_files` that shares a question with it (possibly itself)."""
    earliest = (
        _explode_file_tags(other_files)
        .groupBy(*QUESTION_KEY)
        .agg(F.min(F.struct(*FILE_ORDER)).alias("rival"))
    )
    return (
        skew_join(_explode_file_tags(files), earliest, QUESTION_KEY)
        .groupBy(*FILE_ORDER)
        .agg(F.min("rival").alias("rival"))
    )


def resolve_prompt_conflicts(checked_files: DataFrame) -> DataFrame:
    """Add each file's `outcome`. Sharing a question with a stored prompt or any earlier valid file is a conflict."""
    valid_files = checked_files.filter(F.col("fault").isNull())
    has_conflict = F.col("is_asked") | (F.col("rival") < F.struct(*FILE_ORDER))
    outcome = F.coalesce(
        "fault", F.when(has_conflict, "conflict").otherwise("accepted")
    )
    return checked_files.join(
        _find_earliest_conflict(valid_files, valid_files), list(FILE_ORDER), "left"
    ).select(*FILE_ORDER, "account_id", "verification_type", outcome.alias("outcome"))


def assign_prompt_ids(accepted: DataFrame, prompts: DataFrame) -> DataFrame:
    """Assign consecutive ids to accepted files, starting after the maximum stored `prompt_id`."""
    return with_serial(
        accepted,
        FILE_ORDER,
        "prompt_id",
        after=prompts.agg(F.max("prompt_id")).first()[0] or 0,
    )


def resolve_conflicts_sequentially(
    checked_files: DataFrame, files_per_step: int = 1000
) -> DataFrame:
    """Resolve conflicts as if valid files were loaded one at a time, so a rejected file never blocks another.

    Each step processes the first `files_per_step` pending files per account and verification type in
    order, then removes all pending files that share a question with an accepted one. Every accepted
    file consumes a rubric question, so the number of steps is bounded by the rubric size, not the file count.
    """
    valid_files = checked_files.filter(F.col("fault").isNull())
    candidates = valid_files.filter(~F.col("is_asked"))
    group_cols = ["account_id", "verification_type"]

    def accept_if_no_conflict(acc: Column, file: Column) -> Column:
        has_conflict = F.exists(
            acc,
            lambda accepted_file: F.arrays_overlap(accepted_file["tags"], file["tags"]),
        )
        return F.when(has_conflict, acc).otherwise(F.array_append(acc, file))

    pending = least_per_key(
        candidates.select(*group_cols, "tags", *FILE_ORDER),
        [*group_cols, "tags"],
        FILE_ORDER,
    )
    accepted = None
    while accepted is None or not pending.isEmpty():
        queues = (
            top_k_per_key(pending, group_cols, FILE_ORDER, files_per_step, "turn")
            .groupBy(*group_cols)
            .agg(
                F.sort_array(F.collect_list(F.struct(*FILE_ORDER, "tags"))).alias(
                    "queue"
                )
            )
        )
        newly_accepted = checkpoint(
            queues.select(
                *group_cols,
                F.inline(
                    F.aggregate("queue", F.slice("queue", 1, 0), accept_if_no_conflict)
                ),
            )
        )
        accepted = (
            newly_accepted if accepted is None else accepted.union(newly_accepted)
        )
        resolved = semi_join_keys(
            _explode_file_tags(pending),
            _explode_file_tags(newly_accepted),
            QUESTION_KEY,
        )
        pending = checkpoint(anti_join_keys(pending, resolved, FILE_ORDER))

    is_blocked = F.col("rival") < F.struct(*FILE_ORDER)
    outcome = (
        F.when(F.col("is_asked"), "stored_conflict")
        .when(is_blocked, "file_conflict")
        .otherwise("accepted")
    )
    return valid_files.join(
        _find_earliest_conflict(candidates, accepted), list(FILE_ORDER), "left"
    ).select(
        "account_name",
        "path",
        outcome.alias("outcome"),
        F.when(is_blocked, F.col("rival.path")).alias("blocked_by"),
    )
