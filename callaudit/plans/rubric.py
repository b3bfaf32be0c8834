"""Load an account's rubric and register its evaluation prompts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.operators import prompts, rubric
from callaudit.operators.audit_log import Stage
from callaudit.operators.keyed import skew_join, semi_join_keys, anti_join_keys
from callaudit.operators.prompts import FILE_ORDER, MAX_PROMPT_WORDS
from callaudit.plans.run import Run
from callaudit.schemas import FILE_KEY, SCENARIO_COLUMNS
from callaudit.session import checkpoint, materialize_parquet


class UploadResult(NamedTuple):
    """Every uploaded row with its `outcome` and `reason`, and the latest tags in the registry."""

    rows: DataFrame
    latest_tags: DataFrame


def upload_rubric(run: Run, sheets: DataFrame) -> UploadResult:
    """Append the rows of `sheets` with new tags to the scenarios table, and register those tags."""
    tags = run.read("evaluation_tags")
    classified = materialize_parquet(rubric.classify_rubric_rows(sheets, tags))
    added = classified.filter("outcome = 'added'")
    new_tags = rubric.assign_tag_ids(added, tags, run.read("accounts"), run.now)

    # Skip scenarios already written by a run that was interrupted before registering their tags.
    content = F.struct(
        *[name for name in SCENARIO_COLUMNS if name != "updated_at"]
    ).alias("content")
    new_scenarios = anti_join_keys(
        added.select(content), run.read("scenarios").select(content), ["content"]
    )
    run.warehouse["scenarios"].append(
        new_scenarios.select("content.*", run.now.alias("updated_at"))
    )
    registry = run.warehouse["evaluation_tags"].replace(tags.unionByName(new_tags))

    tag_ids = new_tags.select(
        "tag", F.lit("added").alias("outcome"), "tag_id", "is_standard"
    )
    return UploadResult(
        skew_join(classified, tag_ids, ["tag", "outcome"], "left"),
        rubric.latest_tags(registry),
    )


def read_pending_prompt_files(run: Run) -> DataFrame:
    """Read pending prompt files with their text and a `file_id` unique to each file version."""
    pending = run.served(run.files.waiting("prompts"), Stage.REGISTER_PROMPT)
    files = run.files.load(prompts.filter_prompt_files(pending), "prompts")
    return files.withColumn(
        "file_id", stable_id(*FILE_ORDER, F.unix_micros("modified_at"))
    )


def check_prompt_files(
    run: Run, files: DataFrame, max_words: int = MAX_PROMPT_WORDS
) -> DataFrame:
    """Run all per-file validation checks on the prompt files."""
    tagged = prompts.extract_prompt_tags(files, run.read("accounts"), max_words)
    return checkpoint(
        prompts.check_prompt_tags(
            tagged,
            run.read("evaluation_tags"),
            run.read("scenarios"),
            run.read("prompts"),
        )
    )


def register_prompts(
    run: Run, max_words: int = MAX_PROMPT_WORDS, created_by: str | None = None
) -> DataFrame:
    """Store and archive the valid prompt files, and return every file's `outcome`.

    Each prompt stores its source `file_id`, so a run interrupted before archiving can resume at that step.
    """
    table = run.warehouse["prompts"]
    files = materialize_parquet(read_pending_prompt_files(run))
    classified = prompts.resolve_prompt_conflicts(
        check_prompt_files(run, files, max_words)
    )
    classified = checkpoint(
        classified.join(files.select(*FILE_ORDER, "file_id"), list(FILE_ORDER))
    )

    new_files = anti_join_keys(
        classified.filter("outcome = 'accepted'"), table.read(), ["file_id"]
    )
    texts = files.select(*FILE_ORDER, F.col("body").alias("prompt_text"))
    metadata = {
        "is_enabled": F.lit(True),
        "created_at": run.now,
        "updated_at": run.now,
        "created_by": F.lit(created_by),
    }
    new_prompts = prompts.assign_prompt_ids(new_files, table.read()).join(
        texts, list(FILE_ORDER)
    )
    table.append(new_prompts.withColumns(metadata).select(*table.columns))

    is_stored = F.col("prompt_id").isNotNull()
    outcomes = classified.join(
        table.read().select("file_id", "prompt_id"), "file_id", "left"
    ).withColumns(
        {
            "outcome": F.when(is_stored, "accepted").otherwise(F.col("outcome")),
            "archive_path": F.when(is_stored, prompts.prompt_archive_path(run.day)),
        }
    )

    def plan_archive_moves(pending: DataFrame) -> DataFrame:
        accepted = semi_join_keys(
            pending.select(*FILE_KEY), outcomes.filter(is_stored), FILE_ORDER
        ).distinct()
        return accepted.withColumn("destination", prompts.prompt_archive_path(run.day))

    moves = run.files.move("prompts", plan_archive_moves, run.now).join(
        classified, list(FILE_ORDER)
    )
    inserts = run.outcomes(
        Stage.REGISTER_PROMPT,
        outcomes,
        "file_id",
        F.nullif("outcome", F.lit("accepted")),
        "path",
    )
    run.log(
        inserts.union(
            run.outcomes(Stage.ARCHIVE_PROMPT, moves, "file_id", "problem", "path")
        )
    )
    return outcomes.select(
        "account_name",
        "path",
        "verification_type",
        "outcome",
        "prompt_id",
        "archive_path",
    )
