"""End-to-end audit pipeline: from landed transcripts to stored verdicts, for all accounts in one run."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callaudit.models.evaluators import Evaluator
from callaudit.operators.accounts import (
    AUDIT_SWITCHES,
    resolve_account,
    get_stage_statuses,
)
from callaudit.operators.audit_log import (
    COMPONENTS,
    FAILED,
    SUCCEEDED,
    UNKNOWN_COMPONENT,
    Stage,
    resolve_component,
)
from callaudit.operators.evaluation import (
    link_answers,
    get_rubric_questions,
    find_unlinked_answers,
)
from callaudit.operators.keyed import (
    current_scripts,
    distinct_keys,
    flag_matching_keys,
    flag_repeats,
    split_by_keys,
    semi_join_keys,
)
from callaudit.operators.prompts import QUESTION_KEY, explode_prompt_questions
from callaudit.operators.redaction import Redactor
from callaudit.operators.responses import VERDICT_KEY, parse_prompt_ids
from callaudit.operators.rubric import normalize_question_keys
from callaudit.plans import verdicts
from callaudit.plans.archive import archive_audio, archive_transcripts
from callaudit.plans.evaluate import EvaluationResult, evaluate_pending_calls
from callaudit.plans.ingest import ingest_transcripts
from callaudit.plans.open_scripts import open_scripts
from callaudit.plans.redact import draft_redacted_calls, store_redacted_calls
from callaudit.plans.run import Run
from callaudit.schemas import FILE_KEY
from callaudit.session import broadcast_if_small, materialize_parquet

# Evaluator answers carry the side and tag of their question, so both are part of the verdict's upsert key.
ANSWER_KEY = (*VERDICT_KEY, "verification_type", "tag")


class AuditResult(NamedTuple):
    """The verdicts written by a run and its failed item count per stage."""

    verdicts: DataFrame
    failures: dict[str, int]

    @property
    def has_failed(self) -> bool:
        return bool(self.failures)


def audit_calls(
    run: Run, evaluator: Evaluator, redactor: Redactor | None = None, waves: int = 1
) -> AuditResult:
    """Ingest, archive, redact and evaluate calls, with each stage reading the previous stage's output.

    Evaluation uses each account's enabled settings, as does a `redactor` configured with the
    accounts. A failed item is logged and the run continues; a stage that raises aborts the run. To
    resume, call this again with the same run time: the final state matches an uninterrupted run.
    """
    ingest_transcripts(run)
    with open_scripts(run) as scripts:
        # Archiving audio is I/O-bound, so redact concurrently. Redacted calls are stored only if archiving succeeds.
        _, redacted_calls = run.together(
            lambda: archive_audio(run, scripts=scripts),
            lambda: draft_redacted_calls(run, scripts, redactor),
        )
        store_redacted_calls(run, scripts, redacted_calls)
        archive_transcripts(run, scripts=scripts)
    written_verdicts = record_evaluation(
        run, evaluate_pending_calls(run, evaluator, waves)
    )
    return AuditResult(written_verdicts, count_failures_by_stage(run))


def record_evaluation(run: Run, evaluation: EvaluationResult) -> DataFrame:
    """Store an evaluation's verdicts and responses, then mark fully answered calls as evaluated.

    An answer that produces no verdict is quarantined and logged, and its call stays pending.
    """
    answers = evaluation.answers
    tags = run.read("evaluation_tags")
    questions = get_rubric_questions(run.read("scenarios"), tags)

    def store_responses() -> DataFrame:
        parsed = parse_prompt_ids(evaluation.responses).withColumn(
            "fault", F.lit(None).cast("string")
        )
        staged = materialize_parquet(parsed, compact=True)
        deliveries = verdicts.quarantine(
            run, find_unlinked_answers(answers, staged, questions, tags), staged
        )
        verdicts.store_responses(run, deliveries)
        return deliveries

    written_verdicts, deliveries = run.together(
        lambda: verdicts.upsert_verdicts(
            run, link_answers(answers, questions), answers, ANSWER_KEY
        ),
        store_responses,
    )
    verdicts.finish_split(run, deliveries)
    return written_verdicts


def count_failures_by_stage(run: Run) -> dict[str, int]:
    """Count the items per stage that failed on every attempt for this run time, including before a restart."""
    run_log = run.served(run.read("audit_log"))
    run_log = run_log.filter(
        run.is_own_log_row() & (F.col("component_id") != UNKNOWN_COMPONENT)
    )
    item_key = ["component_id", "account_id", "item_id", "file_name"]
    is_failure = F.col("status") == FAILED
    attempts, _ = split_by_keys(run_log, run_log.filter(is_failure), item_key)
    items = attempts.groupBy(*item_key).agg(F.bool_and(is_failure).alias("has_failed"))
    counts = items.filter("has_failed").groupBy("component_id").count().collect()
    return {COMPONENTS[component_id - 1]: n for component_id, n in sorted(counts)}


def stage_report(run: Run, audit: AuditResult) -> DataFrame:
    """Report the status and processed item count of each audit stage per account.

    `n_done` counts new scripts, moved recordings, redacted scripts and moved transcript files for
    this run time, and the verdicts in `audit`.
    """
    accounts = run.read("accounts")
    run_log = run.read("audit_log").filter(run.is_own_log_row())

    def get_logged_items(stage: str, *statuses: str) -> DataFrame:
        entries = run_log.filter(
            (F.col("component_id") == resolve_component(F.lit(stage)))
            & F.col("status").isin(*statuses)
        )
        return distinct_keys(entries, ["account_id", "item_id"])

    def get_archived_files(container: str) -> DataFrame:
        files = run.files.archive.read([container]).filter(
            F.col("archived_at") == run.now
        )
        return resolve_account(distinct_keys(files, FILE_KEY), accounts)

    items_by_stage = {
        Stage.INGEST: get_logged_items(Stage.INGEST, SUCCEEDED, FAILED),
        Stage.AUDIO: get_archived_files("audio"),
        Stage.REDACT: get_logged_items(Stage.REDACT, SUCCEEDED),
        Stage.ARCHIVE: get_archived_files("transcripts"),
        Stage.EVALUATE: audit.verdicts,
    }
    items = reduce(
        DataFrame.union,
        (
            df.select(
                "account_id", F.lit(AUDIT_SWITCHES[stage]).alias("component_name")
            )
            for stage, df in items_by_stage.items()
        ),
    )
    counts = items.groupBy(*items.columns).agg(F.count("*").alias("n_done"))
    statuses = get_stage_statuses(run.served(accounts), run.require_settings)
    return (
        statuses.join(counts, items.columns, "left")
        .select(*statuses.columns, "n_done")
        .fillna({"n_done": 0})
    )


def get_call_progress(run: Run) -> DataFrame:
    """Return each call's processing state and its verdict count for this run time, using only stored tables."""
    answers = run.read("answers").withColumnRenamed("side", "verification_type")
    run_verdicts = normalize_question_keys(
        run.read("verdicts").filter(F.col("updated_at") == run.now)
    )
    questions = explode_prompt_questions(run.read("prompts")).join(
        normalize_question_keys(run.read("scenarios")), list(QUESTION_KEY)
    )
    partial_counts = semi_join_keys(
        _count_questions(run_verdicts, questions),
        answers,
        ["script_id", "prompt_id", "verification_type"],
    )
    counts = partial_counts.groupBy("script_id").agg(
        F.sum("n_questions").alias("n_new_verdicts")
    )
    scripts = current_scripts(
        flag_repeats(run.read("scripts"), ["script_id"]),
        "account_id",
        "is_error",
        "is_redacted",
    )
    progress = flag_matching_keys(
        scripts, run.read("redacted_calls"), ["script_id"], "has_redacted_call"
    )
    return progress.join(counts, "script_id", "left").fillna({"n_new_verdicts": 0})


def _count_questions(stored_verdicts: DataFrame, expected: DataFrame) -> DataFrame:
    """Return partial `n_questions` counts that sum to the distinct scenario/tag pairs per call, prompt and side.

    Each question of a prompt maps to a bit, so a call's verdicts reduce to a few bitmaps before the shuffle.
    Bit positions are assigned from the `expected` questions, so the verdicts are scanned only once. An
    unexpected question is still counted: its scenario id is its bit position, in separate bitmaps per tag.
    """
    prompt_key = ["prompt_id", "verification_type"]
    question_key = list(ANSWER_KEY[1:])
    bit_position = F.row_number().over(
        Window.partitionBy(*prompt_key).orderBy(*question_key)
    )
    bit_lookup = broadcast_if_small(
        distinct_keys(expected, question_key).withColumn("number", bit_position)
    )
    is_expected = F.col("number").isNotNull()
    indexed = (
        stored_verdicts.dropna(subset=question_key)
        .join(bit_lookup, question_key, "left")
        .withColumns(
            {
                "is_expected": is_expected,
                "tag": F.when(is_expected, "").otherwise(F.col("tag")),
                "number": F.coalesce("number", "scenario_id"),
            }
        )
    )
    return indexed.groupBy(
        "script_id",
        *prompt_key,
        "is_expected",
        "tag",
        F.shiftright("number", 6).alias("word"),
    ).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, pmod(number, 64))"))).alias(
            "n_questions"
        )
    )
