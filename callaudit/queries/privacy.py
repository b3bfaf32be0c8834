"""Queries for PII detection and redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callaudit.functions.times import timestamp_literal
from callaudit.models.entities import EntityModel
from callaudit.models.stand_ins import cue_tagger
from callaudit.operators import redaction
from callaudit.operators.keyed import current_calls, current_scripts, flag_matching_keys
from callaudit.operators.redaction import Redactor
from callaudit.plans import redact
from callaudit.queries.snapshot import RUN_TIME, new_run, tables
from callaudit.schemas import TEXT_COLUMNS


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each call, with their type, position and raw value."""
    scripts, terms = tables(spark, data_dir, "scripts", "pii_terms")
    return redaction.detect_pii(
        current_scripts(scripts, *TEXT_COLUMNS), Redactor(terms), keep_values=True
    )


def pii_exposure_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII exposure by entity type, account, month and side."""
    scripts, terms = tables(spark, data_dir, "scripts", "pii_terms")
    return redaction.summarize_pii_exposure(scripts, Redactor(terms))


def redact_pending_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run redaction and return all redacted calls, each marked as inserted, replaced or kept."""
    run = new_run(spark, data_dir)
    before = run.read("redacted_calls")
    upserted = flag_matching_keys(
        redact.redact_pending_scripts(run), before, ["script_id"], "was_stored"
    )
    changes = upserted.select(
        "script_id",
        F.when(F.col("was_stored"), "replaced").otherwise("inserted").alias("change"),
    )
    after = current_calls(run.read("redacted_calls")).drop("created_at")
    return after.join(changes, "script_id", "left").fillna({"change": "kept"})


def store_pii_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run redaction and return the PII audit trail: each finding's type and position, without the raw value."""
    run = new_run(spark, data_dir)
    redact.redact_pending_scripts(run)
    return run.read("pii_trail").select("script_id", F.inline("findings")).drop("value")


def redact_by_account_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact pending calls using each account's entity types and allow list."""
    scripts, terms, accounts = tables(
        spark, data_dir, "scripts", "pii_terms", "accounts"
    )
    calls = redaction.filter_pending_redaction(scripts).select(
        "script_id", "account_id", *TEXT_COLUMNS
    )
    return redaction.redact_single_pass(calls, Redactor(terms, accounts=accounts))


def redact_with_entity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact pending calls, including names and spoken dates that only an entity model detects."""
    scripts, terms = tables(spark, data_dir, "scripts", "pii_terms")
    redactor = Redactor(terms, entity_model=EntityModel(cue_tagger))
    calls = redaction.redact_calls(
        redaction.filter_pending_redaction(scripts),
        redactor,
        timestamp_literal(RUN_TIME),
        with_trail=True,
    )
    return calls.select(
        "script_id",
        "account_id",
        *TEXT_COLUMNS,
        "is_agent_redacted",
        "is_customer_redacted",
        F.array_size("findings").alias("n_findings"),
    )


def repair_redacted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact residual PII in stored calls, and return one row per repaired side."""
    return redact.repair_redacted_calls(new_run(spark, data_dir))


def redact_verdict_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-generated summaries that contained PII, redacted for publication."""
    verdicts, terms = tables(spark, data_dir, "verdicts", "pii_terms")
    return redaction.redact_summaries(verdicts, Redactor(terms))
