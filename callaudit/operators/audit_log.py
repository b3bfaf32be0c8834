"""Build the audit log, which has one row for each attempt by a stage to process an item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.functions.times import utc_period

SUCCEEDED, FAILED = "Succeeded", "Failed"


class Stage:
    """Stage names used in the audit log and in account settings."""

    AUDIO = "Audio"
    INGEST = "Transcript"
    REDACT = "PII transcript"
    ARCHIVE = "Archive"
    ARCHIVE_PROMPT = "Prompt ADLS file archive"
    REGISTER_PROMPT = "Prompt table insert"
    EVALUATE = "Promptsresults table insert"


# A stage's component id is its 1-based position in this tuple.
COMPONENTS = (
    Stage.AUDIO,
    Stage.INGEST,
    Stage.REDACT,
    Stage.ARCHIVE,
    Stage.ARCHIVE_PROMPT,
    Stage.REGISTER_PROMPT,
    Stage.EVALUATE,
)
UNKNOWN_COMPONENT = -1


def outcome_status(has_failed: Column) -> Column:
    return F.when(has_failed, FAILED).otherwise(SUCCEEDED)


def resolve_component(stage_name: Column | str) -> Column:
    """Look up the component id for a stage name, ignoring case."""
    position = F.array_position(
        F.lit([component.lower() for component in COMPONENTS]), F.lower(stage_name)
    )
    return F.when(position > 0, position).otherwise(UNKNOWN_COMPONENT).cast("int")


def to_log_rows(outcomes: DataFrame) -> DataFrame:
    """Deduplicate outcomes and convert them to log rows. The input must include `account_id`.

    `log_id` is a hash of the whole outcome, so a retried write can detect rows that are already logged.
    """
    hash_cols = [name for name in outcomes.columns if name != "logged_at"]
    return outcomes.distinct().select(
        stable_id(*hash_cols, F.unix_micros("logged_at")).alias("log_id"),
        "account_id",
        resolve_component("component_name").alias("component_id"),
        "item_id",
        "file_name",
        "status",
        normalize_details("details").alias("details"),
        F.col("logged_at").alias("created_at"),
        utc_period("logged_at").alias("period"),
    )


def normalize_details(details: Column | str) -> Column:
    """Lowercase the details and remove apostrophes to match the log format."""
    return F.replace(F.lower(details), F.lit("'"))
