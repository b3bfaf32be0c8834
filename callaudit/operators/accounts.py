"""Join accounts and their per-stage settings onto rows so that one job can serve all tenants.

These joins use no broadcast hint: Spark auto-broadcasts the accounts table while its files are small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import first_where
from callaudit.functions.json_objects import string_field
from callaudit.operators.audit_log import Stage
from callaudit.operators.keyed import skew_join

UNKNOWN_ACCOUNT = "-1"
STANDARD_ACCOUNT = "StandardCallAudit"
DEFAULT_THRESHOLD = 3000

# Audit stages in execution order, mapped to the name of the settings entry that enables each one.
AUDIT_SWITCHES = {
    Stage.INGEST: Stage.INGEST,
    Stage.AUDIO: "Audio Archive",
    Stage.REDACT: Stage.REDACT,
    Stage.ARCHIVE: Stage.ARCHIVE,
    Stage.EVALUATE: Stage.EVALUATE,
}


def resolve_account(
    df: DataFrame, accounts: DataFrame, output_col: str = "account_id"
) -> DataFrame:
    """Add the smallest account id that matches `account_name` case-insensitively, or '-1' if none does."""
    lookup = accounts.groupBy(F.lower("account_name").alias("_account")).agg(
        F.min("account_id").alias(output_col)
    )
    resolved = skew_join(
        df.withColumn("_account", F.lower("account_name")), lookup, ["_account"], "left"
    )
    return resolved.drop("_account").fillna({output_col: UNKNOWN_ACCOUNT})


def _first_enabled_entry(name: str) -> Column:
    return first_where(
        F.col("settings"),
        lambda entry: entry["is_enabled"] & (entry["component_name"] == name),
    )


def get_stage_settings(accounts: DataFrame, stage: str) -> DataFrame:
    """Return each account's first enabled settings entry for the stage, omitting accounts without one."""
    return (
        accounts.select("account_id", _first_enabled_entry(stage).alias("entry"))
        .filter(F.col("entry").isNotNull())
        .select(
            "account_id",
            "entry.timeout_seconds",
            "entry.num_workers",
            "entry.parameter_json",
        )
    )


def get_stage_statuses(accounts: DataFrame, require_settings: bool = True) -> DataFrame:
    """Return one row per account and audit stage, with its `stage_no`, `component_name` and `status`.

    The first stage without an enabled settings entry is `disabled`, later stages are `not_started`,
    and the rest are `ran`. If `require_settings` is false, every stage is `ran`.
    """
    names = list(AUDIT_SWITCHES.values())
    disabled = [
        F.when(_first_enabled_entry(name).isNull(), stage_no)
        for stage_no, name in enumerate(names, 1)
    ]
    first_disabled = F.when(F.lit(require_settings), F.coalesce(*disabled))
    stage_no = F.col("place") + 1
    stages = accounts.select(
        "account_id",
        first_disabled.alias("stop"),
        F.posexplode(F.lit(names)).alias("place", "component_name"),
    )
    status = (
        F.when(stage_no == F.col("stop"), "disabled")
        .when(stage_no > F.col("stop"), "not_started")
        .otherwise("ran")
    )
    return stages.select(
        "account_id",
        stage_no.alias("stage_no"),
        "component_name",
        status.alias("status"),
    )


def get_enabled_accounts(accounts: DataFrame, stage: str) -> DataFrame:
    """Return the ids of accounts with the stage enabled. Audit stages also require all upstream stages enabled."""
    if stage not in AUDIT_SWITCHES:
        return get_stage_settings(accounts, stage).select("account_id")
    statuses = get_stage_statuses(accounts).filter(
        F.col("component_name") == AUDIT_SWITCHES[stage]
    )
    return statuses.filter("status = 'ran'").select("account_id")


def text_parameter(key: str) -> Column:
    """Extract a parameter from a `get_stage_settings` row; null if it is missing or the JSON is malformed."""
    return string_field("parameter_json", key)


def number_parameter(key: str) -> Column:
    """Parse a parameter as an integer; null unless it is a string of one to nine digits."""
    return F.regexp_extract(text_parameter(key), r"\A[0-9]{1,9}\z", 0).try_cast("int")


def list_parameter(key: str) -> Column:
    """Split a comma-separated parameter into an array without trimming its items."""
    return F.split(text_parameter(key), ",")


def attach_settings(df: DataFrame, accounts: DataFrame, stage: str) -> DataFrame:
    """Enrich each row with its account's timeout, worker count, model and size threshold for the stage."""
    settings = get_stage_settings(accounts, stage).select(
        "account_id",
        F.lit(True).alias("has_settings"),
        "timeout_seconds",
        "num_workers",
        text_parameter("model").alias("model"),
        number_parameter("threshold").alias("threshold"),
    )
    enriched = skew_join(df, settings, ["account_id"], "left").select(
        *df.columns, *settings.columns[1:]
    )
    return enriched.fillna({"has_settings": False, "threshold": DEFAULT_THRESHOLD})
