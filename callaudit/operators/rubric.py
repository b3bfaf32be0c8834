"""Clean uploaded rubric rows and register their tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.text import normalize_label
from callaudit.operators.accounts import STANDARD_ACCOUNT
from callaudit.operators.keyed import flag_matching_keys
from callaudit.operators.ordering import with_serial

# Boolean values accepted in uploaded sheets.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def get_registered_tags(tags: DataFrame) -> DataFrame:
    """Return one row per normalized tag in the registry, with its lowest id."""
    return (
        tags.withColumn("tag", normalize_label("tag"))
        .groupBy("tag")
        .agg(F.min("tag_id").alias("tag_id"))
    )


def normalize_question_keys(df: DataFrame) -> DataFrame:
    """Normalize the tag and verification type of scenarios or verdicts for use as join keys."""
    return df.withColumns(
        {
            "tag": normalize_label("tag"),
            "verification_type": normalize_label("verification_type"),
        }
    )


def normalize_rubric(df: DataFrame) -> DataFrame:
    """Lowercase `question` and `criteria`, replace slashes with "(or)", and remove periods and ellipses."""

    def normalize_text(name: str) -> Column:
        return F.lower(
            F.regexp_replace(F.replace(name, F.lit("/"), F.lit("(or)")), "[.…]", "")
        )

    return df.withColumns(
        {"question": normalize_text("question"), "criteria": normalize_text("criteria")}
    )


def cast_rubric(df: DataFrame) -> DataFrame:
    """Cast string columns to their types. An invalid value becomes null and its column is listed in `bad_cells`."""

    def parse_boolean(name: str) -> Column:
        return F.when(normalize_label(name).isin(*TRUE_VALUES), True).when(
            normalize_label(name).isin(*FALSE_VALUES), False
        )

    id_text = F.trim("scenario_id")
    timestamp_text = F.trim("created_at")
    utc_text = F.concat(F.rpad(timestamp_text, 19, " 00:00:00"), F.lit("Z"))
    required = {
        "scenario_id": F.when(id_text.rlike(r"\A[0-9]+\z"), id_text.try_cast("bigint")),
        "tag": F.nullif(normalize_label("tag"), F.lit("")),
    }
    optional = {
        "is_unauth_tag": parse_boolean("is_unauth_tag"),
        "is_enabled": parse_boolean("is_enabled"),
        "created_at": F.when(
            timestamp_text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp")
        ),
    }
    bad_cells = F.array(
        *[F.when(parsed.isNull(), name) for name, parsed in required.items()],
        *[
            F.when(parsed.isNull() & (F.trim(name) != ""), name)
            for name, parsed in optional.items()
        ],
    )
    return df.withColumns(
        {**required, **optional, "bad_cells": F.array_join(bad_cells, ", ")}
    )


def classify_rubric_rows(sheets: DataFrame, tags: DataFrame) -> DataFrame:
    """Add an `outcome` and `reason` to each uploaded row: rejected if invalid, skipped if its tag exists, else added."""
    flagged = flag_matching_keys(
        cast_rubric(normalize_rubric(sheets)),
        get_registered_tags(tags),
        ["tag"],
        "is_known",
    )
    is_invalid = F.col("bad_cells") != ""
    return flagged.withColumns(
        {
            "outcome": F.when(is_invalid, "rejected")
            .when(F.col("is_known"), "skipped")
            .otherwise("added"),
            "reason": F.when(
                is_invalid, F.concat(F.lit("Cannot read "), "bad_cells")
            ).when(F.col("is_known"), "The tag is already registered"),
        }
    ).drop("bad_cells", "is_known")


def flag_standard_rows(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `is_standard`: whether the row belongs to the account that owns the standard rubric."""
    standard_accounts = accounts.filter(
        F.lower("account_name") == STANDARD_ACCOUNT.lower()
    )
    return flag_matching_keys(df, standard_accounts, ["account_id"], "is_standard")


def assign_tag_ids(
    added: DataFrame, tags: DataFrame, accounts: DataFrame, run_time: Column
) -> DataFrame:
    """Build registry rows for new tags, with sequential ids in scenario order after the highest existing id."""
    new_tags = (
        flag_standard_rows(added, accounts)
        .groupBy("tag")
        .agg(
            F.min("scenario_id").alias("first_scenario_id"),
            F.bool_or("is_standard").alias("is_standard"),
            F.min("created_by").alias("created_by"),
        )
    )
    max_tag_id = tags.agg(F.max("tag_id")).first()[0] or 0
    return with_serial(
        new_tags, ["first_scenario_id", "tag"], "tag_id", after=max_tag_id
    ).select(
        "tag_id",
        "tag",
        "is_standard",
        run_time.alias("created_at"),
        run_time.alias("updated_at"),
        "created_by",
    )


def latest_tags(tags: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` tags with the highest ids."""
    return tags.orderBy(*[F.desc(name) for name in tags.columns]).limit(k)
