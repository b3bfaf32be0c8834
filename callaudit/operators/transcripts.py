"""Parse transcript files into scripts with agent and customer text. A malformed file becomes an error script."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions import json_objects as js
from callaudit.functions.expressions import first_where, let
from callaudit.functions.text import file_stem
from callaudit.functions.times import utc_period
from callaudit.operators.accounts import resolve_account
from callaudit.operators.keyed import distinct_keys, least_per_key
from callaudit.schemas import SCRIPT_COLUMNS

# Transcript format: the JSON key of the phrase list, the speaker channels, and the marker phrases.
PHRASES_KEY = "combinedRecognizedPhrases"
CUSTOMER_CHANNEL, AGENT_CHANNEL = 0, 1
UNAUTHENTICATED_MARKER = "unauthenticated"
EXPIRED_LICENCE_MARKER = "windows, the license got expired."
MAX_NON_BATCH_SEGMENT_LENGTH = 30

# Error message for each fault code. A document without phrases uses its own `details` field instead.
FAULT_MESSAGES = {
    "invalid_json": "Invalid JSON",
    "no_batch": "Batch id not found",
    "no_agent": "Agent transcript not found",
    "no_customer": "Customer transcript not found",
    "empty_text": "Json is not in expected format",
    "licence": EXPIRED_LICENCE_MARKER,
}


def is_transcript() -> Column:
    return (F.col("container") == "transcripts") & F.col("path").contains(".json")


def derive_script_id(files: DataFrame) -> DataFrame:
    """Filter to transcript files and derive their batch, audio and script ids from the account name and path.

    The batch id comes from the first long path segment. Without one, the script id uses the path's MD5 hash.
    """
    batch_folder = first_where(
        F.split("path", "/"),
        lambda segment: F.length(segment) > MAX_NON_BATCH_SEGMENT_LENGTH,
    )
    return (
        files.filter(is_transcript())
        .withColumns(
            {
                "batch_id": F.replace(batch_folder, F.lit("-")),
                "audio_id": file_stem("path"),
            }
        )
        .withColumn(
            "script_id",
            F.concat_ws(
                "_", "account_name", F.coalesce("batch_id", F.md5("path")), "audio_id"
            ),
        )
    )


def find_new_transcripts(files: DataFrame, scripts: DataFrame) -> DataFrame:
    """Return the first file by path for each call not yet ingested, without reading file contents."""
    first_files = least_per_key(
        derive_script_id(files), ["script_id"], ["path", "account_name"]
    )
    return first_files.join(
        distinct_keys(scripts, ["script_id"]), "script_id", "left_anti"
    )


def split_channels(files: DataFrame, phrases_key: str = PHRASES_KEY) -> DataFrame:
    """Parse `body` into `document`, and add each side's first phrase and its text."""

    def get_first_phrase(channel: int) -> Column:
        return first_where(
            F.col("document.phrases"), lambda phrase: phrase["channel"] == channel
        )

    return (
        files.withColumn("document", _parse_document(F.col("body"), phrases_key))
        .withColumns(
            {
                "agent": get_first_phrase(AGENT_CHANNEL),
                "customer": get_first_phrase(CUSTOMER_CHANNEL),
            }
        )
        .withColumns(
            {
                f"{side}_text": F.nullif(f"{side}.display", F.lit(""))
                for side in ("agent", "customer")
            }
        )
    )


def _parse_document(body: Column, phrases_key: str) -> Column:
    """Parse `body` into a struct with a `phrases` array, or null if it is not a strictly valid JSON object.

    Documents that match the schema are parsed in one pass. The rest fall back to per-value parsing, so
    one malformed entry does not discard the others. Both paths accept only JSON strings as call text.
    """
    schema = f"` {phrases_key}`: array<struct<` channel`: double, ` display`: string>>"

    def to_document(parsed: Column, phrases: Column) -> Column:
        return F.when(parsed.isNotNull(), F.struct(phrases.alias("phrases")))

    def parse_typed_phrase(phrase: Column) -> Column:
        return F.struct(
            phrase[" channel"].alias("channel"),
            js.as_string(phrase[" display"]).alias("display"),
        )

    def parse_typed_document(parsed: Column) -> Column:
        return to_document(
            parsed, F.transform(parsed[f" {phrases_key}"], parse_typed_phrase)
        )

    def parse_raw_phrase(value: Column) -> Column:
        channel = js.nested_value(value, "channel")
        return F.struct(
            F.when(js.as_string(channel).isNull(), channel.try_cast("double")).alias(
                "channel"
            ),
            js.as_string(js.nested_value(value, "display")).alias("display"),
        )

    def parse_raw_document(entries: Column) -> Column:
        return to_document(
            entries,
            F.transform(
                js.as_list(js.entry_value(entries, phrases_key)), parse_raw_phrase
            ),
        )

    return F.coalesce(
        let(js.parse_typed_object(body, schema), parse_typed_document),
        let(js.parse_object_entries(body, lenient=False), parse_raw_document),
    )


def classify_transcripts(documents: DataFrame) -> DataFrame:
    """Add `fault` to the output of `split_channels`: the first failed check, or null if the document is valid."""
    fault = (
        F.when(F.col("document").isNull(), "invalid_json")
        .when(F.col("batch_id").isNull(), "no_batch")
        .when(F.col("document.phrases").isNull(), "no_phrases")
        .when(F.col("agent").isNull(), "no_agent")
        .when(F.col("agent_text").isNull(), "empty_text")
        .when(F.col("customer").isNull(), "no_customer")
        .when(F.col("customer_text").isNull(), "empty_text")
        .when(F.lower("customer_text").contains(EXPIRED_LICENCE_MARKER), "licence")
    )
    return documents.withColumn("fault", fault)


def extract_side_texts(files: DataFrame, phrases_key: str = PHRASES_KEY) -> DataFrame:
    """Add each file's `fault`, agent text and customer text. The agent text is null for an expired licence notice."""
    documents = classify_transcripts(split_channels(files, phrases_key))
    return documents.withColumn(
        "agent_text", F.when(~F.col("fault").eqNullSafe("licence"), F.col("agent_text"))
    )


def flag_unauthenticated(calls: DataFrame) -> DataFrame:
    """Add `is_unauthenticated`: whether the customer text contains the marker, or null if that text is missing."""
    return calls.withColumn(
        "is_unauthenticated", F.lower("customer_text").contains(UNAUTHENTICATED_MARKER)
    )


def to_scripts(
    files: DataFrame,
    accounts: DataFrame,
    run_time: Column,
    phrases_key: str = PHRASES_KEY,
) -> DataFrame:
    """Build initial rows for the scripts table from files with ids from `derive_script_id`."""
    fault = F.col("fault")
    details = F.when(fault == "no_phrases", js.string_field("body", "details"))
    for code, message in FAULT_MESSAGES.items():
        details = details.when(fault == code, message)

    calls = flag_unauthenticated(
        extract_side_texts(resolve_account(files, accounts), phrases_key)
    )
    return calls.withColumns(
        {
            "is_error": fault.isNotNull(),
            "details": details,
            "is_redacted": F.lit(False),
            "is_audio_archived": F.lit(False),
            "is_transcript_archived": F.lit(False),
            "created_at": run_time,
            "period": utc_period(run_time),
        }
    ).select(*SCRIPT_COLUMNS, "path")
