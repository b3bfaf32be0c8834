"""Explicit schemas for all stored tables. Schemas are never inferred from files."""

from __future__ import annotations

from typing import NamedTuple


class TableLayout(NamedTuple):
    """A table's schema, as Spark DDL, and its string partition column.

    `is_open` is a predicate matching the rows that later runs will update. They are stored in separate
    partitions, so updating them does not rewrite finalized rows.
    """

    columns: str
    partition: str | None = None
    is_open: str | None = None


CONTAINERS = ("audio", "transcripts", "prompts")
FILE_KEY = ("account_name", "container", "path")

SCRIPT_COLUMNS = (
    "script_id",
    "account_id",
    "account_name",
    "batch_id",
    "audio_id",
    "agent_text",
    "customer_text",
    "is_error",
    "details",
    "is_unauthenticated",
    "is_redacted",
    "is_audio_archived",
    "is_transcript_archived",
    "created_at",
    "period",
)

# Identifies one stored version of a script.
SCRIPT_VERSION_KEY = ("script_id", "created_at", "period")

SCRIPT_IS_OPEN = (
    "NOT (is_error OR is_redacted AND is_audio_archived) OR NOT is_transcript_archived"
)

CALL_COLUMNS = (
    "script_id",
    "account_id",
    "agent_text",
    "customer_text",
    "is_agent_redacted",
    "is_customer_redacted",
    "is_unauthenticated",
    "is_evaluated",
    "created_at",
    "redacted_at",
    "period",
)

SCENARIO_COLUMNS = (
    "scenario_id",
    "account_id",
    "category",
    "source",
    "criticality",
    "tag",
    "question",
    "criteria",
    "explanation",
    "example",
    "verification_type",
    "is_unauth_tag",
    "is_enabled",
    "created_at",
    "updated_at",
    "created_by",
)

SIDES = ("agent", "customer")
TEXT_COLUMNS = ("agent_text", "customer_text")

RUBRIC_SHEET_SCHEMA = ", ".join(f"{name} string" for name in SCENARIO_COLUMNS)
ANSWER_LIST_TYPE = "array<struct<tag: string, status: string, summary: string>>"

TABLES = {
    "accounts": TableLayout(
        """
        account_id string, account_name string, is_enabled boolean, created_at timestamp, updated_at timestamp,
        settings array<struct<component_name: string, parameter_type: string, parameter_json: string,
                              timeout_seconds: int, num_workers: int, is_enabled: boolean>>"""
    ),
    "pii_terms": TableLayout("term string, entity_type string"),
    "rubric_uploads": TableLayout(
        f"upload_file string, row_no bigint, {RUBRIC_SHEET_SCHEMA}"
    ),
    "evaluation_tags": TableLayout("""
        tag_id bigint, tag string, is_standard boolean, created_at timestamp, updated_at timestamp,
        created_by string"""),
    "scenarios": TableLayout("""
        scenario_id bigint, account_id string, category string, source string, criticality string, tag string,
        question string, criteria string, explanation string, example string, verification_type string,
        is_unauth_tag boolean, is_enabled boolean, created_at timestamp, updated_at timestamp,
        created_by string"""),
    "prompts": TableLayout(
        """
        prompt_id bigint, account_id string, verification_type string, prompt_text string, is_enabled boolean,
        created_at timestamp, updated_at timestamp, created_by string, file_id string"""
    ),
    "landing_files": TableLayout(
        """
        path string, container string, account_name string, modified_at timestamp, body string,
        content binary""",
        "container",
    ),
    "archived_files": TableLayout(
        """
        path string, container string, account_name string, modified_at timestamp, destination string,
        archived_at timestamp, n_bytes bigint, digest bigint, body string, content binary""",
        "container",
    ),
    "transcriptions": TableLayout("""
        account_name string, path string, status string, n_channels int, transcript_path string, body string,
        transcribed_at timestamp"""),
    "scripts": TableLayout(
        """
        script_id string, account_id string, account_name string, batch_id string, audio_id string,
        agent_text string, customer_text string, is_error boolean, details string, is_unauthenticated boolean,
        is_redacted boolean, is_audio_archived boolean, is_transcript_archived boolean, created_at timestamp,
        period string""",
        "period",
        SCRIPT_IS_OPEN,
    ),
    "known_scripts": TableLayout("n_words bigint, word_no bigint, bits bigint"),
    "redacted_calls": TableLayout(
        """
        script_id string, account_id string, agent_text string, customer_text string, is_agent_redacted boolean,
        is_customer_redacted boolean, is_unauthenticated boolean, is_evaluated boolean, created_at timestamp,
        redacted_at timestamp, period string""",
        "period",
        "NOT is_evaluated",
    ),
    "pii_trail": TableLayout(
        """
        script_id string, account_id string,
        findings array<struct<side: string, start_pos: int, end_pos: int, entity_type: string, score: double,
                              value: string>>,
        is_complete boolean, redacted_at timestamp, period string""",
        "period",
        "NOT is_complete",
    ),
    "answers": TableLayout(
        f"""
        request_id string, script_id string, account_id string, prompt_id bigint, side string, response_no int,
        answers {ANSWER_LIST_TYPE}, error string, evaluated_at timestamp, period string""",
        "period",
    ),
    "model_responses": TableLayout("""
        response_id string, account_name string, script_id string, prompt_ids_json string, payload string,
        received_at timestamp, account_id string"""),
    "deliveries": TableLayout("""
        response_id string, account_id string, script_id string, agent_prompt_id bigint,
        customer_prompt_id bigint, fault string, is_processed boolean"""),
    "responses": TableLayout(
        """
        account_id string, script_id string, agent_prompt_id bigint, customer_prompt_id bigint,
        response_id string, payload string, n_deliveries bigint, is_enabled boolean, is_split boolean,
        created_at timestamp, updated_at timestamp, last_response_id string, period string""",
        "period",
        "NOT is_split",
    ),
    "quarantine": TableLayout(
        """
        response_id string, script_id string, faults array<struct<tag: string, reason: string>>,
        prompt_ids_json string, payload string, period string""",
        "period",
    ),
    "verdicts": TableLayout(
        """
        verdict_id string, account_id string, script_id string, scenario_id bigint, prompt_id bigint,
        verification_type string, tag_id bigint, tag string, status string, summary string, is_enabled boolean,
        created_at timestamp, updated_at timestamp, period string""",
        "period",
    ),
    "report": TableLayout(
        """
        serial_no bigint, script_id string, account_name string, tag string, is_unauthenticated boolean,
        is_unauth_tag boolean, category string, source string, criticality string, question string,
        criteria string, verification_type string, status string, summary string, executed_at timestamp"""
    ),
    "step_outcomes": TableLayout("""
        item_id string, account_name string, component_name string, file_name string, status string,
        details string, logged_at timestamp"""),
    "audit_log": TableLayout(
        """
        log_id string, account_id string, component_id int, item_id string, file_name string, status string,
        details string, created_at timestamp, period string""",
        "period",
    ),
}
