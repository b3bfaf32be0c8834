"""Streaming jobs for the audit stages. State never expires, so late-arriving data is always processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.models.evaluators import Evaluator
from callaudit.operators import responses
from callaudit.operators.accounts import attach_settings
from callaudit.operators.audit_log import Stage
from callaudit.operators.evaluation import (
    build_requests,
    is_fully_redacted,
    link_answers,
    get_rubric_questions,
)
from callaudit.operators.keyed import greatest_per_key, least_per_key, semi_join_keys
from callaudit.operators.redaction import Redactor, is_pending_redaction, redact_calls
from callaudit.operators.responses import VERDICT_KEY
from callaudit.operators.transcripts import (
    is_transcript,
    find_new_transcripts,
    to_scripts,
)
from callaudit.schemas import CALL_COLUMNS, SCRIPT_COLUMNS, TABLES, TableLayout
from callaudit.session import checkpoint
from callaudit.sources.tables import Table, Warehouse
from callaudit.streaming.core import Source, StreamJob, TranscriptFolders, batch_time


class IngestStream(StreamJob):
    """Ingest `landing_files` as they arrive, storing one script per call not already in the warehouse.

    Files for the same call are deduplicated by keeping the smallest path, regardless of arrival order.
    """

    file_order = ("path", "account_name")

    def __init__(
        self, source: Source | TranscriptFolders, folder: str, warehouse: Warehouse
    ):
        super().__init__(source, folder)
        self.warehouse = warehouse
        columns = f"{TABLES['scripts'].columns}, path string"
        self.scripts = self.table(
            "scripts",
            columns,
            ["script_id"],
            order=self.file_order,
            settle=least_per_key,
        )
        self.swept = Table(self.spark, f"{folder}/swept_scripts", TableLayout(columns))

    def stream(self) -> DataFrame:
        return self.source.stream().filter(is_transcript()).drop("content")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.scripts.append(self._to_scripts(batch), batch_no)

    def sweep(self) -> None:
        """Ingest files skipped by the streaming file source. Safe to call while the stream is running."""
        if isinstance(self.source, TranscriptFolders):
            self.swept.append(
                self._to_scripts(self.source.overlooked(self.swept.read()))
            )

    def catch_up(self) -> DataFrame:
        self.sweep()
        return super().catch_up()

    def result(self) -> DataFrame:
        scripts = self.scripts.read().drop("batch_no")
        if self.swept.has_files():
            scripts = least_per_key(
                scripts.unionByName(self.swept.read()), ["script_id"], self.file_order
            )
        return scripts.select(*SCRIPT_COLUMNS)

    def _to_scripts(self, files: DataFrame) -> DataFrame:
        new_transcripts = find_new_transcripts(files, self.warehouse.read("scripts"))
        return to_scripts(
            new_transcripts, self.warehouse.read("accounts"), F.current_timestamp()
        )


class RedactionStream(StreamJob):
    """Redact pending `scripts` as they arrive, keeping the latest version of each call.

    Ties on creation time are broken by raw text. The state store therefore contains each call's
    unredacted text, and the job's checkpoint needs the same protection as the scripts.
    """

    output_mode = "update"

    def __init__(self, source: Source, folder: str, redactor: Redactor):
        super().__init__(source, folder)
        self.redactor = redactor
        self.calls = self.table(
            "redacted_calls", TABLES["redacted_calls"].columns, ["script_id"]
        )

    def stream(self) -> DataFrame:
        """Return the latest version of each call in the batch. `is_new` is false if an earlier batch delivered it."""
        pending = (
            self.source.stream()
            .filter(is_pending_redaction())
            .withColumn("seniority", -batch_time())
        )
        latest = greatest_per_key(pending, ["script_id"], ["created_at"])
        return latest.withColumn("is_new", F.col("seniority") == -batch_time())

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.redact(batch, batch_no)

    def redact(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Redact, write and return the calls that have a new version in this batch."""
        return self.calls.append(
            redact_calls(batch.filter("is_new"), self.redactor, F.current_timestamp()),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.calls.read().select(*CALL_COLUMNS)


class AuditStream(RedactionStream):
    """Redact and evaluate `scripts` as they arrive. A newer script replaces all verdicts for its call."""

    def __init__(
        self,
        source: Source,
        folder: str,
        warehouse: Warehouse,
        evaluator: Evaluator,
        redactor: Redactor | None = None,
    ):
        super().__init__(
            source, folder, redactor or Redactor(warehouse.read("pii_terms"))
        )
        self.warehouse = warehouse
        self.evaluator = evaluator
        self.answers = self.table(
            "answers", TABLES["answers"].columns, ["script_id", "prompt_id", "side"]
        )
        self.verdicts = self.table(
            "verdicts",
            """script_id string, scenario_id bigint, prompt_id bigint, verification_type string, tag string,
               account_id string, status string, summary string, tag_id bigint, period string""",
            [*VERDICT_KEY, "verification_type", "tag"],
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        read = self.warehouse.read
        requests = build_requests(
            self.redact(batch, batch_no).filter(is_fully_redacted()), read("prompts")
        )
        evaluated = self.evaluator(
            attach_settings(requests, read("accounts"), Stage.EVALUATE)
        )
        answers = self.answers.append(
            evaluated.withColumn("evaluated_at", F.current_timestamp()), batch_no
        )
        questions = get_rubric_questions(read("scenarios"), read("evaluation_tags"))
        self.verdicts.append(link_answers(answers, questions), batch_no)

    def result(self) -> DataFrame:
        return self._of_newest_versions(self.verdicts.read())

    def errors(self) -> DataFrame:
        """Return the requests on which the evaluator failed."""
        return self._of_newest_versions(self.answers.read()).filter(
            F.col("error").isNotNull()
        )

    def _of_newest_versions(self, df: DataFrame) -> DataFrame:
        return semi_join_keys(df, self.calls.read(), ["script_id", "batch_no"]).drop(
            "batch_no"
        )


class ResponseStream(StreamJob):
    """Parse `model_responses` into verdicts as they arrive. An older response never overwrites a newer one."""

    def __init__(self, source: Source, folder: str, warehouse: Warehouse):
        super().__init__(source, folder)
        self.warehouse = warehouse
        self.quarantine = self.table(
            "quarantine", TABLES["quarantine"].columns, ["response_id"]
        )
        self.verdicts = self.table(
            "verdicts",
            """script_id string, scenario_id bigint, prompt_id bigint, status string, summary string,
               response_id string, updated_at timestamp, account_id string, verification_type string,
               tag_id bigint, tag string""",
            VERDICT_KEY,
            order=["updated_at", "response_id", "batch_no"],
        )

    def stream(self) -> DataFrame:
        return self.source.stream()

    def store(self, batch: DataFrame, batch_no: int) -> None:
        read = self.warehouse.read
        deliveries = responses.with_account(
            responses.deduplicate_deliveries(batch), read("accounts")
        )
        decoded = checkpoint(
            responses.with_answers(responses.validate_responses(deliveries))
        )
        links = responses.build_rubric_links(read("scenarios"), read("prompts"))
        linked = responses.link_responses(decoded, read("evaluation_tags"), links)
        self.quarantine.append(
            responses.build_quarantine_rows(responses.filter_rejected(linked), decoded),
            batch_no,
        )
        self.verdicts.append(
            responses.select_latest_verdicts(linked).withColumnRenamed(
                "received_at", "updated_at"
            ),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().select(*self.verdicts.columns)
