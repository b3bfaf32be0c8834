"""Transcribe recordings and ingest the transcripts into the scripts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.models.speech import Transcriber
from callaudit.operators.audit_log import SUCCEEDED, Stage
from callaudit.operators.bloom import build_bloom_filter, flag_possible_members
from callaudit.operators.keyed import anti_join_keys
from callaudit.operators.transcripts import (
    PHRASES_KEY,
    derive_script_id,
    find_new_transcripts,
    to_scripts,
)
from callaudit.plans.run import Run
from callaudit.schemas import FILE_KEY


def transcribe_recordings(
    run: Run,
    transcriber: Transcriber,
    path: str | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Write and return a transcript or error document for each pending recording that has neither.

    `path` limits the job to one recording, or to one folder of the audio container. Use `retry_failed`
    after a speech recognition outage to also retry recordings that have only error documents.
    """
    recordings = run.served(run.files.waiting("audio"))
    if path is not None:
        recordings = recordings.filter(
            (F.col("path") == path) | F.col("path").startswith(path.rstrip("/") + "/")
        )
    key_columns = ["account_name", "path"]
    processed = run.read("transcriptions").filter(
        (F.col("status") == SUCCEEDED) | F.lit(not retry_failed)
    )
    pending = anti_join_keys(recordings, processed, key_columns).dropDuplicates(
        key_columns
    )
    documents = transcriber.transcribe(run.files.load(pending, "audio"))
    return run.warehouse["transcriptions"].append(
        documents.withColumn("transcribed_at", run.now)
    )


def land_transcripts(run: Run) -> None:
    """Write stored transcriptions to the transcripts container, one batch per account and transcription run."""
    batch_hash = stable_id("account_name", F.unix_micros("transcribed_at"))
    batch_id = F.regexp_replace(
        batch_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    files = run.served(run.read("transcriptions")).select(
        "account_name",
        F.lit("transcripts").alias("container"),
        F.concat_ws("/", batch_id, "transcript_path").alias("path"),
        F.col("transcribed_at").alias("modified_at"),
        "body",
    )
    run.files.add(anti_join_keys(files, run.files.known("transcripts"), FILE_KEY))


def build_script_bloom_filter(run: Run) -> None:
    """Build and store a Bloom filter of all script ids, using about three bytes per id."""
    run.warehouse["known_scripts"].replace(
        build_bloom_filter(run.read("scripts"), "script_id")
    )


def prefilter_transcripts(run: Run) -> DataFrame:
    """Flag pending transcripts that may already be ingested, using only their paths and the stored Bloom filter."""
    files = run.served(run.files.waiting("transcripts")).select(*FILE_KEY).distinct()
    files_with_ids = derive_script_id(files).select("account_name", "path", "script_id")
    return flag_possible_members(
        files_with_ids, run.read("known_scripts"), "script_id", "maybe_known"
    )


def ingest_transcripts(run: Run, phrases_key: str = PHRASES_KEY) -> DataFrame:
    """Append a script for every landed call that is not stored in any period, and return the new scripts."""
    table = run.warehouse["scripts"]
    pending = run.served(run.files.waiting("transcripts"), Stage.INGEST)
    files = run.files.load(find_new_transcripts(pending, table.read()), "transcripts")
    with table.writing(
        to_scripts(files, run.read("accounts"), run.now, phrases_key).drop("path")
    ) as scripts:
        error = F.when(
            F.col("is_error"),
            F.coalesce("details", F.lit("The document has no phrases")),
        )
        run.log(
            run.outcomes(Stage.INGEST, scripts, "script_id", error, "audio_id"),
            Stage.INGEST,
        )
    return scripts
