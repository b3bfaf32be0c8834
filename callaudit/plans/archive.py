"""Move the files of ingested calls to the archive and flag their scripts as archived."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators import archive
from callaudit.operators.audit_log import SUCCEEDED, Stage, outcome_status
from callaudit.operators.keyed import skew_join, semi_join_keys
from callaudit.plans.open_scripts import OpenScripts, open_scripts
from callaudit.plans.run import Run
from callaudit.schemas import SCRIPT_VERSION_KEY
from callaudit.session import materialize_parquet


class ArchivedTranscripts(NamedTuple):
    """Archive status of each matched file and each eligible batch. A batch with no files has an empty status."""

    files: DataFrame
    batches: DataFrame


def archive_audio(
    run: Run, match_substring: bool = False, scripts: OpenScripts | None = None
) -> DataFrame:
    """Archive the recordings of successfully ingested calls, and return the moved files.

    A file matches if its stem equals the audio id or, with `match_substring`, if its path contains the id.
    """
    run.files.require_locations()
    with open_scripts(run, scripts) as scripts:
        states = run.served(scripts.states, Stage.AUDIO)
        archivable = archive.get_archivable_audio_ids(states)
        plan_moves = (
            archive.plan_audio_archive_by_substring
            if match_substring
            else archive.plan_audio_archive
        )
        moves = run.files.move(
            "audio", lambda files: plan_moves(files, archivable), run.now
        )

        recordings = moves.groupBy(*archive.RECORDING_KEY_COLS).agg(
            F.count("problem").alias("n_left")
        )
        archived = semi_join_keys(
            states, recordings.filter("n_left = 0"), archive.RECORDING_KEY_COLS
        )
        _log_moves_and_flag_scripts(
            run, Stage.AUDIO, moves, "audio_id", scripts, archived, "is_audio_archived"
        )
    script_counts = states.groupBy(*archive.RECORDING_KEY_COLS).agg(
        F.count("*").alias("n_scripts")
    )
    moved = skew_join(
        moves.filter(F.col("problem").isNull()),
        script_counts,
        archive.RECORDING_KEY_COLS,
    )
    return moved.select("account_name", "path", "audio_id", "n_bytes", "n_scripts")


def archive_transcripts(
    run: Run, scripts: OpenScripts | None = None
) -> ArchivedTranscripts:
    """Archive all files of ingested batches under the run date, and return the status per file and per batch."""
    with open_scripts(run, scripts) as scripts:
        states = run.served(scripts.states, Stage.ARCHIVE)
        archivable = archive.get_archivable_batches(states)
        moves = run.files.move(
            "transcripts",
            lambda files: archive.plan_transcript_archive(files, archivable, run.day),
            run.now,
        )

        batches = archive.aggregate_batch_statuses(moves)
        archived = semi_join_keys(
            states,
            batches.filter(F.col("batch_status") == SUCCEEDED),
            archive.BATCH_KEY_COLS,
        )
        _log_moves_and_flag_scripts(
            run,
            Stage.ARCHIVE,
            moves,
            "batch_id",
            scripts,
            archived,
            "is_transcript_archived",
        )
    files = skew_join(moves, batches, archive.BATCH_KEY_COLS).withColumn(
        "status", outcome_status(F.col("problem").isNotNull())
    )
    return ArchivedTranscripts(
        files.select(
            "account_name", "path", "batch_id", "destination", "status", "batch_status"
        ),
        archivable.join(batches, list(archive.BATCH_KEY_COLS), "left").fillna(
            {"batch_status": ""}
        ),
    )


def _log_moves_and_flag_scripts(
    run: Run,
    stage: str,
    moves: DataFrame,
    id_col: str,
    scripts: OpenScripts,
    archived: DataFrame,
    flag_col: str,
) -> None:
    """Log this run's moves and set `flag_col` on archived scripts. Moves from other runs are already logged."""
    outcomes = run.outcomes(
        stage, moves.filter(F.col("archived_at") == run.now), id_col, "problem", "path"
    )
    unflagged = archived.filter(~F.col(flag_col)).select(*SCRIPT_VERSION_KEY)
    run.together(
        lambda: run.log(outcomes, stage),
        lambda: scripts.mark(flag_col, materialize_parquet(unflagged)),
    )
