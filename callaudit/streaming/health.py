"""Streaming jobs that monitor stage health from `step_outcomes` and transcription delay from `landing_files`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callaudit.functions.expressions import stable_id
from callaudit.functions.text import file_stem
from callaudit.functions.times import DAY_US, SECOND_US
from callaudit.operators.monitoring import ITEM_KEY, normalize_attempts
from callaudit.operators.transcripts import is_transcript
from callaudit.streaming.core import Source, StreamJob, batch_time

_ITEM_COLUMNS = ", ".join(f"{name} string" for name in ITEM_KEY)


def _with_row_id(outcomes: DataFrame) -> DataFrame:
    """Return normalized attempts with a deterministic `row_id` shared only by exact duplicates."""
    row_id = stable_id(*outcomes.drop("logged_at").columns, F.unix_micros("logged_at"))
    return normalize_attempts(outcomes.withColumn("row_id", row_id))


def _aggregate_counts(
    counts: DataFrame, key: Sequence[str], _: Sequence[str] = ()
) -> DataFrame:
    return counts.groupBy(*key).agg(
        F.min("started_at").alias("started_at"),
        *[F.max(name).alias(name) for name in ("ended_at", "batch_no")],
        *[F.sum(name).alias(name) for name in ("n_attempts", "n_failed")],
    )


class _AttemptCounts(StreamJob):
    """Count distinct attempts per group and time window.

    The state tracks the batch in which each attempt was first seen, and the sink stores per-batch
    increments. Unlike `dropDuplicates`, this aggregation combines duplicates before the shuffle.
    Late data is always counted by default. Setting `max_lateness`, such as "30 days", adds a watermark
    that drops later rows and bounds the state size.
    """

    output_mode = "update"

    def __init__(
        self,
        source: Source,
        folder: str,
        group_columns: Sequence[str],
        window: Column,
        max_lateness: str | None,
    ):
        super().__init__(source, folder)
        self.group = group_columns
        self.window = window
        self.max_lateness = max_lateness
        self.counts = self.table(
            "counts",
            f"""{", ".join(f"{name} string" for name in group_columns)}, window_start timestamp, started_at timestamp,
                ended_at timestamp, n_attempts bigint, n_failed bigint""",
            [*group_columns, "window_start"],
            settle=_aggregate_counts,
        )

    def stream(self) -> DataFrame:
        attempts = _with_row_id(self.source.stream()).select(
            "row_id", "logged_at", *self.group, "is_failure"
        )
        if self.max_lateness is not None:
            attempts = attempts.withWatermark("logged_at", self.max_lateness)
        deduplicated = (
            attempts.withColumn("seen", batch_time())
            .groupBy(*attempts.columns)
            .agg(F.min("seen").alias("first_seen"))
        )
        return deduplicated.withColumn("is_new", F.col("first_seen") == batch_time())

    def store(self, batch: DataFrame, batch_no: int) -> None:
        increments = (
            batch.filter("is_new")
            .select("*", self.window)
            .selectExpr(
                *self.group,
                "window.start AS window_start",
                "logged_at AS started_at",
                "logged_at AS ended_at",
                "1 AS n_attempts",
                "int(is_failure) AS n_failed",
                f"{batch_no}L AS batch_no",
            )
        )
        self.counts.append(_aggregate_counts(increments, self.counts.key), batch_no)


class FailureWindowStream(_AttemptCounts):
    """Count failures per stage in sliding windows and flag outages."""

    def __init__(
        self,
        source: Source,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        max_lateness: str | None = None,
    ):
        super().__init__(
            source,
            folder,
            ["component_name"],
            F.window("logged_at", length, slide),
            max_lateness,
        )

    def result(
        self, min_failures: int = 3, min_failure_rate: float = 0.25
    ) -> DataFrame:
        is_outage = F.col("n_failed") >= F.greatest(
            F.lit(min_failures), min_failure_rate * F.col("n_attempts")
        )
        return self.counts.read().select(
            *self.counts.key, "n_attempts", "n_failed", is_outage.alias("is_outage")
        )


class StageRunStream(_AttemptCounts):
    """Sessionize attempts into runs per account and stage, splitting on inactivity gaps.

    Attempts are counted in tumbling windows the length of the maximum gap, so a window never
    contains two runs. Adjacent windows are merged on read. Unlike a session window, this
    distributes a high-volume stage across many tasks.
    """

    def __init__(
        self,
        source: Source,
        folder: str,
        max_pause_seconds: int = 3600,
        max_lateness: str | None = None,
    ):
        window = F.window("logged_at", f"{max_pause_seconds} seconds")
        super().__init__(
            source, folder, ["account_name", "component_name"], window, max_lateness
        )
        self.max_pause_seconds = max_pause_seconds

    def result(self) -> DataFrame:
        group_window = Window.partitionBy(*self.group).orderBy("window_start")
        gap_us = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(group_window)
        )
        return (
            self.counts.read()
            .withColumn("starts_run", gap_us > self.max_pause_seconds * SECOND_US)
            .withColumn("run_no", F.count_if("starts_run").over(group_window))
            .groupBy(*self.group, "run_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *[F.sum(name).alias(name) for name in ("n_attempts", "n_failed")],
            )
            .drop("run_no")
        )


class OpenFailureStream(StreamJob):
    """Maintain a retry queue of items that have failed since their latest success.

    A late-arriving success may resolve only some of an item's failures, so the state keeps each item's
    distinct failures and the timestamp of its latest success.
    """

    output_mode = "update"

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.items = self.table(
            "items",
            f"{_ITEM_COLUMNS}, n_failures bigint, first_failed_at timestamp, last_failed_at timestamp, details string",
            ITEM_KEY,
            live="n_failures > 0",
        )

    def stream(self) -> DataFrame:
        return (
            _with_row_id(self.source.stream())
            .groupBy(*ITEM_KEY)
            .agg(
                F.collect_set(
                    F.when(
                        F.col("is_failure"), F.struct("logged_at", "details", "row_id")
                    )
                ).alias("failures"),
                F.max(F.when(~F.col("is_failure"), F.col("logged_at"))).alias(
                    "succeeded_at"
                ),
            )
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        open_failures = F.filter(
            "failures",
            lambda failure: ~(failure["logged_at"] <= F.col("succeeded_at")).eqNullSafe(
                True
            ),
        )
        items = (
            batch.filter(F.array_size("failures") > 0)
            .withColumn("failures", open_failures)
            .withColumns(
                {
                    "n_failures": F.array_size("failures"),
                    "first_failed_at": F.array_min("failures.logged_at"),
                    "last_failed_at": F.array_max("failures.logged_at"),
                    "details": F.array_max("failures")["details"],
                }
            )
        )
        self.items.append(items, batch_no)

    def result(self) -> DataFrame:
        return self.items.read().select(*self.items.columns)


class TranscriptionDelayStream(StreamJob):
    """Match each recording to its first transcript within `max_delay_us`, regardless of arrival order.

    The state keeps file paths and timestamps per audio ID. Files are matched in time order, because a
    stream-stream join would pair every recording with every transcript that has the same audio ID.
    """

    output_mode = "update"
    recording = ("account", "audio_id")

    def __init__(self, source: Source, folder: str, max_delay_us: int = DAY_US):
        super().__init__(source, folder)
        self.max_delay_us = max_delay_us
        self.delays = self.table(
            "delays",
            "account_name string, path string, transcript_path string, delay_us bigint",
            ["account_name", "path"],
        )

    def stream(self) -> DataFrame:
        is_recording = F.col("container") == "audio"
        file_metadata = F.struct(
            is_recording.alias("is_recording"),
            "account_name",
            "path",
            F.unix_micros("modified_at").alias("landed_us"),
        )
        return (
            self.source.stream()
            .filter(is_recording | is_transcript())
            .groupBy(
                F.lower("account_name").alias("account"),
                file_stem("path").alias("audio_id"),
            )
            .agg(F.collect_set(file_metadata).alias("files"))
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        latest_first_window = Window.partitionBy(*self.recording).orderBy(
            F.desc("landed_us")
        )
        next_transcript = F.min(
            F.when(~F.col("is_recording"), F.struct("landed_us", "path"))
        ).over(latest_first_window)
        matched = batch.select(*self.recording, F.inline("files")).withColumn(
            "transcript", next_transcript
        )
        delay_us = F.col("transcript.landed_us") - F.col("landed_us")
        is_within_limit = delay_us <= self.max_delay_us
        delays = matched.filter("is_recording").withColumns(
            {
                "transcript_path": F.when(is_within_limit, F.col("transcript.path")),
                "delay_us": F.when(is_within_limit, delay_us),
            }
        )
        self.delays.append(delays, batch_no)

    def result(self) -> DataFrame:
        return self.delays.read().select(*self.delays.columns)
