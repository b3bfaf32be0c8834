"""Streaming metrics over `verdicts`. The state is one small entry per call."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from callaudit.analytics.scores import CALL_KEY_COLS, pass_rate
from callaudit.functions.text import normalize_label
from callaudit.operators.verdicts import COMPLETE_AUDIT_MIN_RESULTS, is_passed
from callaudit.streaming.core import Source, StreamJob

_COUNT_COLUMNS = ("n_calls", "n_passed", "n_failed")


class PassRateStream(StreamJob):
    """Maintain pass rates per account and question. A newer answer for a call retracts the previous one."""

    output_mode = "update"

    def __init__(self, source: Source, base_dir: str):
        super().__init__(source, base_dir)
        self.rates = self.table(
            "pass_rates",
            "account_id string, tag string, n_calls bigint, n_passed bigint, n_failed bigint, pass_rate double",
            ["account_id", "tag"],
            settle=lambda df, key_cols, _: _aggregate_pass_rates(df, key_cols),
        )

    def stream(self) -> DataFrame:
        """Return a changelog with `sign` 1 for each new current answer and -1 for the answer it supersedes."""
        answers_df = (
            self.source.stream()
            .where("is_enabled")
            .select(
                *CALL_KEY_COLS,
                normalize_label("tag").alias("tag"),
                F.unix_micros("updated_at").alias("updated_us"),
                "verdict_id",
                F.when(is_passed(), "passed")
                .when(~is_passed(), "failed")
                .otherwise("undecided")
                .alias("outcome"),
            )
        )
        return answers_df.groupBy(*CALL_KEY_COLS).applyInPandasWithState(
            _update_answer_state,
            "account_id string, tag string, outcome string, sign bigint",
            "tags array<string>, updated_us array<bigint>, verdict_ids array<string>, outcomes array<string>",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        changes_df = batch_df.selectExpr(
            *self.rates.key,
            "sign AS n_calls",
            "IF(outcome = 'passed', sign, 0) AS n_passed",
            "IF(outcome = 'failed', sign, 0) AS n_failed",
            f"{batch_no}L AS batch_no",
        )
        self.rates.append(_aggregate_pass_rates(changes_df, self.rates.key), batch_no)
        # The table has one row per question regardless of call volume, so compacting after every batch is cheap.
        self.rates.compact()

    def result(self) -> DataFrame:
        return self.rates.read().select(*self.rates.columns)


def _aggregate_pass_rates(changes_df: DataFrame, key_cols: list[str]) -> DataFrame:
    totals_df = changes_df.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max("batch_no").alias("batch_no"),
    )
    return totals_df.withColumn("pass_rate", pass_rate())


def _update_answer_state(
    call: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = (
        {tag: tuple(answer) for tag, *answer in zip(*state.get)} if state.exists else {}
    )
    current = dict(previous)
    for pdf in arrivals:
        for tag, *answer in zip(
            *(
                pdf[name].tolist()
                for name in ("tag", "updated_us", "verdict_id", "outcome")
            )
        ):
            current[tag] = max(tuple(answer), current.get(tag, ()))
    state.update((list(current), *map(list, zip(*current.values()))))
    changes = [
        (call[0], tag, answers[tag][-1], sign)
        for answers, sign in ((current, 1), (previous, -1))
        for tag in answers
        if current[tag] != previous.get(tag)
    ]
    if changes:
        yield pd.DataFrame(changes, columns=["account_id", "tag", "outcome", "sign"])


class CompletionStream(StreamJob):
    """Track when each call reaches `min_results` verdicts. State retains only the earliest `min_results` timestamps."""

    output_mode = "update"

    def __init__(
        self,
        source: Source,
        base_dir: str,
        min_results: int = COMPLETE_AUDIT_MIN_RESULTS,
    ):
        super().__init__(source, base_dir)
        self.min_results = min_results
        self.progress = self.table(
            "progress",
            "script_id string, n_verdicts bigint, first_at timestamp, is_complete boolean, completed_at timestamp",
            ["script_id"],
        )

    def stream(self) -> DataFrame:
        min_results = self.min_results

        def update_progress(
            call: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            count, earliest_us = state.get if state.exists else (0, [])
            for pdf in arrivals:
                count += len(pdf)
                earliest_us = np.sort(
                    np.append(np.array(earliest_us, np.int64), pdf["created_us"])
                )[:min_results].tolist()
            state.update((count, earliest_us))
            yield pd.DataFrame(
                {
                    "script_id": call,
                    "n_verdicts": count,
                    "first_us": earliest_us[0],
                    "last_us": earliest_us[-1],
                }
            )

        timestamps_df = self.source.stream().select(
            "script_id", F.unix_micros("created_at").alias("created_us")
        )
        return timestamps_df.groupBy("script_id").applyInPandasWithState(
            update_progress,
            "script_id string, n_verdicts bigint, first_us bigint, last_us bigint",
            "n_verdicts bigint, earliest array<bigint>",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        is_complete = F.col("n_verdicts") >= self.min_results
        progress_df = batch_df.withColumns(
            {
                "first_at": F.timestamp_micros("first_us"),
                "is_complete": is_complete,
                "completed_at": F.when(is_complete, F.timestamp_micros("last_us")),
            }
        )
        self.progress.append(progress_df, batch_no)

    def result(self) -> DataFrame:
        return self.progress.read().select(*self.progress.columns)
