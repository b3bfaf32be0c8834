"""Transcribe recordings with a speech recognizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callaudit.operators.audit_log import outcome_status
from callaudit.operators.transcripts import PHRASES_KEY

# Takes a recording's bytes and returns one transcript per channel. Raises on failure.
Recognizer = Callable[[bytes | None], Sequence[str]]


@dataclass(frozen=True)
class Transcriber:
    """Transcribes recordings with a recognizer, loaded once per task by `load(locale, custom_model)`."""

    load: Callable[[str, str | None], Recognizer]
    locale: str = "en-US"
    custom_model: str | None = None

    def transcribe(self, recordings: DataFrame) -> DataFrame:
        """Return one transcript document per recording, or an error document if the recognizer raises."""

        @F.arrow_udf("channels array<string>, details string")
        def recognize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            result_type = pa.struct(
                [("channels", pa.list_(pa.string())), ("details", pa.string())]
            )
            recognizer = self.load(self.locale, self.custom_model)
            for array in arrays:
                yield pa.array(
                    [_try_transcribe(recognizer, content.as_py()) for content in array],
                    result_type,
                )

        channels = F.col("heard.channels")
        phrases = F.transform(
            channels,
            lambda text, channel: F.struct(
                channel.alias("channel"), text.alias("display")
            ),
        )
        document = F.struct(phrases.alias(PHRASES_KEY), "heard.details")
        return recordings.withColumn(
            "heard", recognize.asNondeterministic()("content")
        ).select(
            "account_name",
            "path",
            outcome_status(channels.isNull()).alias("status"),
            F.array_size(channels).alias("n_channels"),
            F.concat("path", F.lit(".json")).alias("transcript_path"),
            F.to_json(document, {"ignoreNullFields": "true"}).alias("body"),
        )


def _try_transcribe(recognizer: Recognizer, content: bytes | None) -> dict:
    try:
        return {"channels": [str(text) for text in recognizer(content)]}
    except Exception as error:
        return {"details": str(error) or type(error).__name__}
