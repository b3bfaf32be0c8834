"""Sources, sinks and the base class shared by all streaming jobs.

Per-key state lives in Spark's state store. A job's tables are used only as sinks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callaudit.operators.keyed import greatest_per_key, anti_join_keys
from callaudit.schemas import FILE_KEY, TABLES, TableLayout
from callaudit.session import checkpoint
from callaudit.sources.file_tree import list_files, read_files
from callaudit.sources.folders import Folders
from callaudit.sources.tables import Table

# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Source:
    """A streaming Parquet source with the schema of a declared table. `path` may be a glob pattern."""

    spark: SparkSession
    table: str
    path: str
    options: Mapping[str, str] = field(
        default_factory=lambda: {"maxBytesPerTrigger": str(256 << 30)}
    )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(TABLES[self.table].columns)
        return (
            reader.options(**_NO_AGE_LIMIT_OPTIONS)
            .options(**self.options)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class TranscriptFolders:
    """A streaming source that reads files under `<root>/<account>/transcripts/` as `landing_files` rows.

    Spark's file source skips empty files and names that start with `_` or `.`; `overlooked`
    finds those through a directory listing.
    """

    spark: SparkSession
    root: str
    max_files_per_batch: int = 1_000_000

    def stream(self) -> DataFrame:
        root = Folders(self.spark).qualified(self.root)
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=self.max_files_per_batch,
                **_NO_AGE_LIMIT_OPTIONS,
            )
            .load(f"{root}/*/transcripts")
        )
        segments = F.split(F.substr("path", F.lit(len(root) + 2)), "/", 3)
        return files.select(
            *[segments[index].alias(name) for index, name in enumerate(FILE_KEY)],
            F.col("modificationTime").alias("modified_at"),
            F.regexp_replace(
                F.try_validate_utf8(F.col("content").cast("string")), r"\A\uFEFF", ""
            ).alias("body"),
        )

    def overlooked(self, ingested_files: DataFrame) -> DataFrame:
        """Read files the stream skips, excluding those whose `account_name` and `path` are in `ingested_files`."""
        is_hidden = F.concat_ws("/", *FILE_KEY).rlike(r"(^|/)[._]|\._COPYING_$")
        files = list_files(self.spark, self.root, "transcripts").filter(
            is_hidden | (F.col("n_bytes") == 0)
        )
        return read_files(
            anti_join_keys(files, ingested_files, ["account_name", "path"]), self.root
        )


class Sink:
    """An idempotent table sink to which each micro-batch appends at most one row per key.

    On read, `settle` merges each key's rows into one, by default keeping the row from the latest batch.
    Rows that fail the `live` predicate are then filtered out.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        key: Sequence[str],
        order: Sequence[str] = ("batch_no",),
        settle: Callable[
            [DataFrame, Sequence[str], Sequence[str]], DataFrame
        ] = greatest_per_key,
        live: str = "true",
    ):
        self._table = Table(spark, folder, TableLayout(f"{columns}, batch_no bigint"))
        self.columns = self._table.columns[:-1]
        self.key = key
        self._live = live
        self._settle = lambda df: settle(df, key, order)

    def last_batch_no(self) -> int:
        return self._table.version().batch_no

    def read(self) -> DataFrame:
        df = self._table.read()
        has_multiple_loads = len(self._table.version().folders) > 1
        return (self._settle(df) if has_multiple_loads else df).filter(self._live)

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Append the batch unless it is already committed, and return its stored rows."""
        if self.last_batch_no() >= batch_no:
            return self._table.read().filter(F.col("batch_no") == batch_no)
        return self._table.append(
            df.select(*self.columns, F.lit(batch_no).alias("batch_no")), batch_no
        )

    def compact(self) -> None:
        """Rewrite the table with one row per key to speed up reads. Must not run while a batch is writing."""
        if len(self._table.version().folders) > 1:
            self._table.replace(self.read())


def batch_time() -> Column:
    """Return the micro-batch timestamp in microseconds. It increases with each batch and is stable on replay."""
    return F.unix_micros(F.current_timestamp())


class StreamJob(ABC):
    """Base class for jobs that stream from `source` into tables under `folder`, which also holds the checkpoint.

    A job recreated with the same folder resumes from that checkpoint.
    """

    output_mode = "append"

    def __init__(self, source: Source | TranscriptFolders, folder: str):
        self.spark = source.spark
        self.source = source
        self.folder = folder
        self._sinks: list[Sink] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame that produces the micro-batches."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch to the sinks. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def table(self, name: str, columns: str, key: Sequence[str], **options) -> Sink:
        self._sinks.append(
            Sink(self.spark, f"{self.folder}/{name}", columns, key, **options)
        )
        return self._sinks[-1]

    def compact(self) -> None:
        """Compact the per-batch folders of every sink. Call only while the job is stopped."""
        for sink in self._sinks:
            sink.compact()

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`."""

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            # Evaluating an update-mode batch commits its state, so checkpoint it to evaluate it exactly once.
            self.store(
                checkpoint(batch) if self.output_mode == "update" else batch, batch_no
            )

        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
