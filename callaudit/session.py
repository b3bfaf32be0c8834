"""Spark session defaults and the shared scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callaudit.sources.folders import Folders

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Small row groups allow even input splits and bound the memory used by each open file.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_COMPACT_SETTINGS = {
    # A task only sorts by partition, and risks spilling, if it writes to more partitions than this.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Highly compressed files hold many rows in few bytes, so balance tasks by file size, not file count.
    "spark.sql.files.openCostInBytes": "64k",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state never expires, so it must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Text compresses well but is expensive to scan, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A run plans many queries; these settings reduce the per-query overhead.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying `settings` as overrides."""
    builder = SparkSession.builder.appName("callaudit").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="callaudit-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch().name


@cache
def _app_scratch_folder(spark: SparkSession, shared: str) -> str:
    return Folders(spark).make_temporary(shared)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory. It is cleaned up when the application exits."""
    return f"{_app_scratch_folder(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ()):
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


class _TemporarySettings:
    """Applies any `settings` a session has not set itself, and unsets them when the last thread exits the context."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = threading.Lock()
        self._borrowers = 0
        self._lent = []

    @contextmanager
    def to(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            for key, value in self._settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                    self._lent.append((spark, key))
            self._borrowers += 1
        try:
            yield
        finally:
            with self._lock:
                self._borrowers -= 1
                while self._lent and not self._borrowers:
                    session, key = self._lent.pop()
                    session.conf.unset(key)


_compact_settings = _TemporarySettings(_COMPACT_SETTINGS)


def write_compact(
    df: DataFrame, output_dir: str, partition_columns: Sequence[str] = ()
) -> None:
    """Write `df` to a new directory as zstd-compressed Parquet, partitioned by `partition_columns`."""
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    with _compact_settings.to(df.sparkSession):
        writer.parquet(
            output_dir, partitionBy=list(partition_columns) or None, compression="zstd"
        )


def materialize_parquet(
    df: DataFrame, output_dir: str | None = None, compact: bool = False
) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back. Unlike `checkpoint`, this allows column pruning."""
    output_dir = output_dir or scratch_folder(df.sparkSession, "staged")
    if compact:
        write_compact(df, output_dir)
    else:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure a derived lookup table and broadcast it if within `limit_bytes`; otherwise hint a sort-merge join.

    Spark cannot estimate the size of a join's result, so it would shuffle the large side first.
    """
    df = checkpoint(df)
    n_bytes = (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    return hint_by_size(df, n_bytes, limit_bytes)


def hint_by_size(
    df: DataFrame, n_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Apply a broadcast or sort-merge join hint to a lookup table of known size."""
    return F.broadcast(df) if n_bytes <= limit_bytes else df.hint("merge")
