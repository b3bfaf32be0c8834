"""Landing files stored in a directory tree, `<root>/<account>/<container>/<path>`.

Executors list, read and copy the files through `pyarrow.fs`. Spark's built-in file sources would skip
empty files and names that start with `_`, which must be recorded as error scripts, and would read every
file before already ingested calls could be filtered out.
"""

from __future__ import annotations

import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callaudit.operators.keyed import semi_join_keys, anti_join_keys
from callaudit.schemas import FILE_KEY
from callaudit.session import checkpoint
from callaudit.sources.landing import (
    COPY_MISMATCH_ERROR,
    DESTINATION_CONFLICT_ERROR,
    FileStore,
)
from callaudit.sources.tables import Warehouse

_FILE_VERSION_KEY = (*FILE_KEY, "modified_at")
_FILES_PER_BATCH = 16
_ENTRIES_PER_BATCH = 4096
_BLOCK_BYTES = 1024 * 1024


class FileTree(FileStore):
    """A file store backed by files under `root`, archived under `archive_root` in the same layout.

    Source files are never deleted. Once a file's copy is verified it is no longer pending,
    and `released` lists it for the storage owner to delete.
    """

    def __init__(self, warehouse: Warehouse, root: str, archive_root: str):
        super().__init__(warehouse)
        self.root = root.rstrip("/")
        self.archive_root = archive_root.rstrip("/")
        self._listings: dict[str, DataFrame] = {}

    def waiting(self, container: str) -> DataFrame:
        return anti_join_keys(
            self._listing(container), self.archive.read([container]), _FILE_VERSION_KEY
        )

    def released(self, container: str) -> DataFrame:
        """Return the `location` of each successfully archived file that is still in the container."""
        files = semi_join_keys(
            self._listing(container), self.archive.read([container]), _FILE_VERSION_KEY
        )
        return files.select(
            *FILE_KEY,
            F.concat_ws("/", F.lit(self.root), _storage_path("path")).alias("location"),
        )

    def load(self, files: DataFrame, container: str) -> DataFrame:
        return read_files(files, self.root)

    def add(self, files: DataFrame) -> None:
        _map_on_executors(files, "", _create_file, self.root).write.format("noop").mode(
            "append"
        ).save()
        self._listings.clear()

    def require_locations(self) -> None:
        for location in (self.root, self.archive_root):
            filesystem, directory = _locate(location)
            if filesystem.get_file_info(directory).type != fs.FileType.Directory:
                raise FileNotFoundError(f"There is no folder at {location}")

    def _transfer(self, container: str, moves: DataFrame) -> DataFrame:
        outcome_schema = "n_bytes bigint, problem string"
        outcomes = checkpoint(
            _map_on_executors(
                moves,
                outcome_schema,
                _copy_file,
                self.root,
                self.archive_root,
                batch=_ENTRIES_PER_BATCH,
            )
        )
        copied_files = outcomes.where(F.col("problem").isNull())
        self.archive.append(
            copied_files.select(
                *_FILE_VERSION_KEY, "destination", "archived_at", "n_bytes"
            )
        )
        return outcomes

    def _listing(self, container: str) -> DataFrame:
        """List a container and cache the result, so that all stages see the same files."""
        if container not in self._listings:
            self._listings[container] = list_files(
                self.warehouse.spark, self.root, container
            ).select(*_FILE_VERSION_KEY)
        return self._listings[container]


def list_files(spark: SparkSession, root: str, container: str) -> DataFrame:
    """List a container's files across all accounts, with `modified_at` and `n_bytes`.

    The tree is traversed breadth-first, and each level's directories are distributed across the cluster,
    so a task never holds more than one directory listing at a time.
    """
    seed_df = spark.range(0, 1, 1, 1).select(
        F.lit(container).alias("container"), F.lit("").alias("path")
    )
    directories = _map_on_executors(
        seed_df, "account_name string", _list_accounts, root, batch=_ENTRIES_PER_BATCH
    )
    levels = []
    while not levels or not directories.isEmpty():
        entry_schema = "modified_at timestamp, n_bytes bigint, is_folder boolean"
        levels.append(
            checkpoint(
                _map_on_executors(
                    directories,
                    entry_schema,
                    _list_folder,
                    root,
                    batch=_ENTRIES_PER_BATCH,
                )
            )
        )
        directories = levels[-1].where("is_folder").select(*directories.columns)
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read each listed file into `body` (text) or `content` (audio)."""
    return _map_on_executors(files, "body string, content binary", _read, root)


def _storage_path(path_column: str) -> Column:
    return F.concat_ws("/", "account_name", "container", path_column)


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _map_on_executors(
    df: DataFrame,
    extra_schema: str,
    row_func: Callable[..., Iterable[dict]],
    *roots: str,
    batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Repartition and flat-map `df`, merging each dict from `row_func(row, *filesystems)` with its input row."""
    schema = StructType(
        [*df.schema, *(StructType.fromDDL(extra_schema) if extra_schema else [])]
    ).toNullable()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystems = [
            fs.SubTreeFileSystem(directory, filesystem)
            for filesystem, directory in map(_locate, roots)
        ]
        input_rows = (
            row for record_batch in batches for row in record_batch.to_pylist()
        )
        for output_rows in batched(
            (
                row | values
                for row in input_rows
                for values in row_func(row, *filesystems)
            ),
            batch,
        ):
            yield pa.RecordBatch.from_pylist(
                list(output_rows), schema=to_arrow_schema(schema)
            )

    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        n_partitions, *[name for name in FILE_KEY if name in df.columns]
    ).mapInArrow(process_partition, schema)


def _path(row: dict, path_column: str = "path") -> str:
    segments = [row["account_name"], row["container"], *row[path_column].split("/")]
    if ".." in segments:
        raise OSError(f"The path leaves its container: {'/'.join(segments)}")
    return "/".join(segments)


def _list_accounts(_: dict, landing: fs.FileSystem) -> Iterator[dict]:
    for entry in landing.get_file_info(fs.FileSelector("")):
        if not entry.is_file:
            yield {"account_name": entry.base_name}


def _list_folder(row: dict, landing: fs.FileSystem) -> Iterator[dict]:
    for entry in landing.get_file_info(
        fs.FileSelector(_path(row).rstrip("/"), allow_not_found=True)
    ):
        path = posixpath.join(row["path"], entry.base_name)
        yield {
            "path": path,
            "modified_at": entry.mtime,
            "n_bytes": entry.size,
            "is_folder": not entry.is_file,
        }


def _read(row: dict, landing: fs.FileSystem) -> Iterator[dict]:
    """Read one file. Missing files are skipped, invalid UTF-8 leaves `body` null, and other I/O errors fail the task."""
    try:
        with landing.open_input_file(_path(row)) as file:
            content = file.read()
        yield (
            {"content": content}
            if row["container"] == "audio"
            else {"body": content.decode("utf-8-sig")}
        )
    except UnicodeDecodeError:
        yield {}
    except FileNotFoundError:
        return


def _write_atomic(filesystem: fs.FileSystem, path: str, source: pa.NativeFile) -> None:
    """Write to a temporary file and rename it, so that an interruption never leaves a partial file at `path`."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/{uuid.uuid4().hex}.draft"
    try:
        file = filesystem.open_output_stream(temp_path, compression=None)
    except FileNotFoundError:
        filesystem.create_dir(parent_dir)
        file = filesystem.open_output_stream(temp_path, compression=None)
    with file:
        # Arrow's own `upload` would start a thread for every file.
        shutil.copyfileobj(source, file, _BLOCK_BYTES)
    filesystem.move(temp_path, path)


def _create_file(row: dict, landing: fs.FileSystem) -> Iterable[dict]:
    if not landing.get_file_info(_path(row)).is_file:
        _write_atomic(
            landing,
            _path(row),
            pa.BufferReader(row.get("content") or (row["body"] or "").encode()),
        )
    return ()


def _file_digest(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        digest = hashlib.sha256()
        while block := file.read(_BLOCK_BYTES):
            digest.update(block)
        return digest.digest()


def _copy_file(
    row: dict, landing: fs.FileSystem, archive: fs.FileSystem
) -> Iterator[dict]:
    """Copy a file to the archive and verify its checksum. Idempotent: an identical existing copy counts as success."""
    try:
        source = _path(row)
        destination = _path(row, "destination")
        destination_existed = archive.get_file_info(destination).is_file
        if not destination_existed:
            with landing.open_input_file(source) as file:
                _write_atomic(archive, destination, file)
        if _file_digest(landing, source) == _file_digest(archive, destination):
            yield {"n_bytes": archive.get_file_info(destination).size}
        else:
            yield {
                "problem": (
                    DESTINATION_CONFLICT_ERROR
                    if destination_existed
                    else COPY_MISMATCH_ERROR
                )
            }
    except OSError as error:
        yield {"problem": f"The copy failed: {error}"}
