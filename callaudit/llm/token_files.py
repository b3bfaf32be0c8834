"""Read and write token ids as Arrow stream files that a trainer can memory-map.

The token ids of all documents are concatenated in ascending `doc_id` order and split into fixed-length rows:

| Column | Type | Description |
|---|---|---|
| `input_ids` | fixed-size list of uint16, or uint32 for a larger vocabulary | the token ids |
| `attention_mask` | fixed-size list of booleans | false for the padding in a file's last row |
| `documents` | list of `doc_id`, `offset`, `n_tokens` | the documents that begin in the row |

Documents never span files. The Parquet table `manifest` lists the committed files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callaudit.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    run_offsets,
    slice_batches,
)
from callaudit.llm.corpus import id_column, text_column
from callaudit.llm.tokenizing import broadcast_encoder
from callaudit.sources.folders import Folders

_WRITE_SUMMARY_SCHEMA = "position bigint, file string, n_sequences bigint, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids to a new or empty `folder`.

    Each task writes one range partition and rolls over to a new file after about `file_tokens` tokens.
    Each task attempt uses unique file names and Spark commits the manifest rows of only one attempt,
    so a lost executor leaves at worst unlisted orphan files. Returns the manifest, in which `start`
    is the total number of tokens in all preceding files.

    Rows are not deduplicated. Ties on `doc_id` are broken by text hash, and null ids sort last.
    A null or empty text is encoded as just `end_id`.
    """
    spark = docs.sparkSession
    folders = Folders(spark)
    if folders.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    folders.make(folder)
    folder_uri = folders.qualified(folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, min(2 * MEGABYTE, file_tokens))
        for position, first_batch in enumerate(
            slices, TaskContext.get().partitionId() << 32
        ):
            name = f"tokens-{position:016x}-{uuid.uuid4().hex}.arrows"
            filesystem, path = _locate(folder_uri, name)
            id_dtype = (
                np.uint16
                if max(get_encoder().n_ids - 1, end_id) < 1 << 16
                else np.uint32
            )
            with filesystem.open_output_stream(path) as sink:
                writer = _TokenFileWriter(sink, id_dtype, sequence_length)
                for batch in chain([first_batch], slices):
                    writer.add(
                        batch["doc_id"], *get_encoder().encode(batch["text"], end_id)
                    )
                    if writer.totals["n_tokens"] >= file_tokens:
                        break
                writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"position": position, "file": name} | writer.totals]
            )

    sorted_docs = docs.select(id_column(), text_column()).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    preceding_files = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    sorted_docs.mapInArrow(write_partition, _WRITE_SUMMARY_SCHEMA).withColumn(
        "start", start_offset
    ).drop("position").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset `start` and `input_ids` (little-endian uint32)."""
    folder_uri = Folders(spark).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_file = TokenFile(folder_uri, entry["file"])
            doc_ids, offsets = token_file.documents()
            chunk_offsets = run_offsets(offsets[:-1] // MEGABYTE)
            for start, end in zip(chunk_offsets, chunk_offsets[1:]):
                ids = token_file.ids(offsets[start], offsets[end]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": entry["start"] + offsets[start:end],
                        "input_ids": to_binary_array(
                            ids, offsets[start : end + 1] - offsets[start]
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, "doc_id bigint, start bigint, input_ids binary"
    )


class TokenFile:
    """Random access to the rows of one token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, folder: str, name: str):
        filesystem, path = _locate(folder, name)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_stream(path)
        )
        with source, pa.ipc.open_stream(source) as reader:
            self.rows = reader.read_all()

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one row."""
        return (
            self.rows["input_ids"][number].values.to_numpy(),
            self.rows["attention_mask"][number].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the file's `doc_id` values and their token offsets."""
        documents = pc.list_flatten(self.rows["documents"]).combine_chunks()
        return documents.field("doc_id"), sizes_to_offsets(
            documents.field("n_tokens").to_numpy()
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, which may span rows."""
        return pa.chunked_array(
            [chunk.flatten() for chunk in self.rows["input_ids"].chunks]
        )[start:end].to_numpy()


def _locate(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), f"{folder.removeprefix('file:')}/{name}"
    return fs.FileSystem.from_uri(f"{folder}/{name}".replace("s3a://", "s3://", 1))


class _TokenFileWriter:
    """Writes complete rows and buffers the token ids and documents of the trailing partial row."""

    def __init__(self, sink: pa.NativeFile, id_dtype: type, length: int):
        self._length = length
        self._ids = np.zeros(0, id_dtype)
        self._documents = pa.RecordBatch.from_pylist([], _DOCUMENT_SCHEMA)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(pa.struct(_DOCUMENT_SCHEMA)),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self.totals = {"n_sequences": 0, "n_documents": 0, "n_tokens": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        documents = pa.record_batch(
            [doc_ids, len(self._ids) + offsets[:-1], np.diff(offsets)], _DOCUMENT_SCHEMA
        )
        self._documents = pa.concat_batches([self._documents, documents])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self.totals["n_documents"] += len(doc_ids)
        self.totals["n_tokens"] += len(ids)
        self._write(len(self._ids) // self._length)

    def close(self) -> None:
        self._write(min(1, len(self._ids)))
        self._stream.close()

    def _write(self, n_rows: int) -> None:
        if not n_rows:
            return
        size = n_rows * self._length
        ids, self._ids = self._ids[:size], self._ids[size:]
        doc_ids, offsets, n_tokens = self._documents.columns
        offsets = offsets.to_numpy()
        list_offsets = np.searchsorted(offsets, np.arange(n_rows + 1) * self._length)
        self._stream.write_batch(
            pa.record_batch(
                [
                    pa.FixedSizeListArray.from_arrays(
                        np.pad(ids, (0, size - len(ids))), self._length
                    ),
                    pa.FixedSizeListArray.from_arrays(
                        np.arange(size) < len(ids), self._length
                    ),
                    to_list_array(
                        {
                            "doc_id": doc_ids,
                            "offset": offsets % self._length,
                            "n_tokens": n_tokens,
                        },
                        list_offsets,
                    ),
                ],
                self._schema,
            )
        )
        self._documents = pa.record_batch(
            [doc_ids, offsets - size, n_tokens], _DOCUMENT_SCHEMA
        )[list_offsets[-1] :]
        self.totals["n_sequences"] += n_rows
