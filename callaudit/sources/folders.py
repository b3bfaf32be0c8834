"""Access directories and small text files through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folders:
    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def make(self, directory: str) -> None:
        filesystem, hadoop_path = self._locate(directory)
        filesystem.mkdirs(hadoop_path)

    def make_temporary(self, parent_dir: str) -> str:
        """Create a unique subdirectory of `parent_dir`. Only that subdirectory is deleted on application exit."""
        temp_dir = f"{parent_dir}/callaudit-{uuid.uuid4().hex}"
        filesystem, hadoop_path = self._locate(temp_dir)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        return temp_dir

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names directly under `directory`, or an empty list if it does not exist."""
        filesystem, hadoop_path = self._locate(directory)
        if not filesystem.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        filesystem, target_path = self._locate(f"{directory}/{name}")
        temp_path = self._path(f"{directory}/{uuid.uuid4().hex}.draft")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if filesystem.exists(target_path) or not filesystem.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{directory}/{name} was written by another job")
