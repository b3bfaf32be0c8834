"""Landing zone and archive storage for recordings, transcripts and prompt files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.operators.inventory import file_size
from callaudit.operators.keyed import greatest_per_key, skew_join, anti_join_keys
from callaudit.schemas import FILE_KEY
from callaudit.session import materialize_parquet
from callaudit.sources.folders import Folders
from callaudit.sources.tables import Warehouse

DESTINATION_KEY = ("account_name", "container", "destination")

# Errors that prevent a file from being archived.
DUPLICATE_DESTINATION_ERROR = "Another file has the same destination"
DESTINATION_CONFLICT_ERROR = "The destination holds a different file"
COPY_MISMATCH_ERROR = "The copy differs from its source"


class FileStore(ABC):
    """Storage for the landing containers of all accounts. The `archived_files` table records every completed move."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.archive = warehouse["archived_files"]

    @abstractmethod
    def waiting(self, container: str) -> DataFrame:
        """List pending files with `account_name`, `container`, `path` and `modified_at`. May contain duplicates."""

    @abstractmethod
    def load(self, files: DataFrame, container: str) -> DataFrame:
        """Add `body` (text files) and `content` (recordings) to rows from `waiting`, one row per file."""

    @abstractmethod
    def add(self, files: DataFrame) -> None:
        """Write new files, each with a `body` or `content`, to the landing zone."""

    @abstractmethod
    def require_locations(self) -> None:
        """Raise `FileNotFoundError` unless both the landing and the archive location exist."""

    @abstractmethod
    def _transfer(self, container: str, moves: DataFrame) -> DataFrame:
        """Copy pending files to their `destination`, verify them and mark them archived; add `n_bytes` and `problem`."""

    def known(self, container: str) -> DataFrame:
        """Return the keys of all pending and archived files for the container."""
        return (
            self.waiting(container)
            .select(*FILE_KEY)
            .union(self.archive.read([container]).select(*FILE_KEY))
        )

    def move(
        self,
        container: str,
        plan_moves: Callable[[DataFrame], DataFrame],
        archived_at: Column,
    ) -> DataFrame:
        """Archive the files to which `plan_moves` assigns a `destination`, and return each file's outcome.

        `plan_moves` receives only the file keys. A file leaves the container only after its copy is read
        back and verified. A file that would overwrite another is left in place and reported with a `problem`.
        A file moved by an earlier attempt counts as a success and keeps its original `archived_at`.
        """
        archived_files = self.archive.read([container])
        has_archived_files = self.archive.has_files([container])
        pending_files = self.waiting(container)
        planned_moves = plan_moves(pending_files.select(*FILE_KEY)).withColumn(
            "archived_at", archived_at
        )
        destination_checks = planned_moves.groupBy(*DESTINATION_KEY).agg(
            F.when(F.count("*") > 1, DUPLICATE_DESTINATION_ERROR).alias("problem")
        )
        moves_with_metadata = planned_moves.join(
            pending_files.dropDuplicates(list(FILE_KEY)), list(FILE_KEY)
        )
        moves = materialize_parquet(
            skew_join(moves_with_metadata, destination_checks, DESTINATION_KEY)
        )
        outcomes = (
            self._transfer(container, moves.filter("problem IS NULL").drop("problem"))
            .unionByName(moves.filter("problem IS NOT NULL"), allowMissingColumns=True)
            .select(*planned_moves.columns, "n_bytes", "problem")
        )
        if not has_archived_files:
            return outcomes
        already_moved = anti_join_keys(
            plan_moves(archived_files.select(*FILE_KEY)).drop("destination"),
            pending_files,
            FILE_KEY,
        )
        previous_outcomes = already_moved.join(
            archived_files.select(*FILE_KEY, "destination", "n_bytes", "archived_at"),
            list(FILE_KEY),
        )
        return outcomes.unionByName(
            materialize_parquet(
                greatest_per_key(previous_outcomes, FILE_KEY, ["destination"])
            ),
            allowMissingColumns=True,
        )


class PackedFiles(FileStore):
    """A file store backed by rows of the `landing_files` table, suited to large numbers of small files."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.landing = warehouse["landing_files"]

    def waiting(self, container: str) -> DataFrame:
        """List pending files with a row ID, `place`, so they can be deduplicated without reading their contents."""
        return self._rows(container).select(*FILE_KEY, "modified_at", "place")

    def load(self, files: DataFrame, container: str) -> DataFrame:
        """Load contents with a shuffle hash join built on the file keys, so they are shuffled once and never sorted."""
        return self._with_bytes(files.hint("shuffle_hash"), container)

    def add(self, files: DataFrame) -> None:
        self.landing.append(files)

    def require_locations(self) -> None:
        if not self.landing.exists():
            raise FileNotFoundError(
                f"There is no landing table at {self.landing.folder}"
            )
        if not Folders(self.warehouse.spark).exists(self.warehouse.root):
            raise FileNotFoundError(
                f"There is no archive location at {self.warehouse.root}"
            )

    def _rows(self, container: str) -> DataFrame:
        df = self.landing.read(
            [container], "xxhash64(_metadata.file_path, _metadata.row_index) AS place"
        )
        return df.withColumn("place", F.col("place").cast("bigint"))

    def _with_bytes(self, files: DataFrame, container: str) -> DataFrame:
        return files.join(
            self._rows(container).drop("modified_at"), [*FILE_KEY, "place"]
        ).drop("place")

    def _transfer(self, container: str, moves: DataFrame) -> DataFrame:
        """Archive files. Only verified copies are committed, so existing ones are compared by their stored digest."""
        pending_files = self.landing.read([container])
        archived_files = self.archive.read([container])
        files_to_copy = anti_join_keys(moves, archived_files, DESTINATION_KEY)
        files_to_copy = files_to_copy.select(
            *FILE_KEY, "modified_at", "place", "destination", "archived_at"
        )
        with self.archive.writing(
            self._with_bytes(files_to_copy, container).withColumns(_fingerprint())
        ) as staged_files:
            copies = staged_files.withColumns(
                {**_fingerprint(), "mismatch": F.lit(COPY_MISMATCH_ERROR)}
            ).unionByName(
                archived_files.withColumn("mismatch", F.lit(DESTINATION_CONFLICT_ERROR))
            )
            outcomes = materialize_parquet(
                _verify_copies(moves, pending_files.withColumns(_fingerprint()), copies)
            )
            errors = {
                error for (error,) in outcomes.select("problem").distinct().collect()
            }
            if COPY_MISMATCH_ERROR in errors:
                raise OSError(f"{COPY_MISMATCH_ERROR} in {self.archive.folder}")
        if None in errors:
            self.landing.delete(
                outcomes.filter("problem IS NULL").select(*FILE_KEY), [container]
            )
        return outcomes


def _fingerprint() -> dict[str, Column]:
    return {"digest": F.xxhash64("path", "body", "content"), "n_bytes": file_size()}


def _verify_copies(
    moves: DataFrame, source_files: DataFrame, copies: DataFrame
) -> DataFrame:
    """Compare each move's source and destination digests, setting `n_bytes` on a match and `problem` otherwise."""
    digests_match = F.col("digest").eqNullSafe(F.col("original"))
    return (
        moves.join(
            source_files.select(
                *FILE_KEY, F.col("digest").alias("original")
            ).distinct(),
            list(FILE_KEY),
        )
        .join(
            copies.select(*DESTINATION_KEY, "digest", "n_bytes", "mismatch"),
            list(DESTINATION_KEY),
            "left",
        )
        .withColumn(
            "problem",
            F.when(~digests_match, F.coalesce("mismatch", F.lit(COPY_MISMATCH_ERROR))),
        )
        .select(
            *moves.columns,
            F.when(digests_match, F.col("n_bytes")).alias("n_bytes"),
            "problem",
        )
    )
