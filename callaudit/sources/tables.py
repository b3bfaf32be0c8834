"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails midway. Instead, every write goes to a new
folder, `load=<id>`, and is committed by a small version file that lists the table's folders.
Nothing is overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callaudit.operators.keyed import (
    key_hash,
    skew_join,
    semi_join_keys,
    anti_join_keys,
)
from callaudit.operators.positions import (
    POSITION_COLUMNS,
    merge_masks,
    pack_flags,
    unpack_flags,
)
from callaudit.schemas import TABLES, TableLayout
from callaudit.session import checkpoint, hint_by_size, write_compact
from callaudit.sources.folders import Folders

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER_LEVELS = ("load", "_partition", "state")
_MATCHES = "_matches"
_LOCATION = "_location"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed snapshot of a table."""

    schema: dict
    number: int = 0
    folders: Sequence[str] = ()
    seed: str | None = None
    replaced_in_seed: Sequence[str] = ()
    batch_no: int = -1

    @property
    def next_name(self) -> str:
        return f"{self.number + 1:010d}.json"


class TableSubset(NamedTuple):
    """A subset of a table's folders and seed partitions. `in_seed=None` selects the entire seed."""

    folders: Sequence[str] = ()
    in_seed: Collection[str] | None = ()


EMPTY_SUBSET = TableSubset()


class Table:
    """A versioned table stored under `folder`. A table that was never written reads as empty.

    `seed` is the path of existing Parquet data that provides the initial rows. It is read in place and
    never modified. `partitions` arguments are values of the partition column; `None` selects the
    whole table. Key DataFrames are evaluated more than once, so they should be materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout,
        seed: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.partition = layout.partition
        self._is_open = layout.is_open
        self._declared = StructType.fromDDL(layout.columns)
        self._seed = seed
        self._files = Folders(spark)
        self._version: TableVersion | None = None

    @property
    def columns(self) -> list[str]:
        return self._declared.names

    def version(self) -> TableVersion:
        """Return the latest version. Numbers are consecutive, so one existence check detects a stale cache."""
        if self._version is None or self._files.exists(
            f"{self.folder}/_versions/{self._version.next_name}"
        ):
            names = [
                name
                for name in self._files.names(f"{self.folder}/_versions")
                if name.endswith(".json")
            ]
            if names:
                self._version = TableVersion(
                    **json.loads(
                        self._files.read_text(f"{self.folder}/_versions/{names[-1]}")
                    )
                )
            else:
                has_seed = self._seed is not None and self._files.exists(self._seed)
                self._version = TableVersion(
                    self._declared.jsonValue(), seed=self._seed if has_seed else None
                )
        return self._version

    def exists(self) -> bool:
        version = self.version()
        return version.number > 0 or version.seed is not None

    def has_files(self, partitions: Collection[str] | None = None) -> bool:
        return bool(
            self._portion_in(partitions).folders
            or self.version().seed
            and (partitions is None or partitions)
        )

    def read(
        self, partitions: Collection[str] | None = None, *extra_exprs: str
    ) -> DataFrame:
        """Read the current snapshot, adding `extra_exprs` over `_metadata`. Later writes do not affect it."""
        return self._read(self._portion_in(partitions), *extra_exprs)

    def matching(
        self,
        keys: DataFrame,
        partitions: Collection[str] | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Return rows in `partitions` that match `keys` on all its columns. `located` adds their storage location."""
        _, df = self._flag_matches({_MATCHES: keys}, partitions, located)
        return df.filter(_MATCHES).drop(_MATCHES)

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all rows in folders containing a match for `keys`. Other folders have only key columns scanned."""
        return self._read(self._portion_holding(keys))

    def append(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Append `df` without modifying existing files, and return the written rows."""
        with self.writing(df, batch_no=batch_no) as written:
            return written

    def append_new(
        self, df: DataFrame, key: Sequence[str], among: Column | str = "true"
    ) -> DataFrame:
        """Append only rows with new keys, making retries idempotent. `among` filters the existing rows to check."""
        existing = self.read().filter(among)
        return self.append(
            anti_join_keys(df, existing, key)
            if self.has_files() and not existing.isEmpty()
            else df
        )

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Atomically replace `partitions` with `df`, and return the written rows."""
        with self.writing(df, self._portion_in(partitions)) as written:
            return written

    def upsert(
        self, df: DataFrame, key: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`, removing existing rows whose key appears in `replacing`, which defaults to `df`."""
        self.rewrite(
            (df if replacing is None else replacing).select(*key), lambda _: df
        )

    def delete(
        self, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Delete the rows in `partitions` that match `keys` on all its columns."""
        affected, df = self._flag_matches({_MATCHES: keys}, partitions)
        self._store(df.filter(~F.col(_MATCHES)).drop(_MATCHES), affected)

    def update(self, keys: DataFrame, values: Mapping[str, object]) -> None:
        """Set `values` on the rows that match `keys` on all its columns."""
        affected, df = self._flag_matches({_MATCHES: keys})
        updates = {
            name: F.when(F.col(_MATCHES), value).otherwise(F.col(name))
            for name, value in values.items()
        }
        self._store(df.withColumns(updates).drop(_MATCHES), affected)

    def raise_flags(
        self,
        keys_by_flag: Mapping[str, DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Set each flag column to true on rows matching its keys. All key DataFrames must have the same columns."""
        match_keys = {_MATCHES + flag: keys for flag, keys in keys_by_flag.items()}
        affected, df = self._flag_matches(match_keys, partitions)
        updates = {
            flag: F.when(F.col(_MATCHES + flag), True).otherwise(F.col(flag))
            for flag in keys_by_flag
        }
        self._store(df.withColumns(updates).drop(*match_keys), affected)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Apply `transform` to the rows in `partitions` that match `keys`, rewriting only the affected folders.

        `among` is searched instead of `partitions`. It must come from `matching(located=True)` since the last write.
        """
        if among is None:
            affected, df = self._flag_matches({_MATCHES: keys}, partitions)
            candidates = df
        else:
            affected, masks = self._find(
                {_MATCHES: keys}, among.select(*keys.columns, f"{_LOCATION}.*")
            )
            df = unpack_flags(self._positioned(affected), masks, [_MATCHES])
            with_positions = among.withColumns(
                {name: F.col(_LOCATION)[name] for name in POSITION_COLUMNS}
            )
            candidates = unpack_flags(with_positions.drop(_LOCATION), masks, [_MATCHES])
        unmatched = df.filter(~F.col(_MATCHES)).drop(_MATCHES)
        matched = candidates.filter(_MATCHES).drop(_MATCHES)
        self._store(
            unmatched.unionByName(transform(matched), allowMissingColumns=True),
            affected,
        )

    @contextmanager
    def writing(
        self,
        df: DataFrame,
        replacing: TableSubset = EMPTY_SUBSET,
        batch_no: int | None = None,
    ) -> Iterator[DataFrame]:
        """Stage `df` and yield the written rows. The write is committed when the block exits without an error.

        New columns are added to the table schema and read as null in older files.
        """
        version = self.version()
        schema = StructType.fromJson(version.schema)
        schema = StructType(
            [
                *schema,
                *[column for column in df.schema if column.name not in schema.names],
            ]
        )
        new_folders = self._write(df, schema)
        yield self._scan(new_folders, schema)

        next_version = TableVersion(
            schema=schema.jsonValue(),
            number=version.number + 1,
            folders=[
                folder for folder in version.folders if folder not in replacing.folders
            ]
            + new_folders,
            seed=None if replacing.in_seed is None else version.seed,
            replaced_in_seed=sorted(
                {*version.replaced_in_seed, *(replacing.in_seed or ())}
            ),
            batch_no=version.batch_no if batch_no is None else batch_no,
        )
        self._files.create_text(
            f"{self.folder}/_versions",
            version.next_name,
            json.dumps(asdict(next_version)),
        )
        self._version = next_version

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job can delete while no other job is running."""
        referenced = set(self.version().folders)
        loads = [
            name for name in self._files.names(self.folder) if name.startswith("load=")
        ]
        folders = [name for load in loads for name in self._folders_of(load) or [load]]
        return [f"{self.folder}/{name}" for name in folders if name not in referenced]

    def _portion_in(self, partitions: Collection[str] | None) -> TableSubset:
        folders = self.version().folders
        return TableSubset(
            [
                name
                for name in folders
                if partitions is None or _parse_folder_levels(name)[1] in partitions
            ],
            partitions,
        )

    def _store(self, df: DataFrame, replacing: TableSubset) -> None:
        with self.writing(df, replacing):
            pass

    def _flag_matches(
        self,
        keys_by_flag: Mapping[str, DataFrame],
        partitions: Collection[str] | None = None,
        located: bool = False,
    ) -> tuple[TableSubset, DataFrame]:
        """Return the folders containing a match, and their rows with one flag per key set. Only keys are shuffled."""
        if not self.has_files(partitions):
            df = self._located(EMPTY_SUBSET) if located else self._read(EMPTY_SUBSET)
            return EMPTY_SUBSET, df.withColumns(
                dict.fromkeys(keys_by_flag, F.lit(False))
            ).drop(*POSITION_COLUMNS)
        affected, masks = self._find(keys_by_flag, self._placed(partitions))
        return affected, unpack_flags(
            self._located(affected) if located else self._positioned(affected),
            masks,
            keys_by_flag,
        )

    def _find(
        self, keys_by_flag: Mapping[str, DataFrame], candidates: DataFrame
    ) -> tuple[TableSubset, DataFrame]:
        """Return the folders and row position bitmasks of the `candidates` that match any key set."""
        tagged_keys = reduce(
            DataFrame.unionByName,
            (
                keys.withColumn("_name", F.lit(flag))
                for flag, keys in keys_by_flag.items()
            ),
        )
        join_key = tagged_keys.columns[:-1]
        key_flags = tagged_keys.groupBy(*join_key).agg(
            *[F.bool_or(F.col("_name") == flag).alias(flag) for flag in keys_by_flag]
        )
        masks = checkpoint(
            pack_flags(
                skew_join(candidates, key_flags, join_key, "left"),
                keys_by_flag,
                _FOLDER_LEVELS,
            )
        )
        counts = {
            tuple(folder_key): n
            for *folder_key, n in masks.groupBy(*_FOLDER_LEVELS).count().collect()
        }
        affected = self._portion_at(counts)
        n_bytes = sum(counts.values()) * 8 * (len(POSITION_COLUMNS) + len(keys_by_flag))
        return affected, hint_by_size(merge_masks(masks, keys_by_flag), n_bytes)

    def _positioned(self, subset: TableSubset, *extra_exprs: str) -> DataFrame:
        df = self._read(
            subset,
            *extra_exprs,
            *[
                f"{expression} AS {name}"
                for name, expression in POSITION_COLUMNS.items()
            ],
        )
        return df.withColumns(
            {name: F.col(name).cast("bigint") for name in POSITION_COLUMNS}
        )

    def _placed(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._positioned(self._portion_in(partitions), "load").withColumns(
            self._place_columns()
        )

    def _located(self, subset: TableSubset) -> DataFrame:
        folder_columns = [
            value.alias(name) for name, value in self._place_columns().items()
        ]
        return (
            self._positioned(subset, "load")
            .withColumn(_LOCATION, F.struct(*folder_columns, *POSITION_COLUMNS))
            .drop("load")
        )

    def _place_columns(self) -> dict[str, Column]:
        partition = (
            F.col(self.partition) if self.partition else F.lit(None).cast("string")
        )
        return {
            "load": F.col("load").cast("string"),
            "_partition": partition,
            "state": self._state(),
        }

    def _portion_holding(self, keys: DataFrame) -> TableSubset:
        if not self.has_files():
            return EMPTY_SUBSET
        hash_column = key_hash(keys.columns).alias("_hash")
        matched = semi_join_keys(
            self._placed().select(*_FOLDER_LEVELS, hash_column),
            keys.dropna().select(hash_column),
            ["_hash"],
        )
        return self._portion_at(
            set(matched.select(*_FOLDER_LEVELS).distinct().collect())
        )

    def _portion_at(
        self, folder_keys: Collection[tuple[str | None, ...]]
    ) -> TableSubset:
        seed_partitions = [
            partition for load, partition, _ in folder_keys if load is None
        ]
        folders = [
            folder
            for folder in self.version().folders
            if _parse_folder_levels(folder) in folder_keys
        ]
        return TableSubset(
            folders, None if seed_partitions and not self.partition else seed_partitions
        )

    def _state(self) -> Column:
        return F.expr(
            f"IF({self._is_open}, 'open', 'finished')"
            if self._is_open
            else "CAST(NULL AS STRING)"
        )

    def _read(self, subset: TableSubset, *extra_exprs: str) -> DataFrame:
        version = self.version()
        schema = StructType.fromJson(version.schema)
        if version.seed is None:
            return self._scan(subset.folders, schema, *extra_exprs)
        seed = self.spark.read.schema(schema).parquet(version.seed)
        if version.replaced_in_seed:
            seed = seed.filter(~F.col(self.partition).isin(version.replaced_in_seed))
        if subset.in_seed is not None:
            seed = seed.filter(
                F.col(self.partition).isin(list(subset.in_seed))
                if subset.in_seed
                else "false"
            )
        seed = seed.withColumn("load", F.lit(None).cast("string")).selectExpr(
            *_quote_column_names(schema), *extra_exprs
        )
        return (
            self._scan(subset.folders, schema, *extra_exprs).union(seed)
            if subset.folders
            else seed
        )

    def _scan(
        self, folders: Sequence[str], schema: StructType, *extra_exprs: str
    ) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in schema
            ]
            null_exprs += [
                f"NULL AS {expression.split()[-1]}" for expression in extra_exprs
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = reader.parquet(
            *[f"{self.folder}/{folder}" for folder in folders]
        ).selectExpr(*_quote_column_names(schema), *extra_exprs)
        has_null_partition = any(_NULL_PARTITION in folder for folder in folders)
        return df.fillna({self.partition: ""}) if has_null_partition else df

    def _write(self, df: DataFrame, schema: StructType) -> list[str]:
        load = f"load=w{uuid.uuid4().hex}"
        df, levels = (
            df.to(StructType([schema[name] for name in df.columns]).toNullable()),
            self._levels(),
        )
        df = df.withColumn("state", self._state()) if self._is_open else df
        write_compact(df, f"{self.folder}/{load}", levels)
        return self._folders_of(load)

    def _levels(self) -> list[str]:
        return [name for name in (self.partition, self._is_open and "state") if name]

    def _folders_of(self, load: str) -> list[str]:
        folders = [load]
        for level in self._levels():
            children = (
                (folder, name)
                for folder in folders
                for name in self._files.names(f"{self.folder}/{folder}")
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in children
                if name.startswith(f"{level}=")
            ]
        return folders


def _parse_folder_levels(folder: str) -> tuple[str | None, ...]:
    """Parse a folder path into its load ID, partition value and state."""
    values = [
        unquote(name.partition("=")[2]).replace(_NULL_PARTITION, "")
        for name in folder.split("/")
    ]
    return (*values, None, None)[:3]


def _quote_column_names(schema: StructType) -> list[str]:
    return [f"`{name}`" for name in schema.names]


class Warehouse:
    """All tables of a deployment, stored under one root folder.

    If `seed_folder` is set, each table is seeded from `<seed_folder>/<name>.parquet` when that path exists.
    """

    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_folder = seed_folder
        self._tables: dict[str, Table] = {}

    def create(self) -> Warehouse:
        """Create the root folder. Tables are created on first write."""
        Folders(self.spark).make(self.root)
        return self

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            seed = self.seed_folder and table_path(self.seed_folder, name)
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", TABLES[name], seed
            )
        return self._tables[name]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self[name].read(partitions)


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the plain Parquet file or folder `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name].columns).parquet(table_path(folder, name))
