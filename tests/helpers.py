"""Read tables and results as plain Python rows, and compare them."""

from collections import Counter, defaultdict
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class Snapshot(dict):
    """A directory of `<name>.parquet` tables. Indexing by name lazily loads a table's rows as dicts."""

    def __init__(self, data_dir):
        super().__init__()
        self.folder = str(data_dir)

    def __missing__(self, name):
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )

    def __repr__(self):
        return f"Snapshot({self.folder})"

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(self.folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection

    def sql(self, statement):
        return self._database.sql(statement).to_arrow_table().to_pylist()


def collect_rows(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(rows, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    selected = [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in collect_rows(rows)
    ]
    return sorted(selected, key=nulls_first)


def nulls_first(value):
    return (
        tuple(map(nulls_first, value))
        if isinstance(value, tuple)
        else (value is not None, value)
    )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _round_if_float(value):
    if isinstance(value, dict):
        return tuple(
            sorted(
                (name, _round_if_float(field_value))
                for name, field_value in value.items()
            )
        )
    if isinstance(value, list):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def count_rows(rows):
        return Counter(
            _round_if_float({k: v for k, v in row.items() if k not in ignoring})
            for row in collect_rows(rows)
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, {extra[:2]}\n{len(missing)} missing rows, {missing[:2]}"
        )


def ranking_accuracy(rows, label_col, score_col):
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""
    n_concordant = n_negative = n_positive = 0
    for _, tied_rows in sorted(
        group_rows(
            [row for row in rows if row[label_col] is not None],
            lambda row: row[score_col],
        ).items()
    ):
        tied_positives = sum(row[label_col] for row in tied_rows)
        n_concordant += tied_positives * (
            n_negative + (len(tied_rows) - tied_positives) / 2
        )
        n_negative = n_negative + len(tied_rows) - tied_positives
        n_positive = n_positive + tied_positives
    return n_concordant / (n_positive * n_negative)
