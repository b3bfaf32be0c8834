"""Tests for cross-partition operators on skewed data, where one hot key holds half the rows."""

import random

import pytest
from pyspark.sql import functions as F

from callaudit.operators.components import connected_components
from callaudit.operators.ordering import (
    number_rows_per_key,
    with_previous_value,
    with_serial,
)
from tests.helpers import group_rows, collect_rows, values

pytestmark = pytest.mark.usefixtures("many_tasks")

ROWS = [
    ("hot" if n % 2 else f"key {n % 14}", n, n if n in (3, 4, 30, 601) else None)
    for n in range(800)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        random.Random(1).sample(ROWS, len(ROWS)), "key string, n int, mark int"
    )


def test_serial_numbers_are_consecutive_in_sort_order(rows):
    assert values(with_serial(rows, ["n"], "serial", after=10), "n", "serial") == [
        (n, n + 11) for n in range(800)
    ]
    assert with_serial(rows.filter("n < 0"), ["n"], "serial").count() == 0


def test_rows_are_numbered_per_key(rows):
    numbered_df = number_rows_per_key(
        rows, ["key"], ["n"], "no", F.count("*").alias("size")
    )
    groups = group_rows(ROWS, lambda row: row[0]).values()
    expected = [
        (n, row_number, len(group))
        for group in groups
        for row_number, (_, n, _) in enumerate(group, 1)
    ]
    assert values(numbered_df, "n", "no", "size") == sorted(expected)


@pytest.mark.parametrize(("column", "position"), [("n", 1), ("mark", 2)])
def test_previous_non_null_value_propagates_across_range_partitions(
    rows, column, position
):
    expected, last_value_by_key = [], {}
    for row in ROWS:
        expected.append((row[1], last_value_by_key.get(row[0])))
        if row[position] is not None:
            last_value_by_key[row[0]] = row[position]
    assert (
        values(
            with_previous_value(rows, ["key"], ["n"], F.col(column), "before"),
            "n",
            "before",
        )
        == expected
    )


def test_connected_components_handles_chain_star_pair_and_self_loop(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2000, 2001), (3000, 3000)]
    )
    labelled_nodes = collect_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    components = sorted(
        sorted(row["node"] for row in group)
        for group in group_rows(labelled_nodes, lambda row: row["component"]).values()
    )
    assert components == [[*range(300)], [*range(1000, 1200)], [2000, 2001], [3000]]
