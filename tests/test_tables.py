from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callaudit import session
from callaudit.schemas import TableLayout
from callaudit.sources.tables import Table
from callaudit.streaming.core import Sink
from tests.helpers import values

LAYOUT = TableLayout("id int, note string, period string", "period")


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, LAYOUT.columns)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", LAYOUT)


def read_table_rows(table):
    """Read the table's rows through a new `Table` instance."""
    return values(
        Table(table.spark, table.folder, LAYOUT).read(), "id", "note", "period"
    )


def test_missing_table_reads_as_empty(table):
    assert (
        not table.exists()
        and table.read().columns == ["id", "note", "period"]
        and read_table_rows(table) == []
    )


def test_partition_values_round_trip(table, rows):
    edge_case_rows = [(1, "a", ""), (2, "b", "007"), (3, "c", "a/b=%20 *")]
    table.append(rows(*edge_case_rows))
    assert read_table_rows(table) == edge_case_rows
    assert [values(table.read([period]), "id") for _, _, period in edge_case_rows] == [
        [1],
        [2],
        [3],
    ]


def test_upsert_moves_key_between_partitions_and_rewrites_only_affected_folders(
    table, rows
):
    table.append(
        rows(
            (1, "old", "202401"),
            (1, "older", "202401"),
            (2, "kept", "202401"),
            (3, "far", "202301"),
        )
    )
    unaffected_files = (
        table.read(["202301"]).inputFiles()
        + table.append(rows((5, "later", "202401"))).inputFiles()
    )
    table.upsert(rows((1, "new", "202402"), (4, "added", "202301")), ["id"])
    assert read_table_rows(table) == [
        (1, "new", "202402"),
        (2, "kept", "202401"),
        (3, "far", "202301"),
        (4, "added", "202301"),
        (5, "later", "202401"),
    ]
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_seed_is_read_in_place_and_never_modified(spark, tmp_path, rows):
    rows((1, "a", "202401"), (2, "b", "202402")).write.parquet(f"{tmp_path}/seed")
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "seed").iterdir()
    }
    table = Table(spark, f"{tmp_path}/table", LAYOUT, seed=f"{tmp_path}/seed")
    table.update(rows((1, None, None)).select("id"), {"note": "changed"})
    assert read_table_rows(table) == [(1, "changed", "202401"), (2, "b", "202402")]
    assert {
        file: file.read_bytes() for file in (tmp_path / "seed").iterdir()
    } == original_contents


def test_append_evolves_schema_without_rewriting_files(table, rows):
    original_files = table.append(rows((1, "a", "202401"))).inputFiles()
    table.append(rows((2, "b", "202401")).withColumn("score", F.lit(5)))
    assert values(table.read(), "id", "score") == [(1, None), (2, 5)]
    assert set(original_files) < set(table.read().inputFiles())


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows((1, "a", "202401")))
    failing_df = rows((2, "b", "202401"), (3, "c", "202401")).withColumn(
        "note", F.when(F.col("id") == 3, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.withColumn("note", F.col("note").cast("string")))
    assert read_table_rows(table) == [(1, "a", "202401")]
    assert len(table.unused_folders()) == 1


def test_replace_retains_old_files_for_existing_readers(table, rows):
    table.append(rows((1, "a", "202401"), (3, "c", "202402")))
    snapshot_df = table.read()
    table.replace(rows((2, "b", "202401")), ["202401"])
    assert values(snapshot_df, "id") == [1, 3] and read_table_rows(table) == [
        (2, "b", "202401"),
        (3, "c", "202402"),
    ]
    [unused_path] = map(Path, table.unused_folders())
    assert unused_path.exists() and unused_path.name == "period=202401"


def test_concurrent_write_fails_on_commit_conflict(spark, table, rows):
    with pytest.raises(FileExistsError), table.writing(rows((1, "slow", "202401"))):
        Table(spark, table.folder, LAYOUT).append(rows((2, "fast", "202401")))
    assert values(table.read(), "note") == ["fast"]


def test_sink_ignores_replayed_batches_and_preserves_rows_on_compaction(
    spark, tmp_path, rows
):
    sink = Sink(spark, str(tmp_path), LAYOUT.columns, ["id"])
    for batch_id, key in enumerate([1, 2, 1, 3, 2]):
        sink.append(rows((key, f"batch {batch_id}", "")), batch_id)
        if batch_id == 2:
            sink.compact()
    replayed_df = sink.append(rows((9, "replay", "")), 4)
    assert values(replayed_df, "note") == ["batch 4"]
    assert values(sink.read(), "id", "note") == [
        (1, "batch 2"),
        (2, "batch 4"),
        (3, "batch 3"),
    ]


def test_updating_open_row_does_not_read_or_rewrite_completed_rows(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), LAYOUT._replace(is_open="note = 'open'"))
    table.append(
        rows((1, "open", "202401"), (2, "done", "202401"), (3, None, "202401"))
    )
    keys_df = rows((1, None, None)).select("id")
    original_files = set(table.read().inputFiles())
    completed_files = original_files - set(table.matching(keys_df).inputFiles())
    table.update(keys_df, {"note": "done"})
    assert (
        values(spark.read.parquet(*completed_files), "id") == [2, 3]
        and original_files & set(table.read().inputFiles()) == completed_files
    )
    assert values(table.read(), "id", "note") == [(1, "done"), (2, "done"), (3, None)]


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in session.materialize_parquet(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)
