import os
import time
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from pyspark.sql.types import LongType, StringType

from event_refinery.lineage import (
    materialize,
    get_checkpoint_dir,
    temporary_checkpoints,
)
from event_refinery.schemas import BRONZE, POSITION_COLUMNS, build_schema
from event_refinery.sources import keyed
from event_refinery.sources.keyed import BucketedTable
from event_refinery.sources.locations import Location
from event_refinery.sources.tables import Table, TableNotReadyError
from event_refinery.sources.upserts import UpsertTable, with_batch_id
from tests.builders import (
    make_bronze_df,
    collect_column,
    commit,
    make_df,
    make_bronze_row,
    collect_rows,
)

TOTALS_SCHEMA = build_schema(name=StringType(), total=LongType())


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), BRONZE)


def list_table_files(table):
    return sorted(Path(table.path).rglob("*"))


@pytest.mark.parametrize(
    "folder", [".", "_spark_metadata", "_delta_log", "_temporary/0"]
)
def test_table_without_commits_is_empty_and_cannot_be_streamed(table, folder):
    Path(table.path, folder).mkdir(parents=True)
    assert table.read_or_empty().isEmpty()
    with pytest.raises(TableNotReadyError):
        table.read_stream()


def test_corrupt_table_is_not_treated_as_empty(spark, table):
    Path(table.path).mkdir()
    Path(table.path, "part-0.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(Exception, match="part-0.parquet"):
        table.insert_absent(make_bronze_df(spark, ["a"]), POSITION_COLUMNS)


def test_empty_insert_does_not_create_table(spark, table):
    assert table.insert_absent(make_bronze_df(spark, []), POSITION_COLUMNS) == 0
    assert not Path(table.path).exists()


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_inserts_only_new_composite_keys(spark, tmp_path, table_format):
    table = Table(spark, str(tmp_path / "table"), BRONZE, table_format)
    assert (
        table.insert_absent(
            make_df(spark, [make_bronze_row("stored")]), POSITION_COLUMNS
        )
        == 1
    )

    incoming_df = make_df(
        spark,
        [make_bronze_row("ignored"), make_bronze_row("other partition", partition=1)],
    )
    assert table.insert_absent(incoming_df, POSITION_COLUMNS) == 1
    files_before = list_table_files(table)
    assert table.insert_absent(incoming_df, POSITION_COLUMNS) == 0
    assert list_table_files(table) == files_before
    assert [row["value"] for row in collect_rows(table.read(), "partition")] == [
        "stored",
        "other partition",
    ]


def test_task_output_from_aborted_write_is_not_committed_by_next_write(spark, table):
    df = make_bronze_df(spark, ["a"])
    df.write.parquet(f"{table.path}/_temporary/0/task_202505101200_0001_m_000000")
    table.insert_absent(df, POSITION_COLUMNS)
    assert table.read().count() == 1


def test_stream_reads_late_files_regardless_of_age(table, workspace):
    sink = workspace.table("copy", BRONZE)
    for offset, days_old in enumerate((0, 8, 4000)):
        files_before = set(list_table_files(table))
        commit(table, [make_bronze_row("exported", offset)])
        for file in set(list_table_files(table)) - files_before:
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        writer = sink.stream_writer(table.read_stream(), workspace.path("checkpoint"))
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_column(sink.read(), "offset") == [0, 1, 2]


def test_read_returns_snapshot(spark, table):
    table.append(make_bronze_df(spark, ["a"]))
    snapshot_df = table.read()
    table.append(make_bronze_df(spark, ["b"]))
    assert (snapshot_df.count(), table.read().count()) == (1, 2)


def test_delta_insert_uses_merge(spark, tmp_path, monkeypatch):
    # Fake a Delta commit. Without the Delta package, only the SQL statement can be checked.
    (tmp_path / "_delta_log").mkdir()
    (tmp_path / "_delta_log" / "0.json").touch()
    monkeypatch.setattr(spark, "sql", Mock())
    Table(spark, str(tmp_path), BRONZE, "delta").insert_new(
        make_bronze_df(spark, ["a"]), ["topic", "offset"], 1
    )
    (statement,) = spark.sql.call_args.args
    assert (
        "ON stored.`topic` = offered.`topic` AND stored.`offset` = offered.`offset` WHEN NOT MATCHED"
        in statement
    )
    parsed_plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(statement.format(rows="rows"))
    )
    assert parsed_plan.nodeName() == "MergeIntoTable"


def make_totals_df(spark, **totals):
    return make_df(
        spark,
        [{"name": name, "total": total} for name, total in totals.items()],
        TOTALS_SCHEMA,
    )


def test_bucketed_table_preserves_bucketing_and_survives_failed_replace(
    spark, tmp_path
):
    table = BucketedTable(
        spark, str(tmp_path / "it's a table, 100% odd"), TOTALS_SCHEMA, ("name",)
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    table.append(make_totals_df(other_session, a=1, b=2, c=3))
    table.append(make_totals_df(spark, d=4, e=5))
    with pytest.raises(Exception, match="no room"):
        table.replace(
            table.read().withColumn("total", raise_error("no room").cast("long"))
        )

    result_df = table.look_up(
        make_totals_df(spark, **dict.fromkeys("abcdef")).select("name")
    )
    assert [
        (row["total"], row["found"]) for row in collect_rows(result_df, "name")
    ] == [
        *((total, True) for total in range(1, 6)),
        (None, False),
    ]
    assert spark.catalog.listTables() == []


def test_bucketed_table_resolves_relative_path_against_working_directory(
    spark, tmp_path
):
    BucketedTable(spark, os.path.relpath(tmp_path), TOTALS_SCHEMA, ("name",)).append(
        make_totals_df(spark, a=1)
    )
    assert list(tmp_path.rglob("*.parquet"))


def test_cleanup_preserves_generations_from_previous_run(spark, tmp_path, monkeypatch):
    table = BucketedTable(spark, str(tmp_path), TOTALS_SCHEMA, ("name",))
    table.replace(make_totals_df(spark, a=0))
    monkeypatch.delitem(keyed._written_locations, table.path)
    for total in (1, 2, 3):
        table.replace(make_totals_df(spark, a=total))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"generation={generation}" for generation in (1, 3, 4)
    ]
    assert collect_rows(table.read()) == [{"name": "a", "total": 3}]


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("total").alias("total"))


@pytest.mark.parametrize(("period", "stored_rows"), [(10, 7), (1, 5)])
def test_upsert_is_idempotent_on_batch_replay(
    spark, workspace, monkeypatch, period, stored_rows
):
    monkeypatch.setattr(keyed, "COMPACTION_PERIOD", period)
    totals = UpsertTable(
        BucketedTable(
            spark, workspace.path("totals"), with_batch_id(TOTALS_SCHEMA), ("name",)
        )
    )

    def upsert_and_read(batch_id, **increments):
        totals.upsert(make_totals_df(spark, **increments), batch_id, add_up)
        return {row["name"]: row["total"] for row in collect_rows(totals.read())}

    assert upsert_and_read(0, a=1, b=1, untouched=1) == {"a": 1, "b": 1, "untouched": 1}
    # Simulate batch 1 failing after writing one of its keys, then replay it twice.
    upsert_and_read(1, a=10)
    for _ in range(2):
        assert upsert_and_read(1, a=10, b=10, c=10) == {
            "a": 11,
            "b": 11,
            "c": 10,
            "untouched": 1,
        }
    assert totals.table.read().count() == 6
    assert upsert_and_read(2, a=100)["a"] == 111
    assert totals.table.read().count() == stored_rows


def test_compaction_keeps_stored_versions_proportional_to_live_keys(spark, workspace):
    totals = UpsertTable(
        BucketedTable(
            spark, workspace.path("totals"), with_batch_id(TOTALS_SCHEMA), ("name",)
        ),
        "total > 0",
    )
    for batch_id in range(21):
        totals.upsert(
            make_totals_df(spark, steady=1, fleeting=(1, -1)[batch_id % 2]),
            batch_id,
            add_up,
        )
    assert [row["total"] for row in collect_rows(totals.read(), "name")] == [1, 21]
    assert totals.table.read().count() == 3


def test_workspace_is_under_checkpoint_dir(spark, workspace):
    assert workspace.root.startswith(get_checkpoint_dir(spark))


def test_temporary_checkpoints_removes_only_checkpoints_created_in_context(spark):
    retained_df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    with temporary_checkpoints():
        materialize(retained_df.filter("id > 0"))
        assert set(checkpoint_dir.iterdir()) > checkpoints_before
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    assert retained_df.count() == 3


def test_preexisting_directory_is_not_removed(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        location.create_folder()
    location.remove_created_folder()
    assert tmp_path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
