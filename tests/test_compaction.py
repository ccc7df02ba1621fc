import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from event_refinery.schemas import BRONZE, POSITION_COLUMNS
from event_refinery.sources.compaction import Layout
from event_refinery.sources.tables import Table
from tests.builders import make_df, make_bronze_row, collect_rows


def records(spark, offsets):
    return make_df(
        spark,
        [
            make_bronze_row(f"value {offset}" if offset % 3 else None, offset=offset)
            for offset in offsets
        ],
    )


def append_offset_files(table, offsets):
    """Append one file per offset."""
    table.append(
        records(table.spark, offsets).repartitionByRange(len(offsets), "offset")
    )


def collect_offsets(table):
    return [row["offset"] for row in collect_rows(table.read(), "offset")]


def stream_to_table(source, sink):
    writer = sink.stream_writer(source.read_stream(), f"{sink.path}-checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def table(spark, tmp_path):
    bronze_table = Table(spark, str(tmp_path / "a 100% täble"), BRONZE)
    append_offset_files(bronze_table, range(6))
    return bronze_table


def test_compaction_merges_files_preserves_rows_and_is_idempotent(spark, table):
    table.append(records(spark, [1, 1]))
    expected = collect_rows(table.read(), "offset")
    assert table.compact() > 6
    assert (collect_rows(table.read(), "offset"), len(table.read().inputFiles())) == (
        expected,
        1,
    )
    assert table.compact() == 0
    assert collect_rows(spark.read.parquet(table.path), "offset") == expected


def test_target_size_controls_file_selection_and_output_file_count(table):
    sizes = [file.stat().st_size for file in Path(table.path).glob("part-*")]
    assert table.compact(target_bytes=min(sizes)) == 0
    assert table.compact(target_bytes=sum(sizes) // 2 + 1) == 6
    assert (collect_offsets(table), len(table.read().inputFiles())) == ([*range(6)], 2)
    append_offset_files(table, [6])
    assert table.compact() == 3
    assert (collect_offsets(table), len(table.read().inputFiles())) == ([*range(7)], 1)


def test_streams_read_each_row_exactly_once_regardless_of_lag(spark, table, tmp_path):
    lagging_sink, new_sink = (
        Table(spark, str(tmp_path / name), BRONZE) for name in ("behind", "new")
    )
    stream_to_table(table, lagging_sink)
    append_offset_files(table, [6, 7])
    table.compact()
    assert table.insert_absent(records(spark, range(10)), POSITION_COLUMNS) == 2
    stream_to_table(table, lagging_sink)
    stream_to_table(table, new_sink)
    assert (
        collect_offsets(table)
        == collect_offsets(lagging_sink)
        == collect_offsets(new_sink)
        == [*range(10)]
    )

    assert lagging_sink.compact() > 1
    append_offset_files(table, [10])
    stream_to_table(table, lagging_sink)
    assert collect_offsets(lagging_sink) == [*range(11)]


def test_interrupted_compaction_leaves_table_unchanged(table, monkeypatch):
    def fail_write(*args):
        raise OSError("injected failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected"):
        patch.setattr(DataFrameWriter, "parquet", fail_write)
        table.compact()
    assert (collect_offsets(table), len(table.read().inputFiles())) == ([*range(6)], 6)
    assert table.compact() == 6
    assert collect_offsets(table) == [*range(6)]


def test_concurrent_write_and_compaction_do_not_lose_or_duplicate_rows(
    table, monkeypatch
):
    def substitute_after_concurrent_changes(layout, *args):
        monkeypatch.undo()
        append_offset_files(table, [6, 7])
        assert table.compact() == 8
        layout.substitute(*args)

    monkeypatch.setattr(Layout, "substitute", substitute_after_concurrent_changes)
    assert table.compact() == 6
    assert collect_offsets(table) == [*range(8)]


def test_compacted_table_can_be_copied_to_new_path(table, tmp_path):
    table.compact()
    copied_table = replace(
        table, path=f"{shutil.copytree(table.path, tmp_path / 'copy')}/"
    )
    assert collect_offsets(copied_table) == [*range(6)]
    assert ["/copy/" in file for file in copied_table.read().inputFiles()] == [True]


def test_compaction_skips_missing_table_and_rejects_partitioned_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), BRONZE)
    assert table.compact() == 0
    records(spark, range(3)).write.partitionBy("offset").parquet(table.path)
    with pytest.raises(ValueError, match="subfolders"):
        table.compact()
