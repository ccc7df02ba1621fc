"""Tests that batch writes use the curation job's compression codec unless the session overrides it."""

from event_refinery.streaming.settings import defaults


def get_file_codecs(table):
    return {path.split(".")[-2] for path in table.read().inputFiles()}


def test_batch_writes_default_to_zstd(spark, workspace):
    assert get_file_codecs(workspace.store("numbers", spark.range(10))) == {"zstd"}


def test_session_codec_overrides_default(spark, workspace):
    with defaults(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_file_codecs(workspace.store("numbers", spark.range(10))) == {
            "snappy"
        }
