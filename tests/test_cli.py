import pytest

from event_refinery.cli import main
from event_refinery.contract.reservations import HOLD_CREATED
from event_refinery.schemas import EVENT, TOPIC_RECORD
from event_refinery.sources.tables import Table
from tests.builders import at, commit, to_iso, message, make_topic_record, collect_rows


@pytest.fixture
def run(spark, workspace):
    """Return a CLI runner that expands ``@name`` to a path in the workspace."""
    values = [
        message(1, HOLD_CREATED, occurredAt=to_iso(at(-30))),
        message(2),
        message(3, occurredAt=to_iso(at(20))),
        "{",
    ]
    topic = Table(spark, workspace.path("topic"), TOPIC_RECORD, "orc")
    commit(
        topic,
        [
            make_topic_record(text.encode(), offset)
            for offset, text in enumerate(values)
        ],
    )
    return lambda command: main(
        command.replace("@", f"{workspace.root}/").split(), spark
    )


def test_jobs_run_individually(spark, workspace, run):
    def count_rows(name):
        return spark.read.orc(workspace.path(name)).count()

    stream_args = "--format orc --available-now --checkpoint"
    run(
        f"ingest --records @topic --starting-offsets earliest --bronze @bronze {stream_args} @c1"
    )
    run(
        f"windows --bronze @bronze --windows @windows --invalid-rows @invalid --lateness-minutes 30 {stream_args} @c2"
    )
    run(
        f"curate --bronze @bronze --events @events --quarantine @quarantine {stream_args} @c3"
    )
    assert [
        count_rows(name)
        for name in ("bronze", "windows", "invalid", "events", "quarantine")
    ] == [4, 1, 1, 2, 2]

    run(
        "redrive --quarantine @quarantine --events @events --clock-tolerance-minutes 60 --format orc"
    )
    run(f"derive hold-states --source @events --table @holds {stream_args} @c4")
    run(
        f"derive window-counts --source @bronze --events @events --table @counts {stream_args} @c5"
    )
    assert [count_rows("events"), count_rows("holds"), count_rows("counts")] == [
        3,
        1,
        3,
    ]

    run(
        "gold --bronze @bronze --events @events --quarantine @quarantine --gold @gold --checkpoint @c6 --format orc"
    )
    assert [count_rows("events"), count_rows("gold")] == [3, 1]

    run("copy --source @events --table @compact --format orc")
    assert (
        count_rows("compact"),
        len(spark.read.orc(workspace.path("compact")).inputFiles()),
    ) == (3, 1)

    run("compact --table @events --target-mb 64 --format orc")
    compacted_df = Table(spark, workspace.path("events"), EVENT, "orc").read()
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (3, 1)


def test_reports_read_deployment_output(spark, workspace, run, capsys):
    rate_limit_args = "--max-from-topic 1 --max-per-trigger 1 --batch-minutes 1"
    run(
        f"deploy --records @topic --starting-offsets earliest --root @lake --format orc {rate_limit_args} --available-now"
    )
    run("report quarantine_reason_trend --dataset @lake")
    assert "occurred_at_after_kafka_timestamp" in capsys.readouterr().out

    run("report bronze_inspection --dataset @lake --output @listing")
    assert spark.read.parquet(workspace.path("listing")).count() == 4


def test_only_model_reports_accept_cutoff_date(spark, workspace, run, awkward_data):
    run(
        f"report hourly_demand_forecast --dataset {awkward_data} --cut 2025-05-10 --output @forecast"
    )
    assert {
        row["hour_start"].day
        for row in collect_rows(spark.read.parquet(workspace.path("forecast")))
    } == {10}
    with pytest.raises(SystemExit):
        run(f"report offset_gaps --dataset {awkward_data} --cut 2025-05-10")
