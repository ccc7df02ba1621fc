"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the document schema.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from event_refinery.llm.decontamination import remove_contaminated
from event_refinery.llm.near_duplicates import remove_near_duplicates
from event_refinery.llm.packing import assemble_sequences, pack_chunks
from event_refinery.llm.repeated_windows import remove_repeated_windows
from event_refinery.llm.reports import quality_model, read_table, token_pieces
from event_refinery.session import session_builder
from event_refinery.sources.locations import Location
from event_refinery.sources.workspace import Workspace

_ATTEMPT_PREFIX = "attempt-"
# Created in an attempt directory once its write succeeds. Spark ignores it because of the leading underscore.
_COMPLETION_MARKER = "_complete"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality."""
    return quality_model(spark, docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in an earlier document, recompute ``n_chars``, and drop empty documents."""
    deduped_docs = remove_repeated_windows(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids and position."""
    return pack_chunks(token_pieces(docs))


STAGES = [
    ("quality_filter", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialised, then deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.store("rows", stage(spark, docs, sf_dir)).read()
        if previous_workspace is not None:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def resume(spark: SparkSession, sf_dir: str, stages_folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``stages_folder`` and resume after the last completed one.

    An interrupted run loses only the stage in progress, and the checkpoints show what each stage removed.
    Each stage attempt writes to its own directory. Use a new ``stages_folder`` if the input tables change.
    """
    docs = read_table(spark, sf_dir, "documents")
    remaining_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, start=1):
        for attempt_dir in _list_attempt_dirs(spark, f"{stages_folder}/{name}")[:-1]:
            if Location(spark, f"{attempt_dir}/{_COMPLETION_MARKER}").exists():
                docs = spark.read.parquet(attempt_dir)
                remaining_stages = STAGES[stage_number:]
    for name, stage in remaining_stages:
        attempt_dir = _list_attempt_dirs(spark, f"{stages_folder}/{name}")[-1]
        stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        Location(spark, f"{attempt_dir}/{_COMPLETION_MARKER}").create_folder()
        docs = spark.read.parquet(attempt_dir)
    return docs


def _list_attempt_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return a stage's existing attempt directories, followed by the path for the next attempt."""
    attempt_ids = sorted(Location(spark, folder).numbers_after(_ATTEMPT_PREFIX))
    return [
        f"{folder}/{_ATTEMPT_PREFIX}{attempt_id}"
        for attempt_id in (*attempt_ids, max(attempt_ids, default=0) + 1)
    ]


def main(
    command_line: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline from the command line, and store one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--dataset", required=True, metavar="PATH", help="the folder with the tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new table for the sequences"
    )
    parser.add_argument(
        "--stages",
        metavar="PATH",
        help="keep each stage's result here, and resume from there",
    )
    args = parser.parse_args(command_line)
    spark = spark or session_builder("corpus-pipeline").getOrCreate()
    packed_df = (
        resume(spark, args.dataset, args.stages)
        if args.stages
        else run(spark, args.dataset)
    )
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
