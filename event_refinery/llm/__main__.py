"""Run a corpus report over a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from event_refinery.llm import reports
from event_refinery.session import session_builder

REPORTS = {
    report.__name__: report
    for report in (
        reports.quality_scores,
        reports.toxicity_severity,
        reports.languages,
        reports.near_duplicate_groups,
        reports.repeated_passages,
        reports.repeated_bytes,
        reports.benchmark_contamination,
        reports.token_counts,
        reports.packed_sequences,
        reports.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="python -m event_refinery.llm", description=__doc__)
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--dataset", required=True, metavar="PATH", help="the folder with the tables"
    )
    parser.add_argument("--output", required=True, metavar="PATH", help="a new table")
    parser.add_argument(
        "--cache",
        metavar="PATH",
        help="for token_counts: the table that keeps counts between runs",
    )
    args = parser.parse_args(argv)
    if args.cache and REPORTS[args.name] is not reports.token_counts:
        parser.error(f"{args.name} takes no --cache")
    options = {"cache_path": args.cache} if args.cache else {}
    spark = spark or session_builder(f"event-refinery {args.name}").getOrCreate()
    REPORTS[args.name](spark, args.dataset, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
