"""Run one corpus query on a snapshot: ``python -m dialhouse.llm QUERY --snapshot FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from dialhouse.llm import queries
from dialhouse.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.secret_spans,
    queries.line_dedup,
    queries.substring_dedup,
    queries.simhash_components,
    queries.benchmark_contamination,
    queries.bm25_top_k,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="dialhouse.llm", description="Filter, deduplicate and search a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--snapshot",
            required=True,
            help="a folder with one <table>.parquet for each table",
        )
        subparser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder, in place of showing some",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        build_session(f"dialhouse {args.query.__name__}"), args.snapshot
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
