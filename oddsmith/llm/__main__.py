"""Command-line interface: `python -m oddsmith.llm QUERY --tables FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from oddsmith.llm import queries
from oddsmith.runtime import build_session

QUERIES = (
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.periodic_runs,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.document_fingerprints,
    queries.source_mixture,
    queries.shard_assignment,
    queries.token_round_trip,
    queries.whitened_embeddings,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one of the corpus queries and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="oddsmith.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(arguments)
    spark = build_session(f"oddsmith {args.query.__name__}")
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
