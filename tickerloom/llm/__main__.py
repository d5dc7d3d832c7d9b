"""Run a corpus query and write its result as Parquet: ``python -m tickerloom.llm QUERY INPUTS OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerloom.llm import queries
from tickerloom.session import build_session

QUERIES = {
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.document_languages,
    "exact-copies": queries.exact_copy_groups,
    "near-copies": queries.near_copy_groups,
    "mix": queries.mixed_sources,
    "token-counts": queries.token_counts,
    "token-files": queries.stored_tokens,
    "pack": queries.packed_documents,
    "neighbors": queries.hamming_neighbors,
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir",
        metavar="inputs",
        help="folder of the tables documents, labels and embeddings",
    )
    common.add_argument("output", help="a Parquet folder that does not exist yet")
    parser = argparse.ArgumentParser(
        prog="tickerloom.llm", description="Write a report on a corpus."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        subparsers.add_parser(
            name,
            parents=[common],
            help=query.__doc__.splitlines()[0].replace("%", "%%"),
        )
    subparsers.choices["token-counts"].add_argument(
        "--cache-path", help="a cache of counts that later runs reuse"
    )
    subparsers.choices["token-files"].add_argument(
        "--folder", help="a new or empty folder in which the files stay"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    options = vars(_build_parser().parse_args(argv))
    query = QUERIES[options.pop("query")]
    output_path = options.pop("output")
    query(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main()
