"""Apply one text operator to the tables of a data folder, and write its result as a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from picturemill.llm import queries
from picturemill.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.quality_rule_verdicts,
    queries.toxicity_scores,
    queries.personal_data,
    queries.language_model_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.simhash_duplicates,
    queries.repeated_passages,
    queries.importance_sample,
    queries.source_mix,
    queries.byte_pair_round_trip,
    queries.vector_codes,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("picturemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.set_defaults(query=query)
        command.add_argument(
            "data_dir",
            help="folder of the tables documents, labels, benchmark and embeddings",
        )
        command.add_argument("output")
    args = parser.parse_args(argv)
    args.query(
        build_session(f"picturemill {args.query.__name__}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
