"""Run one corpus operator over a folder of Parquet tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillstock.llm import queries
from tillstock.session import session_builder

COMMANDS = (
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.sentence_piece_round_trip,
    queries.packed_pieces,
    queries.shard_assignment,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tillstock.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="OPERATOR")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=_summary(query))
        subparser.add_argument(
            "data_dir", help="folder with documents, labels or embeddings"
        )
        subparser.add_argument("output_dir", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = session_builder(f"tillstock {args.name}").getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


def _summary(query: object) -> str:
    return inspect.getdoc(query).splitlines()[0].replace("%", "%%")


if __name__ == "__main__":
    main()
