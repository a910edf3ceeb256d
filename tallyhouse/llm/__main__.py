"""Run one corpus operator on a data directory and write its result as Parquet."""

from argparse import ArgumentParser

from tallyhouse.llm import queries
from tallyhouse.scratch import release_scratch
from tallyhouse.session import build_session

_QUERIES = (
    queries.page_main_text,
    queries.document_languages,
    queries.fertility_verdicts,
    queries.quality_scores,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.balanced_shards,
    queries.packed_sequences,
)


def main() -> None:
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data", help="folder with one <table>.parquet per input table"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    with build_session() as spark:
        try:
            args.query(spark, args.data).write.parquet(args.output)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
