"""Run one corpus job on a folder of input tables and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from clientela.llm import queries
from clientela.session import build_session

_JOBS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.documents_without_repeats,
    queries.document_token_counts,
    queries.document_mixture,
    queries.document_shards,
    queries.packed_documents,
    queries.nearest_embeddings,
    queries.duplicate_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clientela.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
