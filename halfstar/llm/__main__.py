"""Command-line interface to run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from halfstar.llm import queries
from halfstar.session import get_or_create_session

JOBS = (
    queries.quality_verdicts,
    queries.shared_lines,
    queries.near_copy_groups,
    queries.near_copy_links,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.page_texts,
    queries.language_model_scores,
    queries.source_mix,
    queries.packed_sequences,
    queries.nearest_vectors,
    queries.dataset_manifest,
    queries.token_round_trip,
    queries.spelling_variants,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="halfstar.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        job_parser.add_argument(
            "--out", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(get_or_create_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
