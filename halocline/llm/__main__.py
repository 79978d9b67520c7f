"""Command-line interface: ``python -m halocline.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from halocline.llm import jobs
from halocline.runtime import build_session

JOBS = (
    jobs.page_texts,
    jobs.url_verdicts,
    jobs.predicted_languages,
    jobs.quality_verdicts,
    jobs.near_duplicate_groups,
    jobs.document_sketches,
    jobs.secret_report,
    jobs.token_counts,
    jobs.source_mixture,
    jobs.packing_plan,
    jobs.nearest_by_inner_product,
    jobs.dataset_manifest,
    jobs.source_divergence,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "halocline.llm",
        description="Spark jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of tables to read")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
