"""Command-line entry point: ``python -m shoptrail.llm JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shoptrail.llm import jobs
from shoptrail.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.nearest_neighbours,
    jobs.source_mix,
    jobs.piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    summaries = (
        f"  {job.__name__:24}{inspect.getdoc(job).splitlines()[0]}" for job in JOBS
    )
    parser = argparse.ArgumentParser(
        prog="shoptrail.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="the folder of the tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="a folder to create"
    )
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
