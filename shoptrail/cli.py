"""Command-line interface: ``python -m shoptrail JOB --input DIR --output DIR --host HOST``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from shoptrail.catalog import AREAS, get_all_jobs, get_jobs_in_area
from shoptrail.plans.refresh import RunFailed
from shoptrail.session import build_session
from shoptrail.settings import DateRange, Settings
from shoptrail.sources.shop import Shop
from shoptrail.sources.tables import list_published_tables

log = logging.getLogger("shoptrail")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print the first rows of its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, save_as, num_rows = (
        options.pop(name) for name in ("job", "input", "save_as", "show")
    )
    list_unused = options.pop("list_unused", False)
    if "period" in options:
        options["period"] = DateRange(*options["period"])
    if "params" in options:
        options["params"] = dict(options["params"])
    settings = Settings(**options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        result = get_all_jobs()[job_name](spark, data_dir, settings)
    except (RunFailed, ValueError) as error:
        log.error("%s failed: %s", job_name, error)
        return 1
    if save_as:
        result = Shop(spark, data_dir, settings).publish(save_as, result)
    result.show(num_rows, truncate=60)
    if list_unused:
        for table in list_published_tables(spark, settings.output_dir).values():
            for folder in table.unused_folders(settings.keep_replaced):
                print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail",
        description="Clickstream analytics for web shops. Dates are written as 2026-04-02.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    add = parser.add_argument
    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    add(
        "job",
        choices=get_all_jobs(),
        metavar="JOB",
        help="one of the jobs listed below",
    )
    add("--input", required=True, metavar="DIR", help="the folder of the input tables")
    add(
        "--output",
        required=True,
        dest="output_dir",
        metavar="DIR",
        help="where to publish tables",
    )
    add("--host", required=True, help="the shop's host name")
    add(
        "--events-table",
        metavar="TABLE",
        help="the events; events_* for one table per shard",
    )
    add(
        "--facts-table",
        metavar="TABLE",
        help="maintained facts for the reports to read",
    )
    add(
        "--run-date",
        **date_kwargs,
        help="reports end the day before (default: today in UTC)",
    )
    add(
        "--first-shard",
        **date_kwargs,
        help="first day of the session facts and their reports",
    )
    add("--tall-first-shard", **date_kwargs, help="first day of the tall funnel report")
    add(
        "--basic-channel-first-shard",
        **date_kwargs,
        help="first day of the event-level channel report",
    )
    add(
        "--audit-first-shard",
        **date_kwargs,
        help="first day of the source coverage audit",
    )
    add(
        "--period",
        **date_kwargs,
        nargs=2,
        help="the days to audit or restate (default: last month)",
    )
    add(
        "--load-ends",
        **date_kwargs,
        nargs="+",
        help="the last day of each incremental load",
    )
    add(
        "--resume",
        action="store_true",
        help="keep tables that an earlier attempt finished",
    )
    add("--top-hosts", type=int, metavar="N", help="pairs of day and host to list")
    add("--revised-rules", metavar="TABLE", help="the channel rules of a backfill")
    add(
        "--max-rules",
        type=int,
        metavar="N",
        help="the most channel or brand rules to accept",
    )
    add("--erasure-requests", metavar="TABLE", help="the accounts to erase")
    add(
        "--keep-replaced",
        type=int,
        metavar="N",
        help="replaced versions to keep for readers",
    )
    add(
        "--list-unused",
        action="store_true",
        help="afterwards print the folders no table needs",
    )
    add(
        "--params",
        type=_parse_key_and_slot,
        nargs="+",
        metavar="KEY=SLOT",
        help="parameters to extract",
    )
    add(
        "--strict-params",
        action="store_true",
        help="fail if an extracted key is repeated",
    )
    add(
        "--batch-bytes", type=int, metavar="N", help="input per micro-batch of a stream"
    )
    add(
        "--poll-seconds",
        type=int,
        metavar="N",
        help="keep a stream running at this interval",
    )
    add(
        "--stream-buckets",
        type=int,
        metavar="N",
        help="buckets of users per day in live tables",
    )
    add(
        "--save-as",
        default=None,
        metavar="TABLE",
        help="also publish the result under this name",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    return parser


def _parse_key_and_slot(text: str) -> tuple[str, str]:
    key, slot = text.split("=")
    return key, slot


def _format_job_list() -> str:
    lines = []
    for area in AREAS:
        lines.append(f"\n{area}:")
        lines += [
            f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in get_jobs_in_area(area).items()
        ]
    return "\n".join(lines)
