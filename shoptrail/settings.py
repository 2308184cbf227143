"""Per-shop and per-run configuration: host, date ranges and output directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

ONE_DAY = timedelta(days=1)
REBUILT_FACTS_TABLE = "session_facts"

# Event parameters promoted to columns in the typed event table, mapped to the value type to read.
PROMOTED_PARAMS = {
    "ga_session_id": "int",
    "value": "double",
    "page_location": "string",
    "page_title": "string",
    "market_id": "string",
    "priority_region": "string",
    "logged_in_status": "string",
    "session_engaged": "string",
}


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range from ``first`` to ``last``; empty if ``last`` is before ``first``."""

    first: date
    last: date

    def days(self) -> list[date]:
        return [
            self.first + n * ONE_DAY for n in range((self.last - self.first).days + 1)
        ]


@dataclass(frozen=True)
class Settings:
    """Run configuration, passed to every job as its third argument.

    Attributes:
        host: The shop's hostname. Events from other hosts (staging, mirrors) are not shop events.
        run_date: Date of the run. Reports end with the previous day's shard.
        output_dir: Directory for published tables. Defaults to a new scratch directory that
            lasts for the lifetime of the Spark application.
        events_table: Name of the events table in the input directory, or its full path. A name
            ending in ``*``, such as ``events_*``, is a wildcard matching one table per shard.
        facts_table: Session facts table that reports read. Set to ``session_facts_incremental``
            or ``stream_session_facts`` to read that table as is instead of rebuilding the facts.
        keep_replaced: Number of superseded table versions to retain for readers.
        max_rules: Maximum number of rules in a channel or brand table. Rules are compiled into
            a single expression, so query planning time grows with their number.
        resume: Whether a refresh reuses tables completed by an earlier attempt of the same run.
        first_shard: Start date of the session facts and their downstream reports.
        tall_first_shard: Start date of the tall (long-format) funnel report.
        basic_channel_first_shard: Start date of the event-level channel report.
        audit_first_shard: Start date of the source coverage audit.
        period: Date range covered by monthly audits and backfills. Models are trained on data
            before this range. Defaults to the last full month before ``run_date``.
        top_hosts: Number of (day, host) pairs listed in the host audit.
        revised_rules: Input table containing the channel rules that a backfill applies.
        erasure_requests: Input table containing the ``user_id`` of each account to erase.
        load_ends: End date of each incremental facts load. Defaults to one load for the history
            before the period, one for each half of the period, and one for the days after it.
        params: Event parameters to promote to columns, as a mapping of key to value type.
        strict_params: Whether to fail the job if a promoted key is duplicated within an event.
        batch_bytes: Input size in bytes per micro-batch of a streaming job.
        poll_seconds: Interval at which a streaming job polls for new files. If unset, the job
            processes the available data and stops.
        stream_buckets: Number of hash buckets a stream uses for each day's users and each
            session's pages. Cannot be changed once the stream has run.
    """

    host: str
    run_date: date = field(default_factory=lambda: datetime.now(timezone.utc).date())
    output_dir: str | None = None
    events_table: str = "web_events"
    facts_table: str = REBUILT_FACTS_TABLE
    keep_replaced: int = 1
    max_rules: int = 2_000
    resume: bool = False
    first_shard: date = date(2025, 6, 1)
    tall_first_shard: date = date(2025, 12, 1)
    basic_channel_first_shard: date = date(2025, 1, 1)
    audit_first_shard: date = date(2025, 12, 1)
    period: DateRange | None = None
    top_hosts: int = 20
    revised_rules: str = "channel_mapping_draft"
    erasure_requests: str = "erasure_requests"
    load_ends: tuple[date, ...] = ()
    params: Mapping[str, str] = field(default_factory=PROMOTED_PARAMS.copy)
    strict_params: bool = False
    batch_bytes: int = 64 * 2**30
    poll_seconds: int | None = None
    stream_buckets: int = 32

    def shards_from(self, start_date: date) -> DateRange:
        """Return the range from ``start_date`` to yesterday, as today's shard is incomplete."""
        return DateRange(start_date, self.run_date - ONE_DAY)

    @property
    def report_shards(self) -> DateRange:
        return self.shards_from(self.first_shard)

    @property
    def focus_period(self) -> DateRange:
        month_end = self.run_date.replace(day=1) - ONE_DAY
        return self.period or DateRange(month_end.replace(day=1), month_end)

    @property
    def load_schedule(self) -> list[date]:
        """The end date of each incremental load in ascending order, ending with yesterday."""
        period = self.focus_period
        shards = self.report_shards
        end_dates = self.load_ends or (
            period.first - ONE_DAY,
            period.first + 14 * ONE_DAY,
            period.last,
        )
        return sorted(
            {end for end in end_dates if shards.first <= end < shards.last}
            | {shards.last}
        )


# Settings for the small example shop in the documentation; the default for every job.
EXAMPLE_SHOP = Settings(
    host="shop.example.com", run_date=date(2026, 4, 2), stream_buckets=2
)
