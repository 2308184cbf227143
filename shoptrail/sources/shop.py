"""Access to a shop's input and output tables for a single run."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.functions.sql import quote
from shoptrail.operators.events import filter_daily_shards, filter_events
from shoptrail.settings import DateRange, Settings
from shoptrail.sources import schemas
from shoptrail.sources.files import Location
from shoptrail.sources.rules import ChannelRules, Taxonomy
from shoptrail.sources.scratch import application_scratch_path
from shoptrail.sources.tables import (
    CommitMetadata,
    Table,
    would_write_small_files,
    scan_table,
)

CHANNEL_TABLES = ("channel_mapping",)
TAXONOMY_TABLES = ("brand_rules", "page_categories")

_SHARD_NAME_PATTERN = "(?:intraday_)?[0-9]{8}"


class Shop:
    """Reads the input tables in ``data_dir`` and publishes outputs according to ``settings``.

    With an explicit schema, Spark reads a renamed field as null, which would produce empty
    reports. To prevent this, reading an input with schema drift raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self._checked: set[str] = set()

    def input_path(self, name: str) -> str:
        """Resolve an input to ``<name>.parquet`` if it exists, otherwise the directory ``<name>``.

        A name containing a slash is treated as a full path rather than relative to ``data_dir``.
        """
        path = name if "/" in name else f"{self.data_dir}/{name}"
        return (
            f"{path}.parquet"
            if Location(self.spark, f"{path}.parquet").exists()
            else path
        )

    def read(self, name: str, schema: str) -> DataFrame:
        path = self.input_path(name)
        self.check_schema(path, schema)
        return scan_table(self.spark, path, schema)

    def check_schema(self, path: str, expected_schema: str) -> None:
        """Validate a table against ``expected_schema``. Tables with no files yet are skipped."""
        if path in self._checked:
            return
        try:
            df = scan_table(self.spark, path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return
        if "shard" in df.columns:
            # Partition values such as shard=20260301 are untyped, so Spark infers a numeric type.
            df = df.withColumn("shard", df["shard"].cast("string"))
        name = path.rpartition("/")[2].removesuffix(".parquet")
        if mismatches := list(
            schemas.find_schema_mismatches(
                StructType.fromDDL(expected_schema), df.schema, name
            )
        ):
            raise ValueError(f"unexpected input schema: {'; '.join(mismatches)}")
        self._checked.add(path)

    def all_events(self, shards: DateRange | None = None) -> DataFrame:
        """Read events from all shards. Per-day tables outside ``shards`` may be pruned."""
        if not self.settings.events_table.endswith("*"):
            return self.read(self.settings.events_table, schemas.WEB_EVENTS)
        shard_paths = self._tables_by_shard()
        if shards:
            requested_shards = {f"{day:%Y%m%d}" for day in shards.days()}
            shard_paths = {
                shard: path
                for shard, path in shard_paths.items()
                if shard in requested_shards
            }
        if shard_paths:
            self.check_schema(
                shard_paths[max(shard_paths, key=lambda shard: shard[-8:])],
                schemas.EVENT_FIELDS,
            )
        table_prefix = self.settings.events_table.rpartition("/")[2].removesuffix("*")
        pattern = quote(rf".*/\Q{table_prefix}\E({_SHARD_NAME_PATTERN})")
        events = self.spark.read.schema(schemas.EVENT_FIELDS).parquet(
            *shard_paths.values()
        )
        return events.selectExpr(
            f"regexp_extract(_metadata.file_path, {pattern}) AS shard", "*"
        )

    def has_shard_folders(self) -> bool:
        """Return whether the events are partitioned by shard, so copying them needs no shuffle."""
        if self.settings.events_table.endswith("*"):
            return True
        path = self.input_path(self.settings.events_table)
        folders = (
            Table(self.spark, path).folders() or Location(self.spark, path).names()
        )
        return any(folder.rpartition("/")[2].startswith("shard=") for folder in folders)

    def has_scattered_shards(self) -> bool:
        """Return whether shards are mixed across files enough to justify a shuffle by shard."""
        return not self.has_shard_folders() and would_write_small_files(
            self.all_events(), "shard"
        )

    def daily_events(self, shards: DateRange | None = None) -> DataFrame:
        """Read events for all hosts from finalized daily shards, limited to ``shards`` if given."""
        return filter_daily_shards(self.all_events(shards), shards)

    def shop_events(self, shards: DateRange | None = None) -> DataFrame:
        """Read the daily events, filtered to the shop's host."""
        return filter_events(self.daily_events(shards), host=self.settings.host)

    def report_events(self) -> DataFrame:
        """Read the shop events in the date range of the session facts and their reports."""
        return self.shop_events(self.settings.report_shards)

    def export_lines(self) -> DataFrame:
        return self.read("export_lines", schemas.EXPORT_LINES)

    def channel_rules(self, name: str = "channel_mapping") -> ChannelRules:
        return ChannelRules.load(
            self.read(name, schemas.CHANNEL_RULES), self.settings.max_rules
        )

    def page_categories(self) -> DataFrame:
        return self.read("page_categories", schemas.PAGE_CATEGORIES)

    def taxonomy(self) -> Taxonomy:
        brand_rules = self.read("brand_rules", schemas.BRAND_RULES)
        return Taxonomy.load(
            brand_rules, self.page_categories(), self.settings.max_rules
        )

    def check_events(self) -> None:
        self.all_events(self.settings.report_shards)

    def check_report_inputs(self) -> None:
        """Raise ``ValueError`` for a changed input schema or an invalid channel pattern."""
        self.check_events()
        self.channel_rules()
        self.taxonomy()

    @cached_property
    def output_dir(self) -> str:
        return self.settings.output_dir or application_scratch_path(
            self.spark, "tables"
        )

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.output_dir.rstrip('/')}/{name}", partition_by)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        reads: Iterable[str] = (),
        rules: Iterable[str] = (),
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and read it back.

        For lineage, ``reads`` lists the upstream published tables and ``rules`` the rule tables.
        """
        table = self.table(name, partition_by)
        table.replace(rows, self._origin(reads, rules))
        return table.read()

    def is_current(self, name: str) -> bool:
        """Return whether a table is up to date for this input, host, run date and dependencies."""
        metadata = self.table(name).note()
        return metadata == self._origin(
            metadata.get("reads", ()), metadata.get("rules", ())
        )

    def published_or(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the published table ``name`` if it is up to date, otherwise return ``build()``."""
        return self.table(name).read() if self.is_current(name) else build()

    def _origin(self, reads: Iterable[str], rules: Iterable[str]) -> CommitMetadata:
        return {
            "input": self.data_dir,
            "events": self.settings.events_table,
            "facts": self.settings.facts_table,
            "host": self.settings.host,
            "first_shard": str(self.settings.first_shard),
            "tall_first_shard": str(self.settings.tall_first_shard),
            "run_date": str(self.settings.run_date),
            "reads": {name: self.table(name).version() for name in reads},
            "rules": {
                name: Location(self.spark, self.input_path(name)).digest()
                for name in rules
            },
        }

    def _tables_by_shard(self) -> dict[str, str]:
        parent_dir, _, table_glob = self.input_path(
            self.settings.events_table
        ).rpartition("/")
        table_regex = re.compile(
            rf"{re.escape(table_glob[:-1])}({_SHARD_NAME_PATTERN})(\.parquet)?"
        )
        matches = filter(
            None, map(table_regex.fullmatch, Location(self.spark, parent_dir).names())
        )
        return {match[1]: f"{parent_dir}/{match[0]}" for match in matches}
