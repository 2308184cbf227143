"""Streaming file sources and exactly-once micro-batch writes to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shoptrail.functions.sql import format_per_column, aliased_columns
from shoptrail.operators.events import filter_daily_shards, filter_events
from shoptrail.session import local_shuffle_config, preferred_config
from shoptrail.settings import DateRange
from shoptrail.sources import schemas
from shoptrail.sources.files import Location
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.shop import Shop
from shoptrail.sources.tables import CommitMetadata, Table

# A sink must commit to its table exactly once per call and pass the commit metadata through.
Sink = Callable[[Table, DataFrame, CommitMetadata], None]

# A partition is compacted once it has more than this many appends.
MAX_APPENDS = 64

# Without a watermark, state is never evicted, so keep it on disk rather than on the heap.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(shop: Shop, name: str, schema: str) -> DataFrame:
    """Read an input's Parquet files as a stream, limiting the bytes per micro-batch."""
    path = shop.input_path(name)
    if path.endswith("*") or Table(shop.spark, path).exists():
        raise ValueError(
            f"a stream needs one folder of arriving files, which {path} is not"
        )
    shop.check_schema(path, schema)
    if Location(shop.spark, path).is_file():
        # The file source requires a folder or a glob, so pass a single file as a glob.
        folder, _, file = path.rpartition("/")
        path = f"{folder}/{{{file}}}"
    reader = shop.spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", shop.settings.batch_bytes).parquet(path)


def stream_daily_events(shop: Shop, shards: DateRange | None = None) -> DataFrame:
    return filter_daily_shards(
        read_stream(shop, shop.settings.events_table, schemas.WEB_EVENTS), shards
    )


def stream_shop_events(shop: Shop, shards: DateRange | None = None) -> DataFrame:
    return filter_events(stream_daily_events(shop, shards), host=shop.settings.host)


def run_stream(
    shop: Shop,
    rows: DataFrame,
    sinks: Sequence[tuple[Table, Sink]],
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Write a stream to each sink in order and return the contents of the last table.

    Each micro-batch is transformed by ``prepare`` and materialized once. Every table commits the
    batch ID atomically with the rows, so a batch replayed after a failure skips the tables that
    already have it. The checkpoint is stored under the last table's path.
    Small files are compacted and superseded versions are deleted as the stream runs.
    """
    result_table = sinks[-1][0]
    num_buckets = shop.settings.stream_buckets
    if sinks[0][0].note().get("buckets", num_buckets) != num_buckets:
        raise ValueError(
            f"{result_table.path} was started with another number of stream buckets"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(shop.spark):
            prepared_df = materialize(prepare(batch), into=shop.spark)
            for table, sink in sinks:
                if not table.exists() or table.note()["batch"] < batch_id:
                    sink(
                        table, prepared_df, {"batch": batch_id, "buckets": num_buckets}
                    )
                table.compact(MAX_APPENDS)
                table.free_replaced(shop.settings.keep_replaced)

    poll_seconds = shop.settings.poll_seconds
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{result_table.path}/_checkpoint")
        .trigger(
            **(
                {"processingTime": f"{poll_seconds} seconds"}
                if poll_seconds
                else {"availableNow": True}
            )
        )
    )
    with preferred_config(shop.spark, STATE_CONFIG | local_shuffle_config(shop.spark)):
        query = writer.start()
    query.awaitTermination()
    if not result_table.exists():
        # No files have arrived yet. Publish empty tables so that readers can still query them.
        process_batch(shop.spark.createDataFrame([], rows.schema), -1)
    return result_table.read()


def appending(table: Table, batch: DataFrame, note: CommitMetadata) -> None:
    """Append the batch to the table. Use this sink for rows that are never updated."""
    table.append(batch, note)


def upsert_sink(*key: str) -> Sink:
    """Return a sink that upserts rows by ``key``."""
    return lambda table, batch, note: table.upsert(batch, key, note)


def additive_sink(*key: str) -> Sink:
    """Return a sink that adds each row's non-key columns to the stored totals for its ``key``."""

    def sink(table: Table, batch: DataFrame, note: CommitMetadata) -> None:
        affected_partitions = table.partitions_of(batch) if table.exists() else []
        combined_df = (
            batch.unionByName(table.read(affected_partitions))
            if affected_partitions
            else batch
        )
        table.replace_partitions(totals(combined_df, key), affected_partitions, note)

    return sink


def totals(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum every other column."""
    return rows.groupBy(*key).agg(
        *aliased_columns(**format_per_column("sum({})", rows.drop(*key).columns))
    )
