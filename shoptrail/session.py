"""Create and configure the Spark session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which long rule lists could generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loops and micro-batches repeat the same plans; these settings let them reuse generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording Python call sites triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """A session for the jobs. Master, sizing and ``spark.checkpoint.dir`` are the cluster's."""
    builder = SparkSession.builder.appName("shoptrail")
    return builder.config(map={**SESSION_CONFIG, **(config or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def local_shuffle_config(spark: SparkSession) -> dict[str, str]:
    """In local mode, return config for one shuffle partition per core instead of the default 200."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": num_cores} if is_local(spark) else {}


@contextmanager
def preferred_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``config``, without overriding keys already set on the session."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
