"""Temporary Spark session config overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Simulate large tables: broadcast almost nothing and don't coalesce shuffle partitions. The
# time zone observes daylight saving time, which must not affect results.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "256",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}
# On the sample dataset, dimensions and duplicate IDs can be broadcast but the fact table cannot.
MEDIUM_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "40k"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
