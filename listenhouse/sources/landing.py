"""Landing zone readers for decoded pages, raw responses and audio feature lookups."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType

from listenhouse import schemas
from listenhouse.functions.times import to_utc_ntz
from listenhouse.sizes import estimated_bytes
from listenhouse.sources.files import Folder
from listenhouse.sources.uniform import read_with_schema_check

# Disable the non-standard JSON syntax that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STATUSES = ("readable", "refused", "broken")
_END_SENTINEL = "listenhouse: end of body"
# Columns added by ingestion: the date partition and the cleared body of a decoded response.
LANDING_COLUMNS = {"fetch_date", "body"}

# Input below SPREAD_FROM_BYTES is not worth a shuffle; above ROW_GROUP_BYTES per core it needs none.
SPREAD_FROM_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20


def read_pages(spark: SparkSession, path: str, fields: Iterable[str] = ()) -> DataFrame:
    """Read history pages with the declared payload schema, pruning items to `fields` if given."""
    return _repartition_if_needed(
        spark.read.schema(schemas.page_schema(fields)).parquet(str(path))
    )


def validate_page_columns(
    spark: SparkSession, path: str, days: Collection[date] | None = None
) -> None:
    """Raise `SchemaMismatchError` if any page file has missing or unexpected columns.

    If pages are partitioned by date, only the partitions for `days` are checked.
    """
    folder, paths = Folder(spark, path), [str(path)]
    partitions = (
        {name for name in folder.names() if name.startswith("fetch_date=")}
        if days
        else ()
    )
    if partitions:
        paths = [
            f"{folder.path}/{name}"
            for name in partitions & {f"fetch_date={day}" for day in days}
        ]
    validate_file_columns(spark, paths, schemas.page_schema())


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read raw source responses with unparsed JSON bodies."""
    return _repartition_if_needed(
        spark.read.schema(schemas.RESPONSES).parquet(str(path))
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses stored as one JSON file each, in `listener_id=<number>` partitions.

    `response_id` is a hash of the file path and `fetched_at` is the file's modification time.
    Unpartitioned files are assigned to listener 0.
    """
    files_df = spark.read.text(str(path), wholetext=True)
    listener_id = col("listener_id") if "listener_id" in files_df.columns else lit(0)
    return files_df.select(
        xxhash64("_metadata.file_path").alias("response_id"),
        listener_id.cast("bigint").alias("listener_id"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("fetched_at"),
        col("value").alias("body"),
    )


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Read audio feature lookups, with one row per track request.

    Missing or extra columns raise `SchemaMismatchError`, since a missing feature would read as null.
    """
    validate_file_columns(spark, [str(path)], schemas.LOOKUPS)
    return spark.read.schema(schemas.LOOKUPS).parquet(str(path))


def decode_responses(responses_df: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse each body and add `items` and `status` columns. Never fails on malformed input.

    The status is `readable` if the body is exactly one JSON object with an `items` array, `refused`
    if it is a single object that reports an error instead, and `broken` otherwise. `items` is null
    unless the status is `readable`.
    """
    # from_json stops after the first value and ignores trailing content. Parsing
    # [body, sentinel] instead checks in the same pass that the body is one complete value.
    wrapped_body = concat(lit("["), col("body"), lit(f',{{"{_END_SENTINEL}":true}}]'))
    envelope_schema = schemas.struct(
        items=schemas.item_schema(fields),
        error=schemas.TEXT,
        **{_END_SENTINEL: BooleanType()},
    )
    values = col("_values")
    body = when((size(values) == 2) & get(values, 1)[_END_SENTINEL], get(values, 0))
    status = (
        when(body["items"].isNotNull(), "readable")
        .when(body["error"].isNotNull(), "refused")
        .otherwise("broken")
    )
    # Exploding a single-element array stops the optimizer from inlining from_json at every use.
    parsed = explode(
        array(from_json(wrapped_body, ArrayType(envelope_schema), STRICT_JSON_OPTIONS))
    )
    return (
        responses_df.withColumn("_values", parsed)
        .withColumns({"items": body["items"], "status": status})
        .drop("_values")
    )


def validate_file_columns(
    spark: SparkSession, paths: list[str], declared: StructType
) -> None:
    """Raise `SchemaMismatchError` if any file's columns differ from `declared`, ignoring landing columns."""
    if paths and estimated_bytes(spark.read.schema(declared).parquet(*paths)):
        columns = set(read_with_schema_check(spark, *paths).columns) - (
            LANDING_COLUMNS - set(declared.names)
        )
        schemas.require_columns(columns, declared.names, ", ".join(paths))


def _repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if its scan would leave at least 75% of them idle.

    A Parquet row group is read by a single task, and a row group of pages can hold millions of items.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not SPREAD_FROM_BYTES < estimated_bytes(df) <= num_cores * ROW_GROUP_BYTES:
        return df
    num_nonempty_partitions = len(df.select(spark_partition_id()).distinct().collect())
    return df.repartition(num_cores) if 4 * num_nonempty_partitions <= num_cores else df
