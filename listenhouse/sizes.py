"""DataFrame size checks for choosing a query plan: estimate first, then measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Maximum in-memory size of a broadcast table, unless the session's broadcast threshold is higher.
MAX_BROADCAST_BYTES = 64 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from source file sizes. Runs no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(rows: DataFrame) -> int:
    """Approximate in-memory size as 8 bytes per value plus string and binary data. Runs one job."""
    row_size_sql = _byte_size_sql("row", rows.schema)
    return (
        rows.selectExpr("struct(*) AS row")
        .selectExpr(f"sum({row_size_sql})")
        .collect()[0][0]
        or 0
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether both the estimated and the measured size of `rows` allow a broadcast.

    The estimate alone is unreliable, since data can be 1000x larger in memory than on disk.
    """
    max_bytes = max(MAX_BROADCAST_BYTES, get_broadcast_threshold(rows.sparkSession))
    return is_small(rows) and measure_size_bytes(rows) <= max_bytes


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a low size estimate would make Spark broadcast oversized `rows`."""
    return rows.hint("merge") if is_small(rows) else rows


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for the size of `value` in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + zeroifnull(octet_length({value}))"
    if isinstance(kind, StructType):
        field_paths = (f"{value}.`{name.replace('`', '``')}`" for name in kind.names)
        return " + ".join(
            [
                "8L",
                *map(_byte_size_sql, field_paths, (field.dataType for field in kind)),
            ]
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _byte_size_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        merge_lambda = (
            f"(total, element) -> total + {_byte_size_sql('element', kind.elementType)}"
        )
        return f"8L + zeroifnull(aggregate({value}, 0L, {merge_lambda}))"
    return "8L"
