"""Read Parquet files and validate that they all have the same columns.

Spark silently returns nulls for a column that is missing from some of the files.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from listenhouse import schemas

# A sentinel near the maximum of each type, unlikely to occur in real data.
_SENTINELS = {
    "string": "'\U0010ffff'",
    "int": str(2**31 - 1),
    "bigint": str(2**63 - 1),
    "double": "1e308",
    "date": "DATE '9999-12-31'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59'",
}


def read_with_schema_check(spark: SparkSession, *paths: str) -> DataFrame:
    """Read `paths`, raising `SchemaMismatchError` if a file lacks a column that others have.

    Executors scan for a sentinel set as each column's default value. Parquet statistics let them
    skip nearly all valid files without reading any rows. Only files that return a sentinel are
    opened on the driver to confirm the mismatch.
    """
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    files = df._jdf.inputFiles()
    if len(files) > 1:
        data_fields = [
            field for field in df.schema if f"/{field.name}=" not in files[0]
        ]
        for (file,) in _find_suspect_files(spark, paths, data_fields).toLocalIterator():
            columns = set(spark.read.parquet(unquote(file)).columns)
            schemas.require_columns(
                columns, columns | {field.name for field in data_fields}, file
            )
    return df


def _find_suspect_files(
    spark: SparkSession, paths: tuple[str, ...], fields: list[StructField]
) -> DataFrame:
    sentinel_fields, has_sentinel = [], lit(False)
    for field in fields:
        data_type, sentinel = _get_leaf_sentinel(field.dataType)
        sentinel_fields.append(
            StructField(field.name, data_type, metadata={"EXISTS_DEFAULT": sentinel})
        )
        has_sentinel |= col(f"`{field.name}`") == expr(sentinel)
    df = spark.read.schema(StructType(sentinel_fields)).parquet(*paths)
    return df.filter(has_sentinel).select("_metadata.file_path").distinct()


def _get_leaf_sentinel(data_type: DataType) -> tuple[DataType, str]:
    """Return the type pruned to one leaf field to minimize I/O, and its sentinel SQL expression."""
    if isinstance(data_type, ArrayType):
        element_type, sentinel = _get_leaf_sentinel(data_type.elementType)
        return ArrayType(element_type), f"array({sentinel})"
    if isinstance(data_type, StructType):
        leaf_type, sentinel = _get_leaf_sentinel(data_type[-1].dataType)
        return (
            schemas.struct(**{data_type[-1].name: leaf_type}),
            f"named_struct('{data_type[-1].name}', {sentinel})",
        )
    type_name = data_type.simpleString()
    return data_type, f"CAST({_SENTINELS.get(type_name, 1)} AS {type_name})"
