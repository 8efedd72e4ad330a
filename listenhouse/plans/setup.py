"""Create warehouse tables and migrate existing ones to the declared schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode

from listenhouse.entities import STAR, Entity
from listenhouse.operators.joins import union_all
from listenhouse.session import parallel_map
from listenhouse.sources.warehouse import Warehouse


def create_tables(
    warehouse: Warehouse, seed_data: Mapping[Entity, DataFrame] | None = None
) -> list[str]:
    """Create missing star schema tables and return their names. Existing tables are unchanged.

    A new table is either empty with its entity's partition layout or populated from `seed_data`.
    Seed rows are copied as is, including duplicates, and are partitioned on the first compaction.
    """

    def create_table(entity: Entity) -> bool:
        table = warehouse.table(entity.table)
        if seed_data and entity in seed_data:
            return table.create(entity.schema, seed_data[entity])
        return table.create(entity.schema, layout=entity.layout)

    created = parallel_map(warehouse.spark, create_table, STAR)
    return [entity.table for entity, is_new in zip(STAR, created) if is_new]


def add_missing_columns(warehouse: Warehouse, entity: Entity) -> list[str]:
    """Add declared columns missing from a table and return their names. Existing rows get nulls.

    Run this before loading, since loads reject tables whose columns differ from the declared ones.
    """
    return warehouse.table(entity.table).add_columns(entity.schema.fields)


def describe_tables(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return the position, data type, row count and null count of each column in the tables."""
    return union_all(
        _describe_table(name, warehouse.table(name).read()) for name in table_names
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts = array(*(count(column) for column in df.columns))
    data_types = [dtype for _, dtype in df.dtypes]
    index = col("index")
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", posexplode("filled").alias("index", "filled"))
        .select(
            lit(table_name).alias("table_name"),
            lit(df.columns)[index].alias("column_name"),
            (index + 1).alias("position"),
            lit(data_types)[index].alias("data_type"),
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
        )
    )
