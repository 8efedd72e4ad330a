"""Restore albums, artists and tracks referenced by plays but missing from the dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from listenhouse import scratch
from listenhouse.entities import ALBUM, ARTIST, DIMENSIONS, PLAY, TRACK, Entity
from listenhouse.functions.times import release_date
from listenhouse.operators import flatten
from listenhouse.operators.features import with_features
from listenhouse.operators.incremental import new_records
from listenhouse.operators.joins import lookup_join, union_all
from listenhouse.plans import extract
from listenhouse.plans.load import require_table
from listenhouse.session import parallel_map
from listenhouse.sources import landing
from listenhouse.sources.staging import StagedSource
from listenhouse.sources.warehouse import Warehouse

# Plays reference an album's first artist, but credit order can change, so search all its artists.
_DIMENSION_EXTRACTORS = {
    ALBUM: flatten.albums,
    ARTIST: flatten.credited_artists,
    TRACK: flatten.tracks,
}


def restore_dimensions(
    staged: StagedSource, pages_path: str, lookups: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append a dimension record from staging or landing data for each orphaned foreign key.

    Selects the whole record that sorts first within the earliest load date, except that albums
    with a parseable release date take priority; unparseable dates become null. Existing rows are
    never modified and no placeholder rows are created. Returns the `table_name` and `record_id`
    of each orphaned key, its `status` (`restored`, `undated` or `unresolved`), and the appended
    `name` and `release_date`.
    """
    plays = require_table(PLAY, warehouse).read()
    tables = {entity: require_table(entity, warehouse) for entity in DIMENSIONS}

    def restore_dimension(entity: Entity) -> DataFrame:
        table, key = tables[entity], list(entity.key)
        orphan_ids = new_records(plays.select(key).dropna(), table.read(), key)
        orphan_ids = scratch.materialize(orphan_ids, "orphans")

        pages = landing.read_pages(
            warehouse.spark, pages_path, extract.get_required_fields(entity)
        )
        landed = lookup_join(
            _DIMENSION_EXTRACTORS[entity](pages), orphan_ids, key, "left_semi"
        )
        if entity is TRACK:
            landed = with_features(
                scratch.materialize_if_needed(landed.distinct(), "tracks"), lookups
            )
        records = lookup_join(
            staged.read(entity), orphan_ids, key, "left_semi"
        ).unionByName(landed)
        if entity is ALBUM:
            records = records.withColumn(
                "release_date", release_date(col("release_date"))
            )
        is_undated = isnull("release_date") if entity is ALBUM else lit(False)
        records = records.withColumn(
            "status", when(is_undated, "undated").otherwise("restored")
        )

        order_by = ["status", "load_date"]
        result = table.append(
            lambda stored: new_records(records, stored, key, order_by), order_by
        )
        return orphan_ids.join(result.rows, key, "left").select(
            *entity.labels(),
            coalesce("status", lit("unresolved")).alias("status"),
            *(name for name in ("name", "release_date") if name in entity.schema.names),
        )

    return union_all(parallel_map(warehouse.spark, restore_dimension, DIMENSIONS))
