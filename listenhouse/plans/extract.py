"""Extract albums, artists, tracks and plays from history pages into the staging area."""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listenhouse.entities import ALBUM, ARTIST, PLAY, STAR, TRACK, Entity
from listenhouse.functions.times import is_in_dates
from listenhouse.operators import flatten
from listenhouse.operators.features import with_features
from listenhouse.session import run_in_parallel
from listenhouse.sizes import is_small
from listenhouse.sources import landing
from listenhouse.sources.staging import Delivery, StagingArea


class _ExtractSpec(NamedTuple):
    """An entity's required item fields and the transform that extracts its rows from pages."""

    fields: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]


_EXTRACT_SPECS = {
    ALBUM: _ExtractSpec(flatten.ALBUM_FIELDS, flatten.albums),
    ARTIST: _ExtractSpec(flatten.ARTIST_FIELDS, flatten.artists),
    TRACK: _ExtractSpec(flatten.TRACK_FIELDS, flatten.tracks),
    PLAY: _ExtractSpec(flatten.PLAY_FIELDS, flatten.plays),
}


def get_required_fields(entity: Entity) -> tuple[str, ...]:
    """Return the item fields required to extract the entity."""
    return _EXTRACT_SPECS[entity].fields


def extract_entity(
    entity: Entity, pages: DataFrame, lookups: DataFrame | None = None
) -> DataFrame:
    """Return one staging row per item for `entity`, without deduplication or parsing.

    The audio feature `lookups` are only required for tracks.
    """
    df = _EXTRACT_SPECS[entity].rows(pages)
    return with_features(df, lookups) if entity is TRACK else df


def extract(
    spark: SparkSession,
    pages_path: str,
    lookups_path: str,
    staging_path: str,
    entities: Collection[Entity] = STAR,
    days: Collection[date] | None = None,
) -> Delivery:
    """Extract and stage the entities from pages fetched on `days` (all pages by default).

    Those date partitions are overwritten, even if an entity now has no rows for them; all others
    are unchanged. Each entity reads only its own fields, so the four scans cost little more than
    one full scan. If pages are partitioned as `fetch_date=<day>`, other dates are pruned. Raises
    `SchemaMismatchError` before writing if pages or lookups have missing or extra columns.
    """
    _, lookups = run_in_parallel(
        spark,
        lambda: landing.validate_page_columns(spark, pages_path, days),
        lambda: (
            landing.read_lookups(spark, lookups_path) if TRACK in entities else None
        ),
    )
    entity_dfs = {}
    for entity in entities:
        pages = landing.read_pages(spark, pages_path, get_required_fields(entity))
        if days is not None:
            date_col = (
                col("fetch_date")
                if "fetch_date" in pages.columns
                else flatten.load_date()
            )
            pages = pages.filter(is_in_dates(date_col, days))
        if is_small(pages):
            # Small inputs are cheap to shuffle, so repartition to write the dates in parallel.
            pages = pages.repartition(
                spark.sparkContext.defaultParallelism, flatten.load_date()
            )
        entity_dfs[entity] = extract_entity(entity, pages, lookups)
        if (
            not is_small(pages)
            and "fetch_date" not in pages.columns
            and len(days or ()) != 1
        ):
            # Rebalance unordered multi-day input to avoid writing one file per task per date.
            entity_dfs[entity] = entity_dfs[entity].hint("rebalance", "load_date")
    return StagingArea(spark, staging_path).stage(entity_dfs, days or ())
