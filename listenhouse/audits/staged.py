"""Profile staged data and preview the effect of loading it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from listenhouse.entities import ALBUM, ARTIST, DIMENSIONS, PLAY, TRACK, Entity
from listenhouse.functions import times
from listenhouse.operators.dedupe import count_copies, count_variants, min_per_key
from listenhouse.operators.incremental import prefilter_stored_keys
from listenhouse.operators.joins import union_all

# Dimension attributes that can change in the source after a record is stored.
MUTABLE_COLUMNS = {
    ALBUM: ("name", "album_type"),
    ARTIST: ("name", "artist_type"),
    TRACK: ("name", "popularity", "track_type"),
}


def profile_release_dates(albums: DataFrame) -> DataFrame:
    """Return each distinct raw release date with its parsed date, precision and row count."""
    raw_date = col("raw_date")
    return count_copies(albums.select(col("release_date").alias("raw_date"))).select(
        raw_date,
        times.release_date(raw_date).alias("release_date"),
        times.release_precision(raw_date).alias("date_precision"),
        col("copies").alias("row_count"),
    )


def profile_play_times(plays: DataFrame) -> DataFrame:
    """Return each distinct raw play time with its parsed timestamp, status and row count."""
    raw_time = col("raw_time")
    status = (
        when(raw_time.isNull(), "missing")
        .when(isnull("played_at"), "bad")
        .otherwise("ok")
    )
    return (
        count_copies(plays.select(col("played_at").alias("raw_time")))
        .withColumn("played_at", times.play_time(raw_time))
        .select(
            raw_time,
            "played_at",
            status.alias("status"),
            col("copies").alias("row_count"),
        )
    )


def distinct_records(staged: DataFrame) -> DataFrame:
    """Deduplicate staged records across load dates, counting occurrences in `copies`."""
    return count_copies(staged.drop("load_date"))


def min_record_per_id(entity: Entity, staged: DataFrame) -> DataFrame:
    """Return the raw record that sorts first for each id, with the id's number of `variants`."""
    return min_per_key(
        staged.drop("load_date").distinct(), entity.key, variants=F.count("*")
    )


def match_to_stored(entity: Entity, staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the staged rows, staged variants and stored rows for each staged id."""
    staged_counts = count_variants(staged.drop("load_date"), entity.key)
    stored_keys = prefilter_stored_keys(staged, stored, entity.key).withColumn(
        "held", lit(True)
    )
    return (
        union_all([staged_counts, stored_keys])
        .groupBy(*entity.key)
        .agg(
            F.sum("copies").alias("staged_rows"),
            F.sum("variants").alias("variants"),
            F.count("held").alias("stored_rows"),
        )
        .filter(col("staged_rows").isNotNull())
        .select(*entity.labels(), "staged_rows", "variants", "stored_rows")
        .withColumn("is_new", col("stored_rows") == 0)
    )


def count_load_outcomes(
    entity: Entity, staged: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return a single row counting the records a load would reject, skip and append."""
    staged_keys = staged.select(*entity.key, entity.fault().isNull().alias("accepted"))
    stored_keys = prefilter_stored_keys(staged, stored, entity.key).withColumn(
        "held", lit(True)
    )
    id_stats = (
        union_all([staged_keys, stored_keys])
        .groupBy(*entity.key)
        .agg(
            F.count("accepted").alias("rows"),
            count_if("accepted").alias("accepted_rows"),
            (F.count("held") > 0).alias("held"),
        )
    )
    is_accepted = col("accepted_rows") > 0
    return id_stats.agg(
        lit(entity.table).alias("table_name"),
        _total(col("rows")).alias("staged_rows"),
        _total(col("rows") - col("accepted_rows")).alias("rejected_rows"),
        count_if(is_accepted).alias("accepted_ids"),
        count_if(is_accepted & col("held")).alias("stored_ids"),
        count_if(is_accepted & ~col("held")).alias("new_ids"),
    )


def audit_staged_days(staged: Mapping[Entity, DataFrame]) -> DataFrame:
    """For each load date, count rows per entity and ids referenced by plays but not staged."""
    entity_names = {entity.id: entity.name for entity in DIMENSIONS}
    referenced_ids = (
        staged[PLAY]
        .withColumnsRenamed(entity_names)
        .unpivot("load_date", list(entity_names.values()), "frame", "id")
        .withColumn("named", lit(True))
    )
    staged_ids = (
        staged[entity].select(
            "load_date",
            lit(entity.name).alias("frame"),
            col(entity.id).alias("id"),
            lit(True).alias("staged"),
        )
        for entity in DIMENSIONS
    )
    id_counts = (
        union_all([referenced_ids, *staged_ids])
        .groupBy("load_date", "frame", "id")
        .agg(F.count("staged").alias("staged"), F.count("named").alias("named"))
    )

    def sum_for_entity(entity: Entity, value: Column) -> Column:
        return _total(when(col("frame") == entity.name, value))

    is_missing = (col("id").isNotNull() & (col("staged") == 0)).cast("bigint")
    row_counts = {
        f"{entity.name}_rows": sum_for_entity(entity, col("staged"))
        for entity in DIMENSIONS
    }
    # Each play has exactly one track reference, possibly null, so their total is the play count.
    row_counts["play_rows"] = sum_for_entity(TRACK, col("named"))
    missing_counts = {
        f"missing_{entity.name}s": sum_for_entity(entity, is_missing)
        for entity in DIMENSIONS
    }
    return (
        id_counts.groupBy("load_date")
        .agg(
            *(
                count.alias(name)
                for name, count in (row_counts | missing_counts).items()
            )
        )
        .withColumn(
            "complete", (least(*row_counts) > 0) & (greatest(*missing_counts) == 0)
        )
    )


def find_ignored_changes(
    staged: Mapping[Entity, DataFrame], stored: Mapping[Entity, DataFrame]
) -> DataFrame:
    """For each stored id and column, count staged rows that match none of its stored values."""
    record_key = ["table_name", "record_id"]
    staged_values = union_all(
        _unpivot_values(entity, staged[entity], "load_date") for entity in DIMENSIONS
    )
    stored_values = union_all(
        _unpivot_values(entity, stored[entity]) for entity in DIMENSIONS
    )
    unmatched_values = (
        union_all([staged_values, stored_values.withColumn("held", lit(True))])
        .groupBy(*record_key, "column_name", "value")
        .agg(
            F.count("*").alias("rows"),
            F.count("held").alias("held"),
            F.min("load_date").alias("first"),
            F.max("load_date").alias("last"),
        )
        .filter(col("held") == 0)
    )
    changes = unmatched_values.groupBy(*record_key, "column_name").agg(
        F.sum("rows").alias("differing_rows"),
        F.min("first").alias("first_load_date"),
        F.max("last").alias("last_load_date"),
    )
    stored_ids = union_all(
        stored[entity].select(*entity.labels()) for entity in DIMENSIONS
    )
    return changes.join(stored_ids.distinct(), record_key, "left_semi")


def _unpivot_values(entity: Entity, df: DataFrame, *extra_cols: str) -> DataFrame:
    value_cols = [col(name).cast("string") for name in MUTABLE_COLUMNS[entity]]
    labelled = df.filter(col(entity.id).isNotNull()).select(
        *entity.labels(), *extra_cols, *value_cols
    )
    return labelled.unpivot(
        ["table_name", "record_id", *extra_cols], None, "column_name", "value"
    )


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
