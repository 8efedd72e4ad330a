"""Find stored plays that may share an id with a batch, without scanning the full history.

A play id is a hash of its track id and timestamp. When the hash can be verified on both sides,
equal ids imply equal dates, so only the batch's date partitions need to be read. Hashes are always
checked: unverifiable stored ids are tracked separately, and unverifiable batch ids are looked up
across all partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from listenhouse.entities import PLAY
from listenhouse.functions.keys import play_id
from listenhouse.functions.times import is_in_dates, format_source_timestamp
from listenhouse.operators.incremental import prefilter_stored_keys
from listenhouse.operators.joins import union_all
from listenhouse.sources.folder_table import FolderTable
from listenhouse.sources.table import Table, with_partition_columns


def get_candidate_duplicate_ids(
    table: Table, stored: DataFrame, staged: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return a superset of the ids in both `stored` (the rows of `table`) and `accepted`."""
    candidates = [
        prune_to_play_dates(stored, accepted).select(PLAY.id),
        get_unverifiable_ids(table),
    ]
    mismatches = _find_hash_mismatches(staged, col("played_at"))
    return union_all(
        candidates
        if mismatches.isEmpty()
        else [*candidates, prefilter_stored_keys(mismatches, stored, PLAY.key)]
    )


def prune_to_play_dates(stored: DataFrame, plays: DataFrame) -> DataFrame:
    """Return stored plays whose date is null or occurs in `plays`, pruning other partitions."""
    date_col = col("play_date")
    batch_dates = (
        with_partition_columns(plays, PLAY.layout).agg(collect_set(date_col)).first()[0]
    )
    stored_with_date = (
        stored
        if "play_date" in stored.columns
        else with_partition_columns(stored, PLAY.layout)
    )
    return stored_with_date.filter(
        is_in_dates(date_col, batch_dates) | date_col.isNull()
    )


def get_unverifiable_ids(table: Table) -> DataFrame:
    """Return stored ids that differ from the hash of their track id and canonical timestamp.

    For a `FolderTable`, these ids are maintained in a small sidecar table. It needs a full scan
    on first use and after a rewrite; otherwise only newly appended rows are scanned.
    """
    if not isinstance(table, FolderTable):
        return _find_unverifiable_ids(table.read())
    sidecar = FolderTable(table.spark, f"{table.path}_unverifiable_ids")
    return sidecar.follow(table, _find_unverifiable_ids)


def _find_unverifiable_ids(stored: DataFrame) -> DataFrame:
    return _find_hash_mismatches(stored, format_source_timestamp(col("played_at")))


def _find_hash_mismatches(plays: DataFrame, played_at: Column) -> DataFrame:
    return plays.filter(
        ~col(PLAY.id).eqNullSafe(play_id(col("track_id"), played_at))
    ).select(PLAY.id)
