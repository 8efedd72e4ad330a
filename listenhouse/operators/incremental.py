"""Compare an incoming batch with a stored table by key, using null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, struct

from listenhouse.operators import bloom
from listenhouse.operators.joins import union_all
from listenhouse.sizes import estimated_bytes, is_small


def new_records(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    first_by: Sequence[str] = (),
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Return the minimum `batch` record, in `dedupe` order, for each key not in `stored`.

    Only the key columns of `stored` are read, and they are never broadcast. A union and one
    aggregation replace an anti join: this takes a single shuffle, and duplicate keys on both sides
    are reduced map-side. The batch's keys may be scanned again; if that is expensive, pass a
    cheaper DataFrame containing all of them as `keys_in`.
    """
    value_cols = [name for name in batch.columns if name not in (*key, *first_by)]
    incoming = batch.select(*key, struct(*first_by, *value_cols).alias("_record"))
    stored_keys = prefilter_stored_keys(
        batch if keys_in is None else keys_in, stored, key
    )
    record = col("_record")
    return (
        union_all([incoming, stored_keys])
        .groupBy(*key)
        .agg(F.min(record).alias("_record"), every(record.isNotNull()).alias("_is_new"))
        .filter("_is_new")
        .select(*key, "_record.*")
        .select(*batch.columns)
    )


def prefilter_stored_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply `prefilter_stored_rows` to only the key columns of `stored`."""
    return prefilter_stored_rows(batch, stored.select(*key), key)


def prefilter_stored_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the `stored` rows whose key is in `batch`, including duplicates.

    To avoid shuffling the whole table for a daily batch, a Bloom filter of the batch keys is
    applied during the scan. It is skipped if `stored` is small or has no more key data than `batch`.
    """
    batch_keys = batch.select(*key)
    if is_small(stored) or estimated_bytes(batch_keys) >= estimated_bytes(
        stored.select(*key)
    ):
        return stored
    return bloom.prefilter(stored, batch_keys, key)
