"""Document keys and helpers for joining results on narrow projections back to full corpus rows."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from listenhouse import scratch
from listenhouse.operators import bloom

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def document_key() -> Column:
    """Return the `doc` join key, a struct of `doc_id` and a hash of the text.

    The key is never null and distinguishes rows with null or duplicate ids. Rows share a key
    only if both their id and text are equal.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the `doc` key with all input columns nested in `row` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str = "doc"
) -> DataFrame:
    """Join `df` to the materialized `lookup_df`, using a Bloom filter to reduce the shuffle."""
    return bloom.prefilter(df, lookup_df, [join_key]).join(lookup_df, join_key)


def without(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `df` to the materialized `excluded_df` on `doc`.

    Only rows that pass a Bloom filter are shuffled.
    """
    flagged = bloom.screen(df, excluded_df, ["doc"])
    false_positives = flagged.filter("maybe_held").join(
        excluded_df.select("doc"), "doc", "left_anti"
    )
    return (
        flagged.filter("NOT maybe_held").unionByName(false_positives).drop("maybe_held")
    )


def in_steps(
    operator: Callable[Concatenate[DataFrame, Arguments], Result],
) -> Callable[Concatenate[DataFrame, Arguments], Result]:
    """Decorate an operator that materializes its steps so its shuffle files are freed early."""

    @wraps(operator)
    def wrapper(
        df: DataFrame, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Result:
        with scratch.shuffles_freed(df.sparkSession):
            return operator(df, *args, **kwargs)

    return wrapper
