"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

# Used to serialize the parts of a play id before hashing. Stored ids depend on both values.
SEPARATOR = "-"
NULL_TEXT = "None"


def play_id(*parts: Column) -> Column:
    """Return a play's surrogate key: the hex MD5 of its track id and raw timestamp, in that order.

    The timestamp is hashed as received, so two formats of the same instant produce different ids.
    Pass the listener id first for tables that hold plays from multiple listeners.
    """
    string_parts = [coalesce(part.cast("string"), lit(NULL_TEXT)) for part in parts]
    return md5(concat_ws(SEPARATOR, *string_parts))
