"""Range checks for audio features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listenhouse.schemas import UNIT_FEATURES

# Pitch classes run from 0 to 11; -1 means that no key was detected.
KEY_RANGE = (-1, 11)


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < float("inf")


def in_range(feature: str) -> Column:
    """Check whether the `feature` column is within its valid range. Null input returns null."""
    value = col(feature)
    if feature in UNIT_FEATURES:
        return value.between(0, 1)
    if feature == "key":
        return value.between(*KEY_RANGE)
    return (value > 0) & is_finite(value.cast("double"))
