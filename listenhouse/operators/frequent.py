"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-task sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256
# A sketch that tracks n items has a count error of at most SKETCH_ERROR / n of the total rows.
SKETCH_ERROR = 3.5


def find_frequent_values(
    df: DataFrame, value: Column, min_support: float, error: float
) -> DataFrame:
    """Return each `value` that meets `min_support`, with `estimated_rows` and `total_rows`.

    `min_support` and `error` are fractions of the non-null rows. Estimates are off by at most
    `error`, so values up to `2 * error` below the threshold may be returned as false positives.
    """
    max_items_tracked = lit(math.ceil(SKETCH_ERROR / error))
    k = lit(math.ceil(1 / (min_support - 2 * error)))
    sketches = (
        df.select(
            value.alias("value"), (spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .filter(col("value").isNotNull())
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Without a grouping key, Spark would also combine the sketches of an empty task, and fail.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return merged.select(
        inline(top_k).alias("value", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= (min_support - error) * col("total_rows"))
