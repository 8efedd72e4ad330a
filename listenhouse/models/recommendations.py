"""Recommend artists that a listener has not heard, and evaluate the recommendations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from listenhouse import scratch
from listenhouse.models.scenes import (
    count_listener_artist_listens,
    find_artist_communities,
)
from listenhouse.operators.joins import lookup_join, union_all
from listenhouse.operators.sequences import aggregate_preceding_rows

NUM_RECOMMENDATIONS = 10
# Every artist is also in a global community, weighted as `GLOBAL_WEIGHT` heard artists.
GLOBAL_COMMUNITY = -1
GLOBAL_WEIGHT = 2
# Each community's ranking is joined in chunks of this many artists.
CHUNK_SIZE = 16


def recommend(artist_listens: DataFrame, picks: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each listener's top unheard artists as `listener_id`, `pick_rank`, `artist_id`.

    An artist's score is its share of its community's audience, multiplied by the number of
    artists in that community that the listener has heard.
    """
    listen_counts = count_listener_artist_listens(artist_listens)
    communities = array("circle", lit(GLOBAL_COMMUNITY)).alias("circles")
    return _top_unheard_artists(
        listen_counts,
        find_artist_communities(listen_counts).select("artist_id", communities),
        picks,
    )


def most_popular(
    artist_listens: DataFrame, picks: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each listener's top unheard artists by listener count, the `recommend` baseline."""
    listen_counts = count_listener_artist_listens(artist_listens)
    memberships = (
        listen_counts.select("artist_id")
        .distinct()
        .withColumn("circles", lit([GLOBAL_COMMUNITY]))
    )
    return _top_unheard_artists(listen_counts, memberships, picks)


def listens_before(artist_listens: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the listens played before `cutoff_date`."""
    return artist_listens.filter(col("played_at").cast("date") < cutoff_date)


def count_hits(artist_listens: DataFrame, cutoff_date: date) -> DataFrame:
    """Train each `method` on listens before `cutoff_date` and count its hits on the rest."""
    artist_listens = scratch.materialize_if_needed(artist_listens, "listens")
    methods = {"circles": recommend, "popularity": most_popular}
    recommendations = union_all(
        method(listens_before(artist_listens, cutoff_date)).withColumn(
            "method", lit(name)
        )
        for name, method in methods.items()
    )
    held_out = artist_listens.filter(col("played_at").cast("date") >= cutoff_date)
    held_out = held_out.select(
        "listener_id", "artist_id", lit(True).alias("hit")
    ).distinct()
    return (
        recommendations.join(held_out, ["listener_id", "artist_id"], "left")
        .groupBy("method")
        .agg(count("*").alias("picks"), count("hit").alias("hits"))
    )


def _top_unheard_artists(
    listen_counts: DataFrame, memberships: DataFrame, picks: int
) -> DataFrame:
    """Return the exact top recommendations without scoring every listener-artist pair.

    A community's ranking is the same for all listeners. If a listener has heard n of its artists,
    their top unheard artists are among the first n + `picks`, so the rest can be pruned.
    """
    community_listens = lookup_join(
        listen_counts, memberships, ["artist_id"]
    ).withColumn("circle", explode("circles"))
    num_heard = col("known")
    last_chunk = floor((num_heard + picks - 1) / CHUNK_SIZE)
    required_chunks = (
        community_listens.groupBy("listener_id", "circle")
        .agg(count("*").alias("known"))
        .withColumn("piece", explode(sequence(lit(0), last_chunk)))
    )
    weight = when(col("circle") == GLOBAL_COMMUNITY, GLOBAL_WEIGHT).otherwise(num_heard)
    candidates = (
        lookup_join(
            scratch.materialize_if_needed(required_chunks, "wanted"),
            _rank_community_artists(community_listens),
            ["circle", "piece"],
        )
        .select("listener_id", num_heard, weight.alias("weight"), inline("artists"))
        .filter(col("place") < num_heard + picks)
        .select(
            "listener_id", "artist_id", (col("weight") * col("share")).alias("score")
        )
    )
    rank_window = Window.partitionBy("listener_id").orderBy(desc("score"), "artist_id")
    return (
        union_all([candidates, listen_counts])
        .groupBy("listener_id", "artist_id")
        .agg(F.max("score").alias("score"), F.max("listens").alias("listens"))
        .filter(col("listens").isNull())
        .select(
            "listener_id",
            row_number().over(rank_window).alias("pick_rank"),
            "artist_id",
        )
        .filter(col("pick_rank") <= picks)
    )


def _rank_community_artists(community_listens: DataFrame) -> DataFrame:
    """Rank each community's artists by listener count and split the ranking into chunks.

    Returns one row per community (`circle`) and chunk (`piece`), listing its `artists` with their
    rank (`place`) and audience `share`.
    """
    counts = community_listens.groupBy("circle", "artist_id").agg(
        count("*").alias("listeners")
    )
    counts = scratch.materialize(counts, "listeners")
    sort_bucket = -col("listeners")
    ranked = aggregate_preceding_rows(
        counts, ["circle"], sort_bucket, ["artist_id"], "sum", lit(1), "place"
    )
    totals = counts.groupBy("circle").agg(F.sum("listeners").alias("total"))
    artist = struct(
        "artist_id", "place", (col("listeners") / col("total")).alias("share")
    )
    chunks = (
        lookup_join(ranked, totals, ["circle"], hot_in=counts)
        .groupBy("circle", floor(col("place") / CHUNK_SIZE).alias("piece"))
        .agg(collect_list(artist).alias("artists"))
    )
    return scratch.materialize(chunks, "rankings")
