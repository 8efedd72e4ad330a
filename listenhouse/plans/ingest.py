"""Decode raw JSON responses from the source into history pages for the extract step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from listenhouse.operators import flatten
from listenhouse.plans.load import insert_if_absent
from listenhouse.sources.files import Folder
from listenhouse.sources.landing import decode_responses
from listenhouse.sources.table import Table


def decode_to_pages(responses: DataFrame, path: str, quarantine: Table) -> str:
    """Decode and deduplicate responses into the new folder `path`, quarantining malformed ones.

    Returns the subfolder of `path` containing the valid pages, with response ids as page ids.
    Bodies are parsed before deduplication so that only the declared fields are shuffled, rather
    than the much larger raw JSON.
    """
    spark = responses.sparkSession
    is_readable = col("status") == "readable"
    decoded = (
        decode_responses(responses)
        .withColumn("body", when(~is_readable, col("body")))
        .dropDuplicates(["response_id"])
        .withColumnRenamed("response_id", "page_id")
    )
    decoded.write.partitionBy("status").parquet(str(path))

    written = spark.read.schema(decoded.drop("items").schema).parquet(str(path))
    malformed = written.filter(~is_readable).withColumnRenamed("page_id", "response_id")
    insert_if_absent(quarantine, malformed, ["response_id"])
    pages_folder = Folder(spark, path) / "status=readable"
    pages_folder.create()
    return pages_folder.path


def flatten_play_records(pages: DataFrame) -> DataFrame:
    """Flatten decoded responses to one row per item, with play time and release date unparsed."""
    return flatten.items(pages).select(
        col("page_id").alias("response_id"),
        "position",
        "played_at",
        col("track.id").alias("track_id"),
        col("track.name").alias("track_name"),
        "track.popularity",
        col("track.album.id").alias("album_id"),
        "track.album.release_date",
        flatten.first_artist()["id"].alias("artist_id"),
    )
