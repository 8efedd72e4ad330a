"""Putting the records of web archives together into captures, wherever each record is stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    map_entries,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from listenhouse import scratch
from listenhouse.llm.documents import in_steps
from listenhouse.operators.joins import lookup_join, union_all

# The types of record that hold what was captured.
MAIN_TYPES = ("response", "revisit", "resource")
# The types that accompany them, in the order in which they are attached, and their columns.
RELATED_RECORD_COLUMNS = {"request": "requests", "metadata": "metadata"}
MAX_RELATED_PER_ROW = 1000


@in_steps
def assemble_captures(
    records: DataFrame, row_companions: int = MAX_RELATED_PER_ROW
) -> DataFrame:
    """One row for each response, revisit or resource among `warc.read_records`.

    Returns the `capture_id`, which is that record's id, the record as `response`, and arrays of
    the `requests` and `metadata` that are concurrent to it. Crawlers differ in which record names
    which, so a link counts in either direction, and metadata may name the request instead.

    A request or metadata record that belongs to no capture gets a row with a null `response`.
    Should more than `row_companions` name one capture, they continue in such rows under its id.
    A main record that is stored twice gives two rows, and a repeated companion is listed once.
    Records without an id are told apart by their place. Other types of record are left out.
    """
    own_id = coalesce("record_id", concat_ws("#", "archive", "position"))
    records = records.filter(
        col("record_type").isin(*MAIN_TYPES, *RELATED_RECORD_COLUMNS)
    )
    records = scratch.materialize(records.withColumn("record_id", own_id), "records")
    main = records.filter(col("record_type").isin(*MAIN_TYPES))

    known = _explode_record_ids(
        main.withColumn("capture_id", col("record_id")), "capture_id"
    )
    companions = []
    for kind in RELATED_RECORD_COLUMNS:
        placed = _assign_capture_ids(records.filter(col("record_type") == kind), known)
        companions.append(scratch.materialize(placed, kind))
        known = known.union(_explode_record_ids(companions[-1], "capture_id"))

    return (
        main.selectExpr("record_id AS capture_id", "0 AS row", "struct(*) AS response")
        .join(
            _collect_related_records(union_all(companions), row_companions),
            ["capture_id", "row"],
            "full",
        )
        .withColumns(
            {name: coalesce(name, array()) for name in RELATED_RECORD_COLUMNS.values()}
        )
        .drop("row")
    )


@in_steps
def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`: the capture that a revisit refers to, which has its payload, or else null."""
    captures = scratch.materialize(captures, "captures")
    captures = captures.withColumn("refers_to", col("response.refers_to"))
    revisits = captures.filter("refers_to IS NOT NULL")
    others = captures.filter("refers_to IS NULL").drop("refers_to")
    originals = (
        others.select(
            col("capture_id").alias("refers_to"), struct("*").alias("original")
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = lookup_join(
        revisits, scratch.materialize(originals, "originals"), ["refers_to"]
    )
    return others.unionByName(resolved.drop("refers_to"), allowMissingColumns=True)


def _explode_record_ids(records: DataFrame, owner: str) -> DataFrame:
    """The column `owner` beside each `name`: a record's own id and those it is concurrent to."""
    names = array_append(coalesce("concurrent_to", array()), col("record_id"))
    return records.select(owner, explode(names).alias("name"))


def _assign_capture_ids(companions: DataFrame, known: DataFrame) -> DataFrame:
    """Add the `capture_id` of the least capture that a record shares a name with, or its own id."""
    captures = known.groupBy("name").agg(F.min("capture_id").alias("capture_id"))
    found = lookup_join(
        _explode_record_ids(companions, "record_id"), captures, ["name"], "inner"
    )
    found = found.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    placed = lookup_join(companions, found, ["record_id"])
    return placed.withColumn("capture_id", coalesce("capture_id", "record_id"))


def _collect_related_records(companions: DataFrame, row_companions: int) -> DataFrame:
    """Per `capture_id` and `row`, which is 0 unless it has very many, the arrays of companions."""
    rows = ceil(count("*") / row_companions).alias("rows")
    crowded = companions.groupBy("capture_id").agg(rows).filter("rows > 1")
    companions = lookup_join(
        companions, scratch.materialize(crowded, "crowded"), ["capture_id"]
    )
    row = zeroifnull(pmod(xxhash64("record_id"), "rows")).alias("row")

    def listed(kind: str) -> Column:
        # Maps cannot be compared, so the fields are a list of entries until copies are gone.
        entries = map_entries("fields").alias("fields")
        record = struct("date", "record_id", "first_line", entries, "payload")
        return transform(
            sort_array(collect_set(when(col("record_type") == kind, record))),
            lambda one: one.withField("fields", map_from_entries(one["fields"])),
        )

    arrays = (listed(kind).alias(name) for kind, name in RELATED_RECORD_COLUMNS.items())
    return companions.groupBy("capture_id", row).agg(*arrays)
