"""Insert-only loads that append staged records whose keys are not yet in the target table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from listenhouse import schemas
from listenhouse.entities import LISTENER_PLAY, PLAY, Entity
from listenhouse.functions.times import loose_play_time
from listenhouse.operators import flatten
from listenhouse.operators.incremental import new_records
from listenhouse.plans.rivals import prune_to_play_dates, get_candidate_duplicate_ids
from listenhouse.session import run_in_parallel
from listenhouse.sizes import is_small
from listenhouse.sources.staging import read_staged
from listenhouse.sources.table import Table, WriteResult
from listenhouse.sources.warehouse import Warehouse


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters an invalid row."""


@dataclass(frozen=True)
class LoadPolicy:
    """Invalid row handling: a `strict` load fails before any write instead of quarantining."""

    strict: bool = False


@dataclass(frozen=True)
class LoadResult:
    """The appended `rows`, their `count`, and the number of rows quarantined (`set_aside`)."""

    rows: DataFrame
    count: int
    set_aside: int


def load(
    entity: Entity,
    staged: DataFrame,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> LoadResult:
    """Append one valid staged record for each key not yet in the entity's table.

    The table must exist and have the declared columns. Existing rows are never modified, and the
    load is idempotent. For each key, the whole record that sorts first within the earliest
    `load_date` is selected and returned with that date. Rejected rows are deduplicated and
    written to the quarantine table.
    """
    table = require_table(entity, warehouse)
    staged = entity.bind_staged(staged)
    accepted = entity.accepted(staged)
    rejected = entity.rejected(staged)
    if policy.strict and (row := rejected.first()):
        raise RejectedRowsError(f"{entity.table} cannot take {row.asDict()}")

    def find_new_rows(stored: DataFrame) -> DataFrame:
        candidates = _prune_stored_rows(entity, table, stored, staged)
        return new_records(
            accepted, candidates, entity.key, first_by=["load_date"], keys_in=staged
        )

    def drop_conflicts(pending: DataFrame, appended: DataFrame) -> DataFrame:
        return new_records(pending, appended, entity.key)

    def quarantine_rejected() -> int:
        if policy.strict or not entity.parsers:
            return 0
        return insert_if_absent(warehouse.quarantine(entity.table), rejected).count

    result, quarantined_count = run_in_parallel(
        warehouse.spark,
        lambda: table.append(find_new_rows, ["load_date"], drop_conflicts),
        quarantine_rejected,
    )
    return LoadResult(result.rows.drop(*entity.layout), result.count, quarantined_count)


def load_path(
    entity: Entity,
    staged_path: str,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> LoadResult:
    """Run `load` on a staged Parquet file or folder. The `load_date` column is optional."""
    staged = read_staged(warehouse.spark, staged_path, entity, dated=False)
    return load(entity, staged, warehouse, policy)


def load_listener_plays(pages: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Load pages into the fact table whose key includes the listener, creating it if needed.

    The main fact table keeps only one play when two listeners start a track at the same instant.
    """
    entity = LISTENER_PLAY
    warehouse.table(entity.table).create(entity.schema, layout=entity.layout)
    return load(entity, flatten.listener_plays(pages), warehouse)


def recover_plays(warehouse: Warehouse) -> LoadResult:
    """Load quarantined plays whose timestamps are valid but in a nonstandard format.

    The source sometimes omits fractional seconds or includes a UTC offset. Recovered plays keep
    their staged id and remain in quarantine as an audit trail. Because the id depends on the
    timestamp format, plays are also deduplicated by track and parsed timestamp, both within the
    batch and against the table.
    """
    table = require_table(PLAY, warehouse)
    quarantine = warehouse.quarantine(PLAY.table)
    if quarantine.exists():
        rejected = quarantine.read().drop("reason")
    else:
        rejected = schemas.empty_dataframe(warehouse.spark, PLAY.staged_schema)
    lenient_entity = replace(PLAY, parsers={"played_at": loose_play_time})
    recovered = lenient_entity.accepted(rejected)
    order_by = ["load_date"]

    def find_new_rows(stored: DataFrame) -> DataFrame:
        new_by_id = new_records(
            recovered,
            _prune_stored_rows(lenient_entity, table, stored, rejected),
            PLAY.key,
            order_by,
        )
        candidates = prune_to_play_dates(stored, recovered)
        return new_records(
            new_by_id,
            candidates,
            ["track_id", "played_at"],
            order_by,
            keys_in=recovered,
        )

    result = table.append(find_new_rows, order_by)
    return LoadResult(result.rows.drop(*PLAY.layout), result.count, set_aside=0)


def require_table(entity: Entity, warehouse: Warehouse) -> Table:
    """Return the entity's table, raising unless it exists with exactly the declared columns."""
    table = warehouse.table(entity.table)
    schemas.require_columns(table.schema().names, entity.schema.names, entity.table)
    return table


def insert_if_absent(
    table: Table, df: DataFrame, key: Sequence[str] | None = None
) -> WriteResult:
    """Append one row from `df` for each `key` (all columns by default) not yet in `table`.

    Creates the table if it does not exist.
    """
    table.create(df.schema)
    return table.append(lambda stored: new_records(df, stored, key or df.columns))


def _prune_stored_rows(
    entity: Entity, table: Table, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    """Prune a large table to the rows whose keys could match an accepted staged row."""
    if not entity.layout or is_small(stored):
        return stored
    if entity is LISTENER_PLAY:
        # This key includes the timestamp, so matches can only be in the same date partition.
        return prune_to_play_dates(stored, entity.accepted(staged))
    return get_candidate_duplicate_ids(table, stored, staged, entity.accepted(staged))
