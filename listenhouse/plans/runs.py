"""Orchestrate daily, catch-up and extract-and-load runs across the four star schema tables."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenhouse.entities import STAR, TRACK, Entity
from listenhouse.operators.joins import union_all
from listenhouse.plans.backfill import backfill
from listenhouse.plans.extract import extract
from listenhouse.plans.load import LoadResult, LoadPolicy, load, load_path
from listenhouse.session import parallel_map
from listenhouse.sources.staging import StagedSource
from listenhouse.sources.table import Table
from listenhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)
_LOADED_DAYS_KEY = "loaded_days"


@dataclass(frozen=True)
class RunReport:
    """The load result or error for each entity in a run."""

    appended: dict[Entity, LoadResult]
    errors: dict[Entity, Exception]

    def records(self) -> DataFrame:
        """Return the `table_name`, `record_id` and `load_date` of every appended record."""
        return union_all(
            result.rows.select(*entity.labels(), "load_date")
            for entity, result in self.appended.items()
        )

    def __str__(self) -> str:
        outcomes = {
            entity: f"appended {result.count} rows, set aside {result.set_aside}"
            for entity, result in self.appended.items()
        }
        outcomes |= {
            entity: f"failed: {error}" for entity, error in self.errors.items()
        }
        return "\n".join(
            f"{entity.table}: {outcome}" for entity, outcome in outcomes.items()
        )


class RunFailedError(RuntimeError):
    """Raised when one or more loads fail. Their tables are unchanged, and retrying is safe."""

    def __init__(self, report: RunReport):
        super().__init__(str(report))
        self.report = report


def run_loads(
    spark: SparkSession,
    one_load: Callable[[Entity], LoadResult],
    entities: Sequence[Entity] = STAR,
) -> RunReport:
    """Run one load per table in parallel. If any fail, raise `RunFailedError` after all finish."""

    def try_load(entity: Entity) -> LoadResult | Exception:
        try:
            return one_load(entity)
        except Exception as error:
            return error

    outcomes = dict(zip(entities, parallel_map(spark, try_load, entities)))
    errors = {
        e: outcome for e, outcome in outcomes.items() if isinstance(outcome, Exception)
    }
    report = RunReport(
        {e: outcome for e, outcome in outcomes.items() if e not in errors}, errors
    )
    if errors:
        raise RunFailedError(report) from next(iter(errors.values()))
    _log.info("loads finished\n%s", report)
    return report


def load_days(
    staged: StagedSource,
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    policy: LoadPolicy = LoadPolicy(),
) -> RunReport:
    """Load the staged data for `days` (all days by default) into the four tables."""
    return run_loads(
        warehouse.spark,
        lambda entity: load(entity, staged.read(entity, days), warehouse, policy),
    )


def load_day(
    staged: StagedSource,
    warehouse: Warehouse,
    day: date | None = None,
    policy: LoadPolicy = LoadPolicy(),
) -> RunReport:
    """Run the daily load for `day`, by default the latest day with staged rows for any entity."""
    day = day or staged.latest_day()
    return load_days(staged, warehouse, [day] if day else [], policy)


def catch_up(
    staged: StagedSource, warehouse: Warehouse, policy: LoadPolicy = LoadPolicy()
) -> RunReport:
    """For each table, load every day that is new or has been restaged since it was loaded.

    Each key's record comes from the earliest day with an accepted row, as if the days were loaded
    sequentially, but each table is read only once. Days are checkpointed after their rows are
    committed, so a run interrupted between the two steps simply reprocesses them on retry.
    """

    def load_backlog(entity: Entity) -> LoadResult:
        table = warehouse.table(entity.table)
        checkpoint = loaded_days(table)
        backlog = {
            day: version
            for day, version in staged.days(entity).items()
            if checkpoint.get(day) != version
        }
        result = load(entity, staged.read(entity, backlog), warehouse, policy)
        versions = {
            day.isoformat(): version for day, version in (checkpoint | backlog).items()
        }
        table.set_properties({_LOADED_DAYS_KEY: versions})
        return result

    return run_loads(warehouse.spark, load_backlog)


def loaded_days(table: Table) -> dict[date, str]:
    """Return the days that `catch_up` has loaded into `table`, mapped to their staging versions."""
    versions = table.properties().get(_LOADED_DAYS_KEY, {})
    return {date.fromisoformat(day): version for day, version in versions.items()}


def extract_and_load(
    pages_path: str,
    lookups_path: str,
    staging_path: str,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> RunReport:
    """Run the main pipeline: stage all four entities, then load exactly the files just staged.

    If a concurrent run overwrites the same days in staging, both batches are still loaded.
    """
    batch = extract(warehouse.spark, pages_path, lookups_path, staging_path)
    return load_days(batch.frames, warehouse, policy=policy)


def load_and_backfill(
    staged_paths: Mapping[Entity, str],
    lookups: DataFrame,
    warehouse: Warehouse,
    development: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> RunReport:
    """Load each staged path as one batch, then fully rebuild the development track table."""
    report = run_loads(
        warehouse.spark,
        lambda entity: load_path(entity, staged_paths[entity], warehouse, policy),
    )
    backfill(warehouse.table(TRACK.table), lookups, development.table(TRACK.table))
    return report
