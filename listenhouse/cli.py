"""Run the listening-history jobs from the command line or with spark-submit."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenhouse import scratch
from listenhouse.entities import LISTENER_PLAY, PLAY, STAR, TRACK
from listenhouse.models.tracks import cluster_by_sound
from listenhouse.operators.features import audio_feature_vectors
from listenhouse.operators.flatten import LISTEN_FIELDS
from listenhouse.plans import (
    backfill,
    derived,
    erasure,
    extract,
    ingest,
    load,
    maintain,
    restore,
    runs,
    setup,
)
from listenhouse.queries import QUERIES
from listenhouse.session import cluster_session, local_session
from listenhouse.sketches.estimates import update_daily_track_sketches
from listenhouse.sketches.screening import IdBloomFilter
from listenhouse.sources import landing
from listenhouse.sources.dataset import Dataset
from listenhouse.sources.staging import StagingArea
from listenhouse.sources.warehouse import FolderWarehouse, open_warehouse
from listenhouse.streaming import tallies
from listenhouse.streaming.feeds import FileFeed
from listenhouse.streaming.loads import stream_loads
from listenhouse.streaming.running import RunningAggregateTable

Command = Callable[[SparkSession, Namespace], object]

_ENTITIES = {entity.name: entity for entity in STAR}
_RUNNING_AGGREGATES = {
    aggregate.name: aggregate for aggregate in tallies.ALL_AGGREGATES
}
_QUERY_DESCRIPTIONS = "\n".join(
    f"{name}: {query.__doc__}" for name, query in QUERIES.items()
)
_ARGUMENTS = {
    "entity": {"choices": _ENTITIES},
    "tally": {"choices": _RUNNING_AGGREGATES},
    "listeners": {"type": int, "nargs": "+", "help": "the ids of the listeners"},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": _QUERY_DESCRIPTIONS},
    "--warehouse": {
        "required": True,
        "help": "a folder, or a database as in catalog:core",
    },
    "--folder": {"required": True, "help": "a warehouse that is kept in a folder"},
    "--development": {
        "required": True,
        "help": "the warehouse of the backfilled table",
    },
    "--staging": {"required": True, "help": "folder of the staging area"},
    "--pages": {"required": True, "help": "history pages, as Parquet"},
    "--decoded": {"required": True, "help": "new folder for the decoded responses"},
    "--lookups": {"required": True, "help": "audio feature lookups, as Parquet"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--rows-from": {
        "help": "dataset folder with exports of the tables, to start them with"
    },
    "--output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
    "--day": {"type": date.fromisoformat, "help": "a day, as YYYY-MM-DD"},
    "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
    "--json-files": {
        "action": "store_true",
        "help": "the input is one JSON file per response",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of setting it aside",
    },
}
_LOAD_OPTIONS = ("--warehouse", "--strict")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result."""
    parser = argparse.ArgumentParser("listenhouse", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with this many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arg_names) in _COMMANDS.items():
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawTextHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    spark = local_session(args.cores) if args.cores else cluster_session()
    with scratch.cleared_afterwards(spark):
        if result := args.command(spark, args):
            print(result)


def _command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arg_names
        return command

    return register


def _build_load_policy(given: Namespace) -> load.LoadPolicy:
    return load.LoadPolicy(given.strict)


def _write_or_show(result: DataFrame, given: Namespace) -> None:
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


@_command("create", "--warehouse", "--rows-from")
def _create(spark: SparkSession, given: Namespace) -> str:
    """Create missing tables and add missing columns to existing ones."""
    warehouse = open_warehouse(spark, given.warehouse)
    seed_entities = STAR if given.rows_from else ()
    seed_data = {
        entity: Dataset(spark, given.rows_from).stored(entity)
        for entity in seed_entities
    }
    messages = [f"created {name}" for name in setup.create_tables(warehouse, seed_data)]
    messages += [
        f"added {e.table}.{column}"
        for e in STAR
        for column in setup.add_missing_columns(warehouse, e)
    ]
    return "\n".join(messages)


@_command("decode", "--input", "--json-files", "--decoded", "--warehouse")
def _decode(spark: SparkSession, given: Namespace) -> str:
    """Decode JSON responses, quarantine malformed ones and print the path to the pages."""
    reader = landing.read_response_files if given.json_files else landing.read_responses
    quarantine = open_warehouse(spark, given.warehouse).quarantine("responses")
    return ingest.decode_to_pages(reader(spark, given.input), given.decoded, quarantine)


@_command("extract", "--pages", "--lookups", "--staging", "--day")
def _extract(spark: SparkSession, given: Namespace) -> str:
    """Extract the four entities from the pages and stage them, for one day or all days."""
    requested_days = [given.day] if given.day else None
    days = extract.extract(
        spark, given.pages, given.lookups, given.staging, days=requested_days
    ).days
    return "\n".join(f"staged {day}" for day in days)


@_command("load", "--staging", "--day", *_LOAD_OPTIONS)
def _load(spark: SparkSession, given: Namespace) -> runs.RunReport:
    """Load one staged day, by default the latest, into the four tables."""
    staged = StagingArea(spark, given.staging).snapshot()
    return runs.load_day(
        staged,
        open_warehouse(spark, given.warehouse),
        given.day,
        _build_load_policy(given),
    )


@_command("load-file", "entity", "--input", *_LOAD_OPTIONS)
def _load_file(spark: SparkSession, given: Namespace) -> runs.RunReport:
    """Load a staged Parquet file or folder into one table."""
    entity = _ENTITIES[given.entity]
    warehouse = open_warehouse(spark, given.warehouse)
    return runs.RunReport(
        {
            entity: load.load_path(
                entity, given.input, warehouse, _build_load_policy(given)
            )
        },
        {},
    )


@_command("catch-up", "--staging", *_LOAD_OPTIONS)
def _catch_up(spark: SparkSession, given: Namespace) -> runs.RunReport:
    """Load all staged days that are not recorded as loaded."""
    staged = StagingArea(spark, given.staging).snapshot()
    return runs.catch_up(
        staged, open_warehouse(spark, given.warehouse), _build_load_policy(given)
    )


@_command("run", "--pages", "--lookups", "--staging", *_LOAD_OPTIONS)
def _run(spark: SparkSession, given: Namespace) -> runs.RunReport:
    """Extract the pages and load them into the four tables."""
    paths = given.pages, given.lookups, given.staging
    return runs.extract_and_load(
        *paths, open_warehouse(spark, given.warehouse), _build_load_policy(given)
    )


@_command("load-listeners", "--pages", "--warehouse")
def _load_listeners(spark: SparkSession, given: Namespace) -> runs.RunReport:
    """Load pages into the fact table whose key includes the listener."""
    pages = landing.read_pages(spark, given.pages, LISTEN_FIELDS)
    load_result = load.load_listener_plays(
        pages, open_warehouse(spark, given.warehouse)
    )
    return runs.RunReport({LISTENER_PLAY: load_result}, {})


@_command("recover", "--warehouse")
def _recover(spark: SparkSession, given: Namespace) -> runs.RunReport:
    """Load quarantined plays whose timestamps are valid but in a nonstandard format."""
    return runs.RunReport(
        {PLAY: load.recover_plays(open_warehouse(spark, given.warehouse))}, {}
    )


@_command("backfill", "--warehouse", "--lookups", "--development")
def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Write all stored tracks with their current audio features to a development warehouse."""
    source = open_warehouse(spark, given.warehouse).table(TRACK.table)
    target = open_warehouse(spark, given.development).table(TRACK.table)
    backfill.backfill(source, landing.read_lookups(spark, given.lookups), target)


@_command("promote", "--development", "--warehouse")
def _promote(spark: SparkSession, given: Namespace) -> None:
    """Update stored tracks with the backfilled features from the development warehouse."""
    dev_table = open_warehouse(spark, given.development).table(TRACK.table)
    backfill.promote(
        dev_table, open_warehouse(spark, given.warehouse).table(TRACK.table)
    )


@_command("fill-features", "--warehouse", "--lookups")
def _fill_features(spark: SparkSession, given: Namespace) -> None:
    """Fill null audio features of stored tracks in place."""
    tracks = open_warehouse(spark, given.warehouse).table(TRACK.table)
    backfill.fill_null_features(tracks, landing.read_lookups(spark, given.lookups))


@_command("upsert", "entity", "--staging", "--warehouse")
def _upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert the latest staged record for each id into the entity's table."""
    entity = _ENTITIES[given.entity]
    staged = StagingArea(spark, given.staging).snapshot().read(entity)
    maintain.upsert(
        entity, staged, open_warehouse(spark, given.warehouse).table(entity.table)
    )


@_command("compact", "--warehouse")
def _compact(spark: SparkSession, given: Namespace) -> str:
    """Rewrite the four tables, deduplicating by id and partitioning plays by date."""
    compacted = maintain.compact(open_warehouse(spark, given.warehouse))
    return "\n".join(
        f"{e.table}: kept {result.count} rows" for e, result in compacted.items()
    )


@_command("derive", "--pages", "--warehouse")
def _derive(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the album credits and popularity history from all pages, then the play mart."""
    warehouse = open_warehouse(spark, given.warehouse)
    derived.write_album_credits(given.pages, warehouse)
    derived.write_popularity_history(given.pages, warehouse)
    derived.write_play_mart(warehouse)


@_command("restore", "--staging", "--pages", "--lookups", "--warehouse", "--output")
def _restore_dimensions(spark: SparkSession, given: Namespace) -> None:
    """Append missing albums, artists and tracks that are referenced by stored plays."""
    staged = StagingArea(spark, given.staging).snapshot()
    lookups = landing.read_lookups(spark, given.lookups)
    warehouse = open_warehouse(spark, given.warehouse)
    _write_or_show(
        restore.restore_dimensions(staged, given.pages, lookups, warehouse), given
    )


@_command("erase", "listeners", "--input", "--folder", "--output")
def _erase(spark: SparkSession, given: Namespace) -> None:
    """Erase listeners from the plays, and from the warehouse's copies of a dataset's raw tables."""
    warehouse = FolderWarehouse(spark, given.folder)
    raw_tables = erasure.PAGES, erasure.RESPONSES, erasure.STAGED_PLAYS
    Dataset(spark, given.input).copy_exports(warehouse, *raw_tables)
    _write_or_show(erasure.erase(given.listeners, warehouse), given)


@_command("cluster", "--lookups", "--warehouse")
def _cluster(spark: SparkSession, given: Namespace) -> None:
    """Cluster tracks by audio features and write the sound_centres and sound_clusters tables."""
    warehouse = open_warehouse(spark, given.warehouse)
    feature_vectors = audio_feature_vectors(landing.read_lookups(spark, given.lookups))
    clusters = cluster_by_sound(feature_vectors, warehouse.table("sound_centres"))
    warehouse.table("sound_clusters").overwrite(clusters)


@_command("summarize", "--folder")
def _update_summaries(spark: SparkSession, given: Namespace) -> None:
    """Refresh the daily sketches of played tracks and the Bloom filter of play ids."""
    warehouse = FolderWarehouse(spark, given.folder)
    update_daily_track_sketches(
        warehouse.table("daily_tracks"), warehouse.table(PLAY.table).read()
    )
    IdBloomFilter(warehouse, PLAY).refresh()


@_command("unused", "--warehouse", "--staging")
def _list_unused_folders(spark: SparkSession, given: Namespace) -> str:
    """List data folders that are no longer referenced by any table or staged day."""
    warehouse = open_warehouse(spark, given.warehouse)
    stores = [
        *map(warehouse.table, warehouse.table_names()),
        StagingArea(spark, given.staging),
    ]
    return "\n".join(folder for store in stores for folder in store.unused_folders())


@_command("stream", "--pages", "--lookups", "--every", *_LOAD_OPTIONS)
def _stream(spark: SparkSession, given: Namespace) -> None:
    """Stream pages into the four tables as new files arrive."""
    pages = FileFeed(given.pages, interval=given.every)
    warehouse = open_warehouse(spark, given.warehouse)
    stream_loads(pages, given.lookups, warehouse, policy=_build_load_policy(given))


@_command("follow", "tally", "--input", "--warehouse", "--every")
def _stream_aggregate(spark: SparkSession, given: Namespace) -> None:
    """Update a running aggregate table as new input files arrive."""
    table = RunningAggregateTable(
        open_warehouse(spark, given.warehouse), _RUNNING_AGGREGATES[given.tally]
    )
    table.run(FileFeed(given.input, interval=given.every))


@_command("query", "query", "--input", "--output", "--day")
def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query on a dataset folder. Recommendation queries train on data before --day."""
    query = QUERIES[given.query]
    options = {"day": given.day} if given.day else {}
    if options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{given.query} takes no --day")
    _write_or_show(query(spark, given.input, **options), given)
