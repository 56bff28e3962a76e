"""The command line: ``python -m tablesync COMMAND ROOT``, for the tables in the folder ROOT."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tablesync.errors import TableSyncError
from tablesync.functions.wallclock import utc_now
from tablesync.jobs import control_upkeep, loading, recovery, repair, sync
from tablesync.jobs.arranging import compact, partition_by_key
from tablesync.jobs.control import ControlTable, SyncRun, init_control
from tablesync.jobs.rollback import roll_back
from tablesync.jobs.tasks import alter_task, read_task
from tablesync.plans.catalog import all_plans
from tablesync.schemas import (
    INSERT_REQUESTS,
    RUN_LOG,
    STARTED,
    SUSPENDED,
    SYNC_CONTROL,
    SYNC_JOURNAL,
    SYNC_TASKS,
    change_feed_of,
    event_feed_of,
)
from tablesync.session import session_builder
from tablesync.sources.feeds import read_feed
from tablesync.sources.table_set import TableSet
from tablesync.sources.typed import (
    read_parquet,
    conform_to_schema,
    with_discovered_columns,
)
from tablesync.sources.table import Table
from tablesync.spec import TableSpec
from tablesync.streaming import attempts
from tablesync.streaming.events import sync_events
from tablesync.streaming.replication import sync_stream
from tablesync.streaming.sinks import StreamOptions


class Deployment(TableSet):
    """The tables that belong to one spec, under their conventional names."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        super().__init__(spark, folder)
        self.spec = spec
        self.source = self.table(spec.name)
        self.replica = self.table(f"{spec.name}_replica")
        self.rejects = self.table(f"{spec.name}_rejects")
        self.control = ControlTable(
            self.table(SYNC_CONTROL.name), feed_path=f"{folder}/attempts"
        )
        self.tasks = self.table(SYNC_TASKS.name)


def _build_stream_options(target: Table, args: argparse.Namespace) -> StreamOptions:
    interval = None if args.catch_up else timedelta(seconds=args.every)
    return StreamOptions(f"{target.path}/_stream-progress", interval)


def _print_runs(runs: Iterable[SyncRun]) -> int:
    status = 0
    for run in runs:
        print(run.message, flush=True)
        status = 0 if run.succeeded else 1
    return status


def _install(site: Deployment, args: argparse.Namespace) -> int:
    """Make an old table the replica, fill a keyed source from it and run the first sync."""
    tables = site.source, site.replica, site.rejects, site.control
    first_run = loading.install(args.legacy, *tables, site.spec, args.strict)
    alter_task(site.tasks, site.spec.name)
    return _print_runs([first_run])


def _init(site: Deployment, args: argparse.Namespace) -> None:
    """Create an empty replica, an empty control table and the task, where they are missing."""
    if not site.replica.exists():
        site.replica.create_empty(site.spec.ddl)
    init_control(site.control.table, replace=args.reset_control)
    alter_task(site.tasks, site.spec.name)


def _sync(site: Deployment, args: argparse.Namespace) -> int:
    """Copy the source's new and changed rows into the replica, once or on a schedule."""
    pair = sync.TablePair(
        site.spec,
        args.source or site.find(site.spec.name),
        site.replica,
        lookback=timedelta(minutes=args.lookback_minutes),
        settle=(
            None
            if args.settle_seconds is None
            else timedelta(seconds=args.settle_seconds)
        ),
        mark_deletes=args.mark_deletes,
        add_columns=args.add_columns,
    )
    if args.batches:
        return _print_runs(
            sync.sync_in_batches(pair, site.control, args.batches).values()
        )
    if not args.scheduled:
        return _print_runs([sync.sync_once(pair, site.control)])

    task = partial(read_task, site.tasks, site.spec.name)
    ticks = sync.every(lambda: timedelta(minutes=task().schedule_minutes or 0))
    runs = sync.sync_on_schedule(pair, site.control, ticks, lambda: task().is_suspended)
    return _print_runs(runs)


def _task(site: Deployment, args: argparse.Namespace) -> None:
    """Show the sync task, or suspend it, resume it, or change its schedule or owner."""
    given = {
        name: getattr(args, name) for name in SYNC_TASKS.value_columns if name in args
    }
    name = site.spec.name
    print(
        alter_task(site.tasks, name, **given) if given else read_task(site.tasks, name)
    )


def _stream(site: Deployment, args: argparse.Namespace) -> None:
    """Keep the replica current from a folder in which the feed of writes arrives."""
    declared = (event_feed_of if args.with_deletes else change_feed_of)(site.spec)
    feed = read_feed(site.spark, args.feed, declared, args.files_per_batch)
    if args.with_deletes:
        ledger = site.table(f"{site.spec.name}_last_events")
        options = _build_stream_options(ledger, args)
        query = sync_events(
            feed, site.replica, ledger, site.control, site.spec, options
        )
    else:
        options = _build_stream_options(site.replica, args)
        query = sync_stream(feed, site.replica, site.control, site.spec, options)
    query.awaitTermination()


def _watch(site: Deployment, args: argparse.Namespace) -> None:
    """Keep tables of alerts, overdue attempts, incidents and daily figures current."""
    journal, rows = (
        read_feed(site.spark, f"{site.control.feed_path}/*", spec)
        for spec in (SYNC_JOURNAL, SYNC_CONTROL)
    )
    watchers = {
        "alerts": partial(attempts.raise_failure_alerts, journal, site.tasks.read),
        "overdue_runs": partial(attempts.track_overdue_runs, journal),
        "incidents": partial(attempts.track_failure_bursts, rows),
        "daily_stats": partial(attempts.track_daily_stats, rows),
    }
    site.spark.streams.resetTerminated()
    queries = [
        start(site.table(name), _build_stream_options(site.table(name), args))
        for name, start in watchers.items()
    ]
    site.spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _load(site: Deployment, args: argparse.Namespace) -> None:
    """Append valid insert requests to the source and set the others aside."""
    requests = read_parquet(site.spark, args.requests, INSERT_REQUESTS)
    rejects = site.table(f"{site.spec.name}_rejected_requests")
    inserted = loading.load_requests(requests, site.source, rejects, site.spec)
    print(f"Rows inserted: {inserted.count()}")


def _restore(site: Deployment, args: argparse.Namespace) -> None:
    """Reload the source from the replica after a failover, and from the feed if one is given."""
    target = site.source, site.rejects, site.spec, args.strict
    if args.feed:
        recovery.restore_and_roll_forward(
            site.replica, args.feed, site.control.read(), *target
        )
    else:
        recovery.restore(site.replica, *target)


def _rewind(site: Deployment, args: argparse.Namespace) -> None:
    """Rebuild the source as it stood at a moment, from the feed, as a new table."""
    recovery.restore_point_in_time(
        args.feed, site.table(args.into), site.spec, args.moment
    )


def _rollback(site: Deployment, args: argparse.Namespace) -> None:
    """Set the replica and its watermark back to before a faulty sync."""
    roll_back(site.replica, site.control, site.spec, args.sync_run_id)


def _repair(site: Deployment, args: argparse.Namespace) -> None:
    """Bring the replica in line with the source by comparing their content."""
    source = site.scan(site.spec.name)
    source = conform_to_schema(
        source, with_discovered_columns(site.spec, source.schema)
    )
    log = repair.repair_replica(source, site.replica, site.spec)
    log.groupBy("repair").count().show()


def _deduplicate(site: Deployment, args: argparse.Namespace) -> None:
    """Reduce the replica to one row per key, setting the other rows aside."""
    repair.deduplicate_replica(
        site.replica, site.table(f"{site.spec.name}_removed"), site.spec
    )


def _upkeep(site: Deployment, args: argparse.Namespace) -> None:
    """Apply a journal, close abandoned attempts, archive old ones and rearrange files."""
    if args.journal:
        journal = read_parquet(site.spark, args.journal, SYNC_JOURNAL)
        control_upkeep.apply_control_journal(site.control, journal)
    control_upkeep.close_abandoned_runs(
        site.control, timedelta(minutes=args.patience_minutes)
    )
    archive = site.table(f"{SYNC_CONTROL.name}_archive")
    control_upkeep.archive_old_runs(
        site.control, archive, timedelta(days=args.keep_days)
    )
    for table in (site.control.table, archive):
        compact(table, SYNC_CONTROL.keys)
    for table in (site.source, site.replica):
        partition_by_key(table, site.spec.keys)
        compact(table, site.spec.keys)


def _query(site: Deployment, args: argparse.Namespace) -> None:
    """Run a report on the run log, or rehearse a job on copies. No table under ROOT is changed."""
    plan = all_plans()[args.name]
    takes_now = "now" in inspect.signature(plan).parameters
    result = plan(
        site.spark, site.folder, **({"now": args.now or utc_now()} if takes_now else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _spec_file(path: str) -> TableSpec:
    return TableSpec.from_dict(json.loads(Path(path).read_text()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablesync", description="Audited table replication."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, for_any_table: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, spec=RUN_LOG)
        sub.add_argument(
            "root", metavar="ROOT", help="folder of the deployment's tables"
        )
        if for_any_table:
            sub.add_argument("--spec", type=_spec_file, help="JSON table declaration")
        return sub

    def streaming_command(run: Callable) -> argparse.ArgumentParser:
        sub = command(run)
        sub.add_argument(
            "--every", type=float, default=60, metavar="SECONDS", help="batch pace"
        )
        sub.add_argument(
            "--catch-up", action="store_true", help="stop when all input is done"
        )
        return sub

    strict = {"action": "store_true", "help": "abort instead of rejecting invalid rows"}
    feed_help = "Parquet folder with the feed of writes"

    sub = command(_install)
    sub.add_argument("--legacy", required=True, help="Parquet files of the old table")
    sub.add_argument("--strict", **strict)

    sub = command(_init)
    sub.add_argument("--reset-control", action="store_true", help="forget all attempts")

    sub = command(_sync)
    sub.add_argument(
        "--source", help="Parquet files of a source that is not under ROOT"
    )
    sub.add_argument(
        "--lookback-minutes", type=float, default=0, help="overlap to read again"
    )
    sub.add_argument(
        "--settle-seconds", type=float, help="copy only stamps at least this old"
    )
    sub.add_argument(
        "--mark-deletes", action="store_true", help="maintain the column is_deleted"
    )
    sub.add_argument(
        "--add-columns", action="store_true", help="copy columns new to the source"
    )
    pace = sub.add_mutually_exclusive_group()
    pace.add_argument(
        "--scheduled", action="store_true", help="sync as and while the task says"
    )
    pace.add_argument(
        "--batches", type=int, help="divide the backlog into this many syncs"
    )

    sub = command(_task)
    change = partial(sub.add_argument, default=argparse.SUPPRESS)
    change("--suspend", dest="task_state", action="store_const", const=SUSPENDED)
    change("--resume", dest="task_state", action="store_const", const=STARTED)
    change(
        "--schedule-minutes", type=int, help="0 if an outside scheduler makes each call"
    )
    change("--owner-team", help="who gets the alerts")

    sub = streaming_command(_stream)
    sub.add_argument("--feed", required=True, help=feed_help)
    sub.add_argument(
        "--with-deletes", action="store_true", help="the feed is one of events"
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )

    streaming_command(_watch)

    sub = command(_load)
    sub.add_argument(
        "--requests", required=True, help="Parquet files of insert requests"
    )

    sub = command(_restore)
    sub.add_argument("--feed", help=feed_help)
    sub.add_argument("--strict", **strict)

    sub = command(_rewind)
    sub.add_argument("--feed", required=True, help=feed_help)
    sub.add_argument(
        "--moment", required=True, type=datetime.fromisoformat, help="commit time"
    )
    sub.add_argument("--into", required=True, help="name of the new table under ROOT")

    sub = command(_rollback)
    sub.add_argument("sync_run_id", type=int, help="the first sync to undo")

    command(_repair)
    command(_deduplicate)

    sub = command(_upkeep)
    sub.add_argument("--journal", help="Parquet files of logged opens and closes")
    sub.add_argument(
        "--patience-minutes", type=float, default=60, help="age of abandoned attempts"
    )
    sub.add_argument(
        "--keep-days", type=float, default=14, help="age of attempts to archive"
    )

    sub = command(_query, for_any_table=False)
    sub.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--now", type=datetime.fromisoformat, help="by default the time in UTC"
    )
    sub.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    sub.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job refused its input or a sync failed."""
    args = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return args.run(Deployment(spark, args.root, args.spec), args) or 0
    except TableSyncError as error:
        print(error, file=sys.stderr)
        return 1
