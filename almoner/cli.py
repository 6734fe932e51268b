"""Load, validate and analyse a data mart of social-assistance records.

SOURCE and MART are folders of Parquet tables or jdbc: URLs.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from almoner import streaming
from almoner.errors import SchemaError
from almoner.jobs.catalogue import FAMILIES, JOBS
from almoner.jobs.curation.release import release_and_load
from almoner.jobs.loads.deletions import retract_deleted
from almoner.jobs.loads.visits import load_visits
from almoner.jobs.modelling.repairs import deduplicate_members, restate_moves
from almoner.plans import Backoff, Coordinator, Policy
from almoner.plans.audit import AuditRecord
from almoner.plans.extract import RECORDS, get_quarterly_cutoffs
from almoner.session import build_session
from almoner.sources import FolderStore, Throttle, open_store
from almoner.tables import MART_TABLES

# Parsers for job option values, keyed by the parameter's type annotation.
OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda days: timedelta(days=float(days)),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("almoner.jobs").setLevel(logging.INFO)
    if args.command == "jobs":
        _list_jobs()
        return
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except (SchemaError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    session_args.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    session_args.add_argument(
        "--province", default=Policy.province, help="the province in scope"
    )

    load_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    load_args.add_argument("source", metavar="SOURCE")
    load_args.add_argument("mart", metavar="MART")
    load_args.add_argument(
        "--connections", type=int, help="most reads of the source at a time"
    )
    load_args.add_argument(
        "--page-rows", type=int, help="most rows that one such read takes"
    )
    for side in ("source", "mart"):
        load_args.add_argument(
            f"--{side}-option",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help=f"an option of Spark's JDBC source for the {side}",
        )
    load_args.add_argument(
        "--attempts", type=int, default=Backoff.attempts, help="tries per batch"
    )

    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load, load_args)
    load.add_argument(
        "--until", type=_parse_local_time, help="the last change time to take"
    )
    load.add_argument(
        "--lookback-hours", type=float, default=0, help="reread behind the cursor"
    )
    load.add_argument(
        "--batch-id", help="a batch id that has succeeded is not run again"
    )
    load.add_argument(
        "--reload", action="store_true", help="read the whole history again"
    )
    load.add_argument(
        "--complete", action="store_true", help="add dates and unknown members"
    )
    add_command("backfill", _backfill, load_args)
    add_command("replay", _replay, load_args).add_argument(
        "--batch-id", help="replay only this batch"
    )
    stream = add_command("stream", _stream, load_args)
    stream.add_argument(
        "--feed", required=True, help="folder in which files of records arrive"
    )
    stream.add_argument(
        "--progress", required=True, help="shared folder for the stream's progress"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )

    add_command("release", _release, load_args)
    add_command("load-visits", _load_visits, load_args)
    add_command("retract-deleted", _retract_deleted, load_args)
    add_command("restate", _restate, load_args)
    add_command("repair-members", _repair_members, load_args)

    compact = add_command("compact", _compact, session_args)
    compact.add_argument("mart", metavar="MART", help="a folder")

    job = add_command("run", _run_job, session_args)
    job.add_argument("job", choices=JOBS, metavar="JOB", help="see the command 'jobs'")
    job.add_argument(
        "location", metavar="LOCATION", help="the source or mart that the job reads"
    )
    job.add_argument("--mart", help="the mart, for a job that reads both")
    job.add_argument("--target", help="where the job writes its tables")
    job.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
    )
    job.add_argument(
        "--output", help="new Parquet folder for the result; else the top is shown"
    )
    subparsers.add_parser("jobs", help="List the jobs.")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_local_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "give the time without a zone, as the source stores it"
        )
    return timestamp


def _build_coordinator(
    spark: SparkSession, args: argparse.Namespace, **options
) -> Coordinator:
    limits = {name: vars(args)[name] for name in ("connections", "page_rows")}
    limits = {name: limit for name, limit in limits.items() if limit is not None}
    throttle = Throttle(**limits) if limits else None
    backoff = Backoff(args.attempts)
    source_options = dict(args.source_option)
    mart_options = dict(args.mart_option)
    source = backoff.retry(
        lambda _: open_store(spark, args.source, throttle, source_options)
    )
    mart = backoff.retry(lambda _: open_store(spark, args.mart, options=mart_options))
    return Coordinator(source, mart, Policy(args.province), backoff, **options)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load changes since the last successful run; the first run is a full load."""
    lookback = timedelta(hours=args.lookback_hours)
    coordinator = _build_coordinator(
        spark, args, lookback=lookback, reload=args.reload, complete=args.complete
    )
    _print_runs(filter(None, [coordinator.run_batch(args.until, args.batch_id)]))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill historical data with one batch per quarter."""
    coordinator = _build_coordinator(spark, args)
    _print_runs(coordinator.run_batches(get_quarterly_cutoffs(coordinator.source)))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess the logged batches that never succeeded."""
    print(
        json.dumps(
            {"replayed": _build_coordinator(spark, args).replay_failed(args.batch_id)}
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream records from files as they arrive. The registry is read from SOURCE."""
    coordinator = _build_coordinator(spark, args)
    sink = streaming.Sink(
        coordinator.mart, args.progress, args.every, coordinator.backoff
    )
    records = streaming.read_feed(spark, args.feed, RECORDS)
    streaming.load_mart(
        records, coordinator.source, sink, coordinator.policy
    ).awaitTermination()


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply curator fixes to the mart and load the released records."""
    coordinator = _build_coordinator(spark, args)
    _print_runs(
        [release_and_load(coordinator.source, coordinator.mart, coordinator.policy)]
    )


def _load_visits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the home visits fact table."""
    coordinator = _build_coordinator(spark, args)
    _print_runs([load_visits(coordinator.source, coordinator.mart, coordinator.policy)])


def _retract_deleted(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retract facts whose source records were deleted."""
    coordinator = _build_coordinator(spark, args)
    _print_counts(retract_deleted(coordinator.source, coordinator.mart), "finding")


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate facts for beneficiaries who have moved."""
    coordinator = _build_coordinator(spark, args)
    _print_counts(
        restate_moves(coordinator.source, coordinator.mart, coordinator.policy).moves,
        "action",
    )


def _repair_members(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate dimension members."""
    _print_counts(
        deduplicate_members(_build_coordinator(spark, args).mart), "table_name"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the mart's tables to compact small files."""
    FolderStore(spark, args.mart).compact(MART_TABLES)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job."""
    job = JOBS[args.job]
    signature = inspect.signature(job)
    options = {
        name: vars(args)[name] for name in ("mart", "target") if vars(args)[name]
    }
    if "policy" in signature.parameters:
        options["policy"] = Policy(args.province)
    try:
        options |= {
            name: _parse_option(signature, name, text) for name, text in args.set
        }
        signature.bind(spark, args.location, **options)
    except (TypeError, ValueError, ArithmeticError) as error:
        raise SystemExit(f"almoner: {args.job}: {error}") from None
    result = job(spark, args.location, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _parse_option(signature: inspect.Signature, name: str, text: str) -> object:
    parsers = {
        param.name: OPTION_PARSERS[param.annotation]
        for param in signature.parameters.values()
        if param.annotation in OPTION_PARSERS and param.default is not param.empty
    }
    if name not in parsers:
        raise ValueError(f"no option {name}; there are: {', '.join(parsers) or 'none'}")
    return parsers[name](text)


def _list_jobs() -> None:
    for package in FAMILIES:
        print(package.__doc__)
        for name in package.__all__:
            print(f"  {name:30}{JOBS[name].__doc__.splitlines()[0]}")


def _print_runs(runs: Iterable[AuditRecord]) -> None:
    for run in runs:
        print(json.dumps(asdict(run), default=str))


def _print_counts(df: DataFrame, group_col: str) -> None:
    print(json.dumps(dict(df.groupBy(group_col).count().collect()), sort_keys=True))
