"""The ``dialhouse`` CLI, with one subcommand per job for schedulers and operators.

Omitted options are not passed to the job, so the library's defaults apply.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialhouse.audits import landing as landing_audits
from dialhouse.audits import queries as audit_queries
from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.feeds import queries as feed_queries
from dialhouse.plans import queries as load_queries
from dialhouse.plans.chain import run_chain
from dialhouse.plans.contact_load import backfill_contacts, load_contacts
from dialhouse.plans.document_loads import (
    EVALUATION_MODES,
    load_analytics,
    load_evaluations,
)
from dialhouse.plans.preprocess import preprocess
from dialhouse.plans.staged_load import switch
from dialhouse.reports import queries as report_queries
from dialhouse.session import build_session, materialize
from dialhouse.sources.discovery import discover_partitions
from dialhouse.sources.folders import FeedFolder, FeedTable
from dialhouse.sources.landing import LandingFolder
from dialhouse.streaming.landing import stream_landing
from dialhouse.streaming.loads import (
    stream_analytics,
    stream_contacts,
    stream_evaluations,
)
from dialhouse.streaming.metrics import stream_hourly_metrics
from dialhouse.validation import queries as check_queries
from dialhouse.validation.acceptance import (
    CHECKS,
    count_acceptance_failures,
    run_checks,
    count_findings,
)
from dialhouse.warehouse import queries as warehouse_queries
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.maintenance import (
    add_hierarchy_columns,
    compact,
    repair_contacts,
)
from dialhouse.warehouse.setup import TARGETS, create_tables, create_target
from dialhouse.warehouse.table import DEFAULT_DATABASE, Table, Warehouse

log = logging.getLogger(__name__)

FILE_FEEDS = {feed.FILES.name: feed for feed in (evaluations, analytics)}

LANDING_AUDITS = {
    "line-counts": landing_audits.stage_metrics,
    "files": landing_audits.file_inventory,
    "corrupt-lines": landing_audits.corrupt_lines,
    "repaired-lines": landing_audits.repaired_lines,
    "fields": landing_audits.field_profile,
    "missed-files": landing_audits.missed_files,
}


def _is_query(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and inspect.getfullargspec(member).args == [
        "spark",
        "sf_dir",
    ]


SNAPSHOT_QUERIES = {
    name: query
    for module in (
        load_queries,
        warehouse_queries,
        feed_queries,
        check_queries,
        audit_queries,
        report_queries,
    )
    for name, query in inspect.getmembers(module, _is_query)
}


class ChecksFailed(Exception):
    """Raised when a job completes but its data quality checks fail."""


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_BOOL_ARG = {"type": switch, "nargs": "?", "const": True, "metavar": "true|false"}
_DATETIME_ARG = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
_INT_ARG = {"type": int, "metavar": "N"}

OPTIONS = {
    "feed": {"choices": FILE_FEEDS},
    "audit": {"choices": LANDING_AUDITS},
    "query": {
        "choices": SNAPSHOT_QUERIES,
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "name": {"help": "the name of a target table"},
    "--like": {
        "required": True,
        "choices": TARGETS,
        "help": "the standard target whose columns it gets",
    },
    "--target": {
        "metavar": "NAME",
        "help": "the target table, if it is not the feed's standard one",
    },
    "--history": {
        "help": "an independent copy of the contact versions: a Parquet folder, or table:NAME"
    },
    "--checks": {
        "nargs": "+",
        "choices": CHECKS,
        "metavar": "CHECK",
        "help": "only these of: %(choices)s",
    },
    "--source": {
        "required": True,
        "help": "the feed's Parquet folder, or table:NAME for a catalog table",
    },
    "--landing": {
        "required": True,
        "help": "the folder that the feed's JSON-lines files land in",
    },
    "--folder": {
        "required": True,
        "help": "the preprocessed, day-partitioned Parquet folder",
    },
    "--table": {"required": True, "help": "the catalog table over that folder"},
    "--snapshot": {
        "required": True,
        "help": "a folder with one <table>.parquet for each table",
    },
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the target and staging tables",
    },
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "their catalog database (%(default)s)",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder, in place of showing the first"
    },
    "--recreate": {
        "nargs": "+",
        "choices": TARGETS,
        "help": "drop these targets first",
    },
    "--initial-load": {
        **_BOOL_ARG,
        "help": "read the whole history in place of the recent partitions",
    },
    "--reread": {**_BOOL_ARG, "help": "also read files that the target has had"},
    "--latest-only": {
        **_BOOL_ARG,
        "help": "stage one row per contact in place of one per version",
    },
    "--keep-versions": {
        **_BOOL_ARG,
        "help": "append every version, and never update a row",
    },
    "--staging-only": {
        **_BOOL_ARG,
        "help": "a dry run: fill staging and skip the merge",
    },
    "--detailed-metrics": {
        **_BOOL_ARG,
        "help": "log rows read, without an id and duplicated",
    },
    "--sample-logging": {
        **_BOOL_ARG,
        "help": "log ten staged rows, without conversation content",
    },
    "--repair-encoding": {
        **_BOOL_ARG,
        "help": "replace invalid bytes in place of setting their lines aside",
    },
    "--debug-contact-id": {
        "metavar": "ID",
        "help": "log how this contact fares at each stage",
    },
    "--contact-id": {"metavar": "ID", "help": "the contact that trace_contact follows"},
    "--scored-from": {
        **_DATETIME_ARG,
        "help": "the local time from which abandonment_model scores contacts",
    },
    "--mode": {
        "choices": EVALUATION_MODES,
        "help": "what a staged evaluation does to a stored one",
    },
    "--run-time": {
        **_DATETIME_ARG,
        "help": "run as of this time in place of now; UTC unless it has a zone",
    },
    "--first-hour": {
        **_DATETIME_ARG,
        "required": True,
        "help": "the first hour to load again",
    },
    "--hours": {**_INT_ARG, "help": "how many hours to load again"},
    "--lookback-hours": {
        **_INT_ARG,
        "help": "how many hours before the run's own to look at",
    },
    "--lookback-days": {
        **_INT_ARG,
        "help": "how many days before the run's own to look at",
    },
    "--files-per-batch": {**_INT_ARG, "help": "the most files to take at a time"},
    "--paths-logged": {
        **_INT_ARG,
        "help": "log up to this many files read, and as many undated ones",
    },
    "--excluded-years": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "pass over these year folders",
    },
    "--every": {
        "type": minutes,
        "metavar": "MINUTES",
        "help": "keep running, looking for new files this often",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if its data quality checks fail; other errors propagate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dialhouse").setLevel(logging.INFO)
    job = options.pop("job")
    command = options.pop("command")
    try:
        job(build_session(f"dialhouse {command}"), **options)
    except ChecksFailed as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dialhouse", description="Contact-centre loads, checks and reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Callable, options: str) -> None:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])

    def add_target_command(
        name: str, job: Callable, layout: TableLayout, options: str = ""
    ) -> None:
        def run_job(
            spark: SparkSession,
            warehouse: str,
            database: str,
            target: str = layout.name,
            **kwargs,
        ) -> None:
            sources = {
                key: _resolve_source(spark, kwargs[key])
                for key in ("source", "history")
                if key in kwargs
            }
            job(
                target=Warehouse(spark, warehouse, database).table(target),
                **kwargs | sources,
            )

        run_job.__doc__ = job.__doc__
        add_command(name, run_job, f"--warehouse --database --target {options}")

    def add_load_command(
        name: str, job: Callable, layout: TableLayout, options: str
    ) -> None:
        add_target_command(name, job, layout, f"--source {options}")

    add_command("create-tables", _create_tables, "--warehouse --database --recreate")
    add_command("create-target", _create_target, "name --like --warehouse --database")
    file_options = "feed --landing --folder --excluded-years --repair-encoding"
    add_command(
        "preprocess",
        _preprocess,
        f"{file_options} --initial-load --run-time --paths-logged",
    )
    add_command("stream-landing", _stream_landing, f"{file_options} --every")
    add_command("discover", discover_partitions, "--folder --table")
    add_command(
        "chain",
        _chain,
        f"{file_options} --table --warehouse --database --target --initial-load --run-time",
    )
    batch_options = "--initial-load --reread --run-time"
    contact_options = "--lookback-hours --latest-only --keep-versions --staging-only --debug-contact-id"
    analytics_options = "--lookback-days --detailed-metrics --sample-logging"
    add_load_command(
        "load-contacts",
        load_contacts,
        contacts.TARGET,
        f"{batch_options} {contact_options}",
    )
    add_load_command(
        "load-evaluations",
        load_evaluations,
        evaluations.TARGET,
        f"{batch_options} --lookback-days --mode",
    )
    add_load_command(
        "load-analytics",
        load_analytics,
        analytics.TARGET,
        f"{batch_options} {analytics_options}",
    )
    add_load_command(
        "backfill-contacts",
        backfill_contacts,
        contacts.TARGET,
        "--first-hour --hours --run-time",
    )
    add_load_command(
        "stream-contacts",
        stream_contacts,
        contacts.TARGET,
        "--keep-versions --files-per-batch --every",
    )
    add_load_command(
        "stream-evaluations",
        stream_evaluations,
        evaluations.TARGET,
        "--files-per-batch --every",
    )
    add_load_command(
        "stream-analytics",
        stream_analytics,
        analytics.TARGET,
        "--files-per-batch --every",
    )
    add_command(
        "stream-metrics",
        _stream_metrics,
        "--source --warehouse --database --files-per-batch --every",
    )
    add_target_command("verify-contacts", _verify_contacts, contacts.TARGET, "--source")
    add_target_command(
        "check-contacts",
        _check_contacts,
        contacts.TARGET,
        "--checks --history --run-time --output",
    )
    add_target_command("add-hierarchy-columns", add_hierarchy_columns, contacts.TARGET)
    add_target_command("repair-contacts", repair_contacts, contacts.TARGET)
    add_command("compact", _compact, "name --warehouse --database")
    add_command("superseded-files", _superseded_files, "name --warehouse --database")
    add_command("audit-landing", _audit_landing, "feed audit --landing --output")
    add_command(
        "query",
        _query,
        "query --snapshot --output --run-time --contact-id --scored-from",
    )
    return parser


def _create_tables(
    spark: SparkSession, warehouse: str, database: str, **options
) -> None:
    """Create the three targets and their staging tables unless they exist."""
    create_tables(Warehouse(spark, warehouse, database), **options)


def _create_target(
    spark: SparkSession, name: str, like: str, warehouse: str, database: str
) -> None:
    """Create one more target and its staging table, for example to keep every version of each contact."""
    create_target(
        Warehouse(spark, warehouse, database), replace(TARGETS[like], name=name)
    )


def _stream_landing(
    spark: SparkSession, feed: str, landing: str, folder: str, **options
) -> None:
    """Preprocess a feed's files as they arrive, regardless of partition date."""
    stream_landing(
        FILE_FEEDS[feed].FILES, LandingFolder(spark, landing), folder, **options
    )


def _preprocess(
    spark: SparkSession, feed: str, landing: str, folder: str, **options
) -> None:
    """Convert a feed's new JSON Lines files to day-partitioned Parquet."""
    preprocess(FILE_FEEDS[feed].FILES, LandingFolder(spark, landing), folder, **options)


def _chain(
    spark: SparkSession,
    feed: str,
    landing: str,
    folder: str,
    table: str,
    warehouse: str,
    database: str,
    **options,
) -> None:
    """Preprocess a feed's new files, register their partitions and load them."""
    target = Warehouse(spark, warehouse, database).table(
        options.pop("target", FILE_FEEDS[feed].TARGET.name)
    )
    run_chain(
        FILE_FEEDS[feed].FILES,
        LandingFolder(spark, landing),
        folder,
        table,
        target,
        **options,
    )


def _stream_metrics(
    spark: SparkSession, source: str, warehouse: str, database: str, **options
) -> None:
    """Stream hourly volume and data quality metrics for the contact feed."""
    if source.startswith("table:"):
        raise SystemExit("stream-metrics follows a folder, not a catalog table")
    stream_hourly_metrics(
        FeedFolder(spark, source), Warehouse(spark, warehouse, database), **options
    )


def _verify_contacts(source: FeedFolder | FeedTable, target: Table) -> None:
    """Run acceptance checks on the contact table against its source."""
    counts_df = count_acceptance_failures(target, *_read_layouts(source))
    failed_checks = [
        f"{name}: {failure_count}"
        for name, failure_count in counts_df.collect()
        if failure_count
    ]
    if failed_checks:
        raise ChecksFailed(", ".join(failed_checks))
    log.info("all checks passed")


def _check_contacts(
    target: Table,
    history: FeedFolder | FeedTable | None = None,
    run_time: datetime | None = None,
    checks: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Show data quality reports and a summary for a live contact table, or write each to its own folder."""
    history_df = history and reduce(DataFrame.unionByName, _read_layouts(history))
    reports = {
        name: materialize(df)
        for name, df in run_checks(target, history_df, run_time, checks).items()
    }
    for name, df in (reports | {"summary": count_findings(target, reports)}).items():
        print(name)
        _write_or_show(df, output and f"{output}/{name}")


def _compact(spark: SparkSession, name: str, warehouse: str, database: str) -> None:
    """Compact a target table's small files."""
    compact(Warehouse(spark, warehouse, database).table(name))


def _superseded_files(
    spark: SparkSession, name: str, warehouse: str, database: str
) -> None:
    """List the files and folders that a target and its staging table no longer use."""
    target = Warehouse(spark, warehouse, database).table(name)
    for file in (*target.superseded(), *target.staging.superseded()):
        print(file)


def _audit_landing(
    spark: SparkSession, feed: str, audit: str, landing: str, output: str | None = None
) -> None:
    """Audit the files and lines in a landing folder."""
    _write_or_show(
        LANDING_AUDITS[audit](
            LandingFolder(spark, landing).read().withColumn("feed", F.lit(feed))
        ),
        output,
    )


def _query(
    spark: SparkSession, query: str, snapshot: str, output: str | None = None, **options
) -> None:
    """Run a check, an audit, a report or a trial load on a snapshot."""
    query_fn = SNAPSHOT_QUERIES[query]
    if unsupported_options := sorted(
        options.keys() - inspect.getfullargspec(query_fn).kwonlyargs
    ):
        raise SystemExit(
            f"{query} does not take --{unsupported_options[0].replace('_', '-')}"
        )
    try:
        _write_or_show(query_fn(spark, snapshot, **options), output)
    finally:
        Warehouse.drop_scratch()


def _resolve_source(spark: SparkSession, source: str) -> FeedFolder | FeedTable:
    table = source.removeprefix("table:")
    return FeedFolder(spark, source) if table == source else FeedTable(spark, table)


def _read_layouts(source: FeedFolder | FeedTable) -> list[DataFrame]:
    if source_dfs := source.layouts():
        return source_dfs
    raise FileNotFoundError(f"{source.path} holds no contact records")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
