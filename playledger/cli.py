"""Command-line interface with one subcommand per job. Exits non-zero if a job or audit fails."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.deliveries.corrections import (
    CorrectedAlbumSummary,
    IncompleteDeliveryError,
)
from playledger.deliveries.loading import load_delivery
from playledger.operators.plays import build_fact_plays
from playledger.plans import audit, cleaning
from playledger.plans.reporting import publish_reports
from playledger.plans.warehouse import FACT, Warehouse
from playledger.plans.workflow import STAGES, Workflow, WorkflowHalted
from playledger.quality.lines import file_outcomes, quarantine
from playledger.registry import get_all_queries
from playledger.session import build_session
from playledger.sources.exports import Dialect, read_exports, read_lines
from playledger.sources.files import require_outside
from playledger.sources.stored import store
from playledger.streaming.counters import (
    HourlyTotals,
    LiveChart,
    ReleaseWeeks,
    TrendingArtists,
)
from playledger.streaming.intake import (
    ExportsToFact,
    PlayDeduplicator,
    IngestionMonitor,
)
from playledger.streaming.job import PERIODS, PeriodicTableJob
from playledger.streaming.sessions import LiveSessions
from playledger.upkeep.compaction import TARGET_FILE_BYTES, compact

STREAM_JOBS = {
    "exports-to-fact": ExportsToFact,
    "first-sightings": PlayDeduplicator,
    "intake-monitor": IngestionMonitor,
    "hourly-totals": HourlyTotals,
    "live-chart": LiveChart,
    "trending-artists": TrendingArtists,
    "release-weeks": ReleaseWeeks,
    "sessions": LiveSessions,
}

# Supported output formats, with the writer options needed to preserve values.
SAVE_FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Row limit for printed results; saved output is never truncated.
MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Creates a session if ``spark`` is not given."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.name == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    if (
        options.name == "stream"
        and options.job == "release-weeks"
        and not options.albums
    ):
        parser.error("release-weeks needs --albums")
    if options.name == "report" and (options.folder is None) == (
        options.namespace is None
    ):
        parser.error("report needs either the warehouse's folder or --namespace")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    try:
        result = options.command(spark or build_session(options.master), options)
    except (audit.AuditError, IncompleteDeliveryError, WorkflowHalted) as error:
        print(f"playledger: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=120)
    return 0


def _run_workflow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean raw exports, build and audit the warehouse, and write the chart datasets."""
    dialect = Dialect(options.dialect)
    workflow = Workflow(spark, options.raw, options.output, options.namespace, dialect)
    return workflow.run(options.resume, options.halt_after).orderBy("year", "month")


def _run_check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine the malformed lines of raw exports, and count each file's lines by outcome."""
    require_outside(spark, options.raw, options.output)
    lines = read_lines(spark, options.raw)
    quarantine(lines, f"{options.output}/quarantine")
    outcomes = store(file_outcomes(lines), f"{options.output}/file_outcomes")
    return outcomes.orderBy("unusable_lines", ascending=False)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean raw exports and write them as Parquet."""
    cleaning.clean_exports(spark, options.raw, options.output, Dialect(options.dialect))


def _run_clean_text(spark: SparkSession, options: Namespace) -> None:
    """Clean raw exports, splitting on every comma, and write them as comma-separated text."""
    cleaning.clean_exports_as_text(spark, options.raw, options.output)


def _run_build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the fact table and both summaries from cleaned plays."""
    require_outside(spark, options.cleaned, options.warehouse)
    warehouse = Warehouse(spark, options.warehouse, options.namespace)
    if options.text and options.namespace:
        warehouse.build_from_text(options.cleaned, Dialect.PLAIN)
    elif options.text:
        warehouse.build(cleaning.read_staged_text(spark, options.cleaned))
    else:
        warehouse.build(cleaning.get_cleaned_table(spark, options.cleaned).read())
    return warehouse.summary_row_counts()


def _run_deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load raw exports into a warehouse, once per delivery id, and reconcile it."""
    warehouse = Warehouse(spark, options.warehouse, options.namespace)
    warehouse.attach()
    facts = build_fact_plays(read_exports(spark, options.raw, Dialect(options.dialect)))
    load_delivery(warehouse, facts, options.id)
    return audit.reconcile_warehouse(warehouse).require_pass().orderBy("year", "month")


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert new, re-sent and corrected plays, and update their album summary."""
    delivery = spark.read.schema(schemas.PLAY).parquet(options.plays)
    CorrectedAlbumSummary(spark, options.output).apply(delivery, options.id)


def _run_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile a warehouse, given by folder or by namespace, and write the chart datasets."""
    if options.folder is None:
        return publish_reports(
            Warehouse.named(spark, options.namespace), options.output
        )
    return publish_reports(Warehouse(spark, options.folder), options.output)


def _run_compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact small files in each monthly partition of a warehouse's fact table."""
    fact_table = Warehouse(spark, options.warehouse).table(FACT)
    compact(fact_table, options.target_mb << 20)
    return fact_table.file_totals().orderBy("partition")


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job on files arriving in the inbox directory."""
    job_cls, job_kwargs = STREAM_JOBS[options.job], {}
    if issubclass(job_cls, PeriodicTableJob):
        job_kwargs["period"] = options.period
    if job_cls is ReleaseWeeks:
        job_kwargs["albums"] = spark.read.schema(schemas.ALBUM).parquet(options.albums)
    job = job_cls(spark, options.output, **job_kwargs)
    job.start(options.inbox, options.every).awaitTermination()
    return job.read()


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a registered query, and print or save its result."""
    result = get_all_queries()[options.query](spark, options.tables)
    if options.save is None:
        return result
    result.write.save(options.save, options.format, **SAVE_FORMATS[options.format])
    return None


# Argument definitions shared by all subcommands.
_ARGUMENTS = {
    "raw": {"help": "a CSV file, folder or glob"},
    "plays": {"help": "Parquet files of the collector's plays"},
    "cleaned": {"help": "the output of the clean command"},
    "warehouse": {"help": "the warehouse's root folder"},
    "folder": {
        "nargs": "?",
        "help": "the warehouse's root folder, unless --namespace is given",
    },
    "inbox": {"help": "the folder in which files land"},
    "output": {"help": "the folder that the job owns and writes to"},
    "tables": {"help": "the folder of input tables"},
    "job": {"choices": STREAM_JOBS},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "a name from the list command",
    },
    "--dialect": {
        "choices": [dialect.value for dialect in Dialect],
        "default": "quoted",
    },
    "--text": {
        "action": "store_true",
        "help": "the cleaned plays come from clean-text",
    },
    "--namespace": {"help": "the catalog namespace that names the warehouse's tables"},
    "--resume": {
        "action": "store_true",
        "help": "skip the stages that an earlier run finished",
    },
    "--halt-after": {"choices": STAGES, "help": "stop after this stage"},
    "--id": {
        "required": True,
        "help": "names the delivery; one already loaded is skipped",
    },
    "--target-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "a file's size",
    },
    "--every": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "--period": {
        "choices": PERIODS,
        "default": "day",
        "help": "the output's partition size",
    },
    "--albums": {"help": "the catalogue as Parquet, for release-weeks"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new folder",
    },
    "--format": {"choices": SAVE_FORMATS, "default": "parquet"},
}

_COMMANDS: dict[str, tuple[Command, str]] = {
    "workflow": (
        _run_workflow,
        "raw output --dialect --namespace --resume --halt-after",
    ),
    "check": (_run_check, "raw output"),
    "clean": (_clean, "raw output --dialect"),
    "clean-text": (_run_clean_text, "raw output"),
    "build": (_run_build, "cleaned warehouse --text --namespace"),
    "deliver": (_run_deliver, "raw warehouse --id --dialect --namespace"),
    "merge": (_run_merge, "plays output --id"),
    "report": (_run_report, "folder output --namespace"),
    "compact": (_run_compact, "warehouse --target-mb"),
    "stream": (_run_stream, "job inbox output --every --period --albums"),
    "query": (_run_query, "query tables --save --format"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playledger", description="Playback-log jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
