"""End-to-end batch pipeline: raw CSV files, cleaned plays, warehouse, audit and chart datasets."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from playledger.concurrency import run_concurrently
from playledger.plans import audit
from playledger.plans.cleaning import clean_exports, get_cleaned_table
from playledger.plans.reporting import build_chart_datasets, write_datasets
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse
from playledger.schemas import DOUBLE, INT, LONG, build_schema
from playledger.sources import files
from playledger.sources.exports import Dialect
from playledger.sources.stored import StoredTable

AUDIT, CHARTS = "audit", "charts"

# Stages in execution order, each named after its output.
STAGES = (audit.CLEANED, FACT, TIME_COUNTS, ALBUM_SUMMARY, AUDIT, CHARTS)

_AUDIT_REPORT_SCHEMA = build_schema(
    year=INT,
    month=INT,
    fact_rows=LONG,
    detail_calculated_minutes=DOUBLE,
    snapshot_recorded_minutes=DOUBLE,
)

log = logging.getLogger(__name__)


class WorkflowHalted(RuntimeError):
    """Raised on a requested early stop. Treated as a failure because the output is incomplete."""


@dataclass(frozen=True)
class Workflow:
    """Builds tables and reports under ``output_root`` from the exports at ``raw_path``."""

    spark: SparkSession
    raw_path: str
    output_root: str
    namespace: str | None = None
    dialect: Dialect = Dialect.QUOTED

    @property
    def cleaned(self) -> StoredTable:
        """The cleaned plays table."""
        return get_cleaned_table(self.spark, f"{self.output_root}/cleaned")

    @property
    def warehouse(self) -> Warehouse:
        """The fact table and its summary tables."""
        return Warehouse(self.spark, f"{self.output_root}/warehouse", self.namespace)

    @property
    def audit_report(self) -> StoredTable:
        """Monthly play counts and minutes from the last successful audit."""
        return StoredTable(
            self.spark, f"{self.output_root}/audit", _AUDIT_REPORT_SCHEMA
        )

    @property
    def charts_folder(self) -> str:
        """Output directory for the eight chart datasets, with a subdirectory named after each."""
        return f"{self.output_root}/charts"

    def run(self, resume: bool = False, halt_after: str | None = None) -> DataFrame:
        """Run the stages in order, stopping at the first error, and return the audit report.

        Each stage overwrites its output and is recorded in a journal on completion. With
        ``resume``, completed stages are skipped, unless a raw file has been added, removed or
        modified since they ran.
        ``halt_after`` names a stage after which to raise :class:`WorkflowHalted`, so that its
        output can be inspected before the run is resumed.
        """
        if halt_after is not None and halt_after not in STAGES:
            raise ValueError(
                f"unknown stage {halt_after!r}; the stages are {', '.join(STAGES)}"
            )
        for output_path in (
            self.warehouse.root,
            self.audit_report.path,
            self.charts_folder,
        ):
            files.require_outside(self.spark, self.raw_path, output_path)
        journal = self._open_journal(resume)
        self.warehouse.attach()
        actions = self._actions()
        for stage in STAGES:
            if stage not in journal["finished"]:
                log.info("run %d: starting stage %s", journal["run"], stage)
                actions[stage]()
                journal["finished"][stage] = journal["run"]
                files.write_json_record(self.spark, self._journal_path, journal)
            if stage == halt_after:
                raise WorkflowHalted(
                    f"halted after stage {stage}; resume to finish the run"
                )
        return self.audit_report.read()

    def finished_stages(self) -> dict[str, int]:
        """Map each completed stage to the number of the run that wrote its output."""
        journal = files.read_json_record(self.spark, self._journal_path)
        return journal["finished"] if journal else {}

    def layer_status(self) -> DataFrame:
        """Return the play count of each stored layer and the run that wrote it."""
        finished = self.finished_stages()
        run_by_stage = map_from_arrays(
            lit(list(finished)), lit(list(finished.values()))
        )
        layers = audit.count_layers(self.cleaned.read(), self.warehouse)
        return layers.select(
            "layer", "play_count", run_by_stage[col("layer")].alias("written_in_run")
        )

    def _actions(self) -> dict[str, Callable[[], None]]:
        return {
            audit.CLEANED: self._clean,
            FACT: self._load_facts,
            TIME_COUNTS: self.warehouse.summarise_hours,
            ALBUM_SUMMARY: self.warehouse.summarise_albums,
            AUDIT: self._audit,
            CHARTS: self._write_charts,
        }

    def _clean(self) -> None:
        clean_exports(self.spark, self.raw_path, self.cleaned.path, self.dialect)

    def _load_facts(self) -> None:
        self.warehouse.load_facts(self.cleaned.read())

    def _audit(self) -> None:
        checks = [
            partial(audit.reconcile_warehouse, self.warehouse),
            partial(audit.audit_layers, self.cleaned.read(), self.warehouse),
        ]
        monthly_audit, layer_audit = run_concurrently(self.spark, checks)
        layer_audit.require_pass()
        self.audit_report.replace(
            audit.build_minutes_report(monthly_audit.require_pass())
        )

    def _write_charts(self) -> None:
        write_datasets(
            self.spark, build_chart_datasets(self.warehouse), self.charts_folder
        )

    def _open_journal(self, resume: bool) -> dict:
        """Initialise the run's journal and write it up front to clear any stale success state."""
        fingerprint = files.listing_fingerprint(self.spark, self.raw_path)
        source = {
            "path": self.raw_path,
            "dialect": self.dialect.value,
            "files": fingerprint,
        }
        journal = {"run": 1, "source": source, "finished": {}}
        if previous_journal := files.read_json_record(self.spark, self._journal_path):
            journal["run"] = previous_journal["run"] + 1
            if resume and previous_journal["source"] == source:
                journal["finished"] = previous_journal["finished"]
        files.write_json_record(self.spark, self._journal_path, journal)
        return journal

    @property
    def _journal_path(self) -> str:
        return f"{self.output_root}/journal.json"
