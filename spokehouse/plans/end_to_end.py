"""End-to-end pipeline from a landing folder to ranked station measures."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.rankings import station_measures
from spokehouse.plans.cleaning import NO_VALID_FILES, clean_delivery
from spokehouse.plans.dashboards import read_warehouse
from spokehouse.plans.loading import reload_warehouse
from spokehouse.sources.commit_log import CommitLog
from spokehouse.sources.csv_export import CsvExport
from spokehouse.sources.landing import Delivery, FileValidationResult, list_csv_files
from spokehouse.sources.table_store import TableStore, publish_tables
from spokehouse.sources.tables import create_empty_table
from spokehouse.sources.typed_records import REJECTED

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "station_name STRING, total_rides BIGINT, avg_duration_min DOUBLE, member_share DOUBLE, rank_desc INT"


class StageValidationError(Exception):
    """Raised when a stage's input is invalid. Retrying will not help until the input changes."""


@dataclass(frozen=True)
class PipelineResult:
    """Result of a pipeline run: the report (empty if a stage failed) and the stages executed."""

    report: DataFrame
    stages_run: list[str]
    failed_stage: str | None = None
    reason: str | None = None


class _PipelineStages:
    """The four pipeline stages. Each takes the previous stage's output metadata and returns its own."""

    def __init__(
        self, spark: SparkSession, input_folder: str, target: str, database: str | None
    ):
        self._spark = spark
        self._database = database
        self._export_folder = f"{target}/export"
        self._warehouse = TableStore(spark, f"{target}/warehouse")
        self.reports = TableStore(spark, f"{target}/reports")
        self.files = list_csv_files(spark, input_folder)

    def in_order(self) -> dict[str, Callable[[dict], dict]]:
        return {
            "validate": self._validate,
            "clean": self._clean,
            "load": self._load,
            "report": self._report,
        }

    def _validate(self, _: dict) -> dict:
        delivery = Delivery(self._spark, self.files)
        if not delivery.valid:
            raise StageValidationError(NO_VALID_FILES)
        return {"checks": [astuple(check) for check in delivery.checks]}

    def _clean(self, validate_output: dict) -> dict:
        delivery = Delivery(
            self._spark,
            self.files,
            [FileValidationResult(*check) for check in validate_output["checks"]],
        )
        run = clean_delivery(delivery, self._export_folder)
        if run.export is None:
            raise StageValidationError(run.report.status)
        return {"export": run.export.folder}

    def _load(self, clean_output: dict) -> dict:
        load_results = reload_warehouse(
            CsvExport(self._spark, clean_output["export"]),
            self._warehouse,
            self._database,
        )
        rejected_files = [
            result.file_path for result in load_results if result.status == REJECTED
        ]
        if rejected_files:
            raise StageValidationError(
                f"{len(rejected_files)} files did not load, among them {rejected_files[0]}"
            )
        return {"files": len(load_results)}

    def _report(self, _: dict) -> dict:
        star = read_warehouse(self._warehouse)
        measures = station_measures(star.trips, star.stations, star.members)
        publish_tables(self.reports, {"station_measures": measures}, self._database)
        return {}


def run_pipeline(
    spark: SparkSession, input_folder: str, target: str, database: str | None = None
) -> PipelineResult:
    """Run the validate, clean, load and report stages, checkpointing each in ``<target>/progress``.

    A rerun resumes from the first incomplete stage, or starts over if the input files have changed.
    If a stage fails, the failure is recorded and the remaining stages are skipped.
    """
    stages = _PipelineStages(spark, input_folder, target, database)
    progress_log = CommitLog(spark, f"{target}/progress")
    delivery_hash = hashlib.sha256(repr(stages.files).encode()).hexdigest()
    checkpoint = progress_log.current()
    finished = (
        checkpoint["finished"] if checkpoint.get("delivery") == delivery_hash else {}
    )

    stages_run, previous_output = [], {}
    for name, run_stage in stages.in_order().items():
        if name not in finished:
            stages_run.append(name)
            try:
                finished[name] = run_stage(previous_output)
            except Exception as exc:
                is_validation_error = isinstance(exc, StageValidationError)
                reason = (
                    str(exc) if is_validation_error else f"{type(exc).__name__}: {exc}"
                )
                logger.error("Stage %s failed: %s", name, reason)
                progress_log.commit(
                    {
                        "delivery": delivery_hash,
                        "finished": finished,
                        "failed": name,
                        "reason": reason,
                    }
                )
                if not is_validation_error:
                    raise
                return PipelineResult(
                    create_empty_table(spark, _REPORT_SCHEMA), stages_run, name, reason
                )
            progress_log.commit({"delivery": delivery_hash, "finished": finished})
        previous_output = finished[name]
    return PipelineResult(stages.reports.read("station_measures"), stages_run)
