"""Scheduler entry point for the daily refresh: five resumable stages with retries and a run log."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from time import sleep

from epimart.errors import JobError
from epimart.feeds import FLU, HOSPITAL
from epimart.functions.dates import WeekCalendar
from epimart.ingest.extracts import Selection
from epimart.ingest.landing import list_run_dates
from epimart.lake import Lake
from epimart.plans.refresh import RefreshPipeline
from epimart.plans.run_log import ATTEMPT, ENDED, STARTED, RunLog
from epimart.sources.archive import Snapshot
from epimart.sources.tables import read_responses
from epimart.warehouse.catalog import Warehouse
from epimart.warehouse.load import count_table_rows

log = logging.getLogger(__name__)

INGEST_STAGES = {"ingest_weekly": FLU, "ingest_daily": HOSPITAL}
STAGES = (*INGEST_STAGES, "curate", "load", "validate")

DEFAULT_RETRIES = 2
DEFAULT_RETRY_DELAY = timedelta(minutes=10)

_COUNTED_TABLES = {
    "locations": "dim_location",
    "dates": "dim_date",
    "flu_facts": FLU.fact_table,
    "hospital_facts": HOSPITAL.fact_table,
}


@dataclass
class DailyRefreshRunner:
    """Runner that loads the responses landed in `data_dir` into a lake and its warehouse."""

    lake: Lake
    warehouse: Warehouse
    data_dir: str
    retries: int = DEFAULT_RETRIES
    retry_delay: timedelta = DEFAULT_RETRY_DELAY
    calendar: WeekCalendar = WeekCalendar.ISO
    selection: Selection = Selection()

    def __post_init__(self) -> None:
        self.run_log = RunLog(self.lake)

    def run_all(self) -> None:
        """Process run dates in order, skipping runs that have ended or been superseded."""
        latest_run_date = max(self.run_log.dates(), default=date.min)
        for run_date in list_run_dates(
            read_responses(self.lake.spark, self.data_dir).values()
        ):
            if run_date > latest_run_date or (
                run_date == latest_run_date and not self._ending(run_date)
            ):
                self.run(run_date)

    def run(self, run_date: date) -> bool:
        """Execute a run's remaining stages and return whether the run succeeded.

        A run superseded by a later one is rejected, as it would restore an older extract.
        """
        if self._ending(run_date).get("succeeded"):
            return True
        if any(logged_date > run_date for logged_date in self.run_log.dates()):
            raise JobError(f"a run later than {run_date} has already started")

        self.warehouse.create_tables()
        entries = self.run_log.notes(run_date) or [
            self.run_log.record(run_date, STARTED)
        ]
        completed_stages = {
            entry["stage"]: entry for entry in entries if _is_successful_attempt(entry)
        }
        last_entry = entries[-1]
        for stage in STAGES:
            if stage not in completed_stages:
                last_entry = self._with_retries(
                    run_date, stage, completed_stages, last_entry
                )
                if not _is_successful_attempt(last_entry):
                    break
                completed_stages[stage] = last_entry

        succeeded = len(completed_stages) == len(STAGES)
        self.run_log.record(
            run_date, ENDED, succeeded=succeeded, **self._warehouse_size()
        )
        return succeeded

    def run_stage(
        self,
        run_date: date,
        stage: str,
        stamp: str,
        completed_stages: Mapping[str, dict],
    ) -> None:
        """Run one stage without retries. `completed_stages` maps earlier stages to log entries."""
        pipeline = RefreshPipeline(
            self.lake,
            self.data_dir,
            run_date,
            calendar=self.calendar,
            selection=self.selection,
        )
        if feed := INGEST_STAGES.get(stage):
            pipeline.ingest(feed, stamp)
        elif stage == "curate":
            timestamps = {
                feed: completed_stages[name]["stamp"]
                for name, feed in INGEST_STAGES.items()
            }
            pipeline.curate(
                {feed: Snapshot(run_date, timestamps[feed]) for feed in timestamps}
            )
        elif stage == "load":
            pipeline.load(self.warehouse)
        else:
            pipeline.validate()

    def _with_retries(
        self,
        run_date: date,
        stage: str,
        completed_stages: Mapping[str, dict],
        last_entry: dict,
    ) -> dict:
        for attempt in range(self.retries + 1):
            if attempt:
                sleep(self.retry_delay.total_seconds())
            # Take the timestamp from the run log. A retry gets a new one and picks up newly landed
            # responses; rerunning an unlogged attempt reuses it, which keeps archiving idempotent.
            stamp, error = last_entry["at"], None
            try:
                self.run_stage(run_date, stage, stamp, completed_stages)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                log.warning("%s of %s failed: %s", stage, run_date, error)
            outcome = {"stage": stage, "stamp": stamp, "error": error}
            last_entry = self.run_log.record(run_date, ATTEMPT, **outcome)
            if error is None:
                break
        return last_entry

    def _ending(self, run_date: date) -> dict:
        entries = self.run_log.notes(run_date)
        return entries[-1] if entries and entries[-1]["event"] == ENDED else {}

    def _warehouse_size(self) -> dict[str, int]:
        tables = {
            label: self.warehouse.table(name) for label, name in _COUNTED_TABLES.items()
        }
        return dict(count_table_rows(tables).collect())


def _is_successful_attempt(entry: dict) -> bool:
    return entry["event"] == ATTEMPT and entry["error"] is None
