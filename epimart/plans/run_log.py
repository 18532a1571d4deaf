"""Durable, append-only log of the daily runs, with one small JSON file per event."""

from datetime import date

from pyspark.sql import DataFrame

from epimart.ingest.landing import new_snapshot_timestamp
from epimart.lake import Lake
from epimart.operators.latest import keep_latest
from epimart.schemas import to_ddl
from epimart.sources.files import HadoopFolder

STARTED = "started"
ATTEMPT = "attempt"
ENDED = "ended"

SUMMARY_COLUMNS = {
    "run_date": "date",
    "succeeded": "boolean",
    "locations": "bigint",
    "dates": "bigint",
    "flu_facts": "bigint",
    "hospital_facts": "bigint",
}


class RunLog:
    """Log entries stored at `runs/<run date>/<number>-<event>.json` in a lake."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._folder = HadoopFolder(lake.spark, lake / "runs")

    def dates(self) -> list[date]:
        """Return the dates of all started runs, oldest first."""
        return [
            date.fromisoformat(name) for name in self._folder.matching("????-??-??")
        ]

    def notes(self, run_date: date) -> list[dict]:
        """Return a run's log entries in the order they were written."""
        return [self._folder.read_note(name) for name in self._names(run_date)]

    def record(self, run_date: date, event: str, **details: object) -> dict:
        """Append an entry to a run's log, with the current timestamp as `at`, and return it."""
        sequence_number = len(self._names(run_date)) + 1
        entry = {
            "run_date": str(run_date),
            "number": sequence_number,
            "event": event,
            "at": new_snapshot_timestamp(),
        }
        entry.update(details)
        self._folder.write_note(f"{run_date}/{sequence_number:05d}-{event}.json", entry)
        return entry

    def summaries(self) -> DataFrame:
        """Return each run's latest final status, with the warehouse row counts at that time."""
        paths = [
            self._folder / name for name in self._folder.matching(f"*/*-{ENDED}.json")
        ]
        end_events_df = self._spark.read.json(
            paths, to_ddl({**SUMMARY_COLUMNS, "number": "int"})
        )
        return keep_latest(end_events_df, ["run_date"], ["number"]).drop("number")

    def _names(self, run_date: date) -> list[str]:
        return self._folder.matching(f"{run_date}/*.json")
