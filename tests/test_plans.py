"""Test the refresh pipeline and daily runner with feed failures, retries and interruptions."""

from datetime import date, datetime, timedelta

import pytest

from epimart.errors import JobError, MissingInputError
from epimart.feeds import FEEDS, FLU, HOSPITAL
from epimart.plans import daily
from epimart.plans.daily import STAGES, DailyRefreshRunner
from epimart.plans.refresh import RefreshPipeline
from epimart.warehouse.catalog import Warehouse
from tests.support import (
    make_flu_body,
    make_hospital_body,
    collect_sorted_rows,
    write_tables,
)

MAY = {day: date(2025, 5, day) for day in range(1, 4)}


def write_landed_runs(data_dir, *runs):
    """Write landing tables with one run per (weekly body, daily body) pair, starting on May 1."""
    tables = {
        feed.landed_table: [
            {
                "fetched_at": datetime(2025, 5, day, 23, 59, 59, 999_999),
                "body": bodies[feed_index],
            }
            for day, bodies in enumerate(runs, start=1)
        ]
        for feed_index, feed in enumerate(FEEDS)
    }
    return write_tables(data_dir, **tables)


def get_stage_attempts(runner, run_date):
    log_entries = runner.run_log.notes(run_date)
    return [
        (entry["stage"], entry["error"] is None)
        for entry in log_entries
        if "stage" in entry
    ]


def test_strict_refresh_stops_at_first_failed_stage(lake, tmp_path):
    data_dir = write_landed_runs(tmp_path, (make_flu_body(("ca", 202501, 1)), ""))
    with pytest.raises(MissingInputError, match="hhs"):
        RefreshPipeline(lake, data_dir, MAY[1]).to_files()
    assert lake.curated(FLU).path() is None


def test_failed_stage_retries_after_ten_minutes_and_reads_late_arriving_data(
    lake, warehouse, tmp_path, monkeypatch
):
    flu_body = make_flu_body(("ca", 202501, 1))
    delays = []

    def fake_sleep(seconds):
        delays.append(seconds)
        if len(delays) == 2:
            write_landed_runs(
                tmp_path, (flu_body, make_hospital_body("CA,2025-01-04,10,5"))
            )

    monkeypatch.setattr(daily, "sleep", fake_sleep)
    runner = DailyRefreshRunner(
        lake, warehouse, write_landed_runs(tmp_path, (flu_body, ""))
    )
    assert runner.run(MAY[1])
    assert runner.run(MAY[1])
    assert delays == [600, 600]
    assert get_stage_attempts(runner, MAY[1]) == [
        ("ingest_weekly", True),
        ("ingest_daily", False),
        ("ingest_daily", False),
        *((stage, True) for stage in STAGES[1:]),
    ]


def test_resuming_after_interruption_at_any_stage_is_idempotent(lake, tmp_path):
    data_dir = write_landed_runs(
        tmp_path,
        (
            make_flu_body(("ca", 202501, 1), ("ny", 202501, 2)),
            make_hospital_body("CA,2025-01-03,10,5"),
        ),
        (
            make_flu_body(("wa", 202502, 1)),
            make_hospital_body("STATE TOO LONG,2025-01-05,10,5"),
        ),
        (
            make_flu_body(("tx", 202501, 3)),
            make_hospital_body("CA,2025-01-06,10,9", "CA,2025-01-06,10,7"),
        ),
    )
    executed_stages = []

    class InterruptingRunner(DailyRefreshRunner):
        """Interrupt each stage the first time it completes, before its completion is logged."""

        def run_stage(self, run_date, stage, stamp, finished):
            super().run_stage(run_date, stage, stamp, finished)
            executed_stages.append((run_date, stage))
            if executed_stages.count((run_date, stage)) == 1:
                raise KeyboardInterrupt

    while True:
        runner = InterruptingRunner(
            lake, Warehouse.trial(lake), data_dir, retry_delay=timedelta(0)
        )
        try:
            runner.run_all()
            break
        except KeyboardInterrupt:
            continue

    assert collect_sorted_rows(runner.run_log.summaries()) == [
        (MAY[1], True, 2, 2, 2, 1),
        (MAY[2], False, 2, 2, 2, 1),
        (MAY[3], True, 3, 3, 1, 1),
    ]
    assert {executed_stages.count(stage) for stage in executed_stages} == {2}
    assert get_stage_attempts(runner, MAY[2])[3:] == [("load", False)] * 3
    assert collect_sorted_rows(
        Warehouse.trial(lake).open().view(HOSPITAL), "bed_utilization_pct"
    ) == [(70.0,)]
    for feed in FEEDS:
        assert [snapshot.run_date for snapshot in lake.archive(feed).snapshots()] == [
            *MAY.values()
        ]
    with pytest.raises(JobError, match="later"):
        runner.run(MAY[2])
