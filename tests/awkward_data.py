"""Generate a small edge-case dataset. All of it is synthetic, including the corrupted text."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from epimart.feeds import FLU, HOSPITAL
from tests.support import write_tables

STATES = ["CA", "CA", "CA", "NY", "TX", "CA-000001", "ca", " CA ", "", "-X", None]
STATES += [
    'a,"b"',
    "#x\\",
    "l1\nl2",
    "l1\r\nl2",
    "Ünïcödé",
    "\U0001f600" * 10,
    "Ａ",
    "X" * 11,
]
RAW_STATES = [
    "ca",
    " ca",
    "Ca\u00a0",
    "\tny",
    "tx",
    "il\u3000",
    "na",
    "N/A",
    " null ",
    "",
    None,
]
RAW_STATES += ["éa", 'a,"b"', "x" * 11, "ca-000001"]
RAW_NUMBERS = ["12", "800", "1000", " 7 ", "+3", "-4", "0", "12.0", "12e0", ".5", "5."]
RAW_NUMBERS += ["2.5", "-2.5"]
RAW_NUMBERS += [
    "1.0625",
    "2147483647.4",
    "2147483647.5",
    "-2147483648.5",
    "3000000000",
    "1e999",
]
RAW_NUMBERS += ["NaN", "inf", "12d", "0x10", "1,204", "n/a", "\u00a0", "", None]
RAW_WEEKS = [
    "202448",
    "202448",
    "202501.0",
    " 202518",
    "202553",
    "202053",
    "202601",
    "2.02502e5",
]
RAW_WEEKS += ["202500", "202454", "202448.5", "20244", "bad", "", None]
RAW_DAYS = [
    "2025-01-03T00:00:00.000",
    "2025-01-03T12:00:00.000",
    "2025-01-04",
    " 2025-01-05 10:00",
]
RAW_DAYS += ["2024-02-29\u00a0", "2025-02-29", "2025", "01/04/2025", "2025-1-4"]
RAW_DAYS += ["\u20032025-01-04", "2025-01-04x", None]
PERCENTS = [
    0.0,
    1.005,
    2.5,
    2.5,
    89.99,
    90.0,
    95.5,
    95.5,
    120.0,
    -1.25,
    math.nan,
    math.inf,
    None,
]
COUNTS = [0, 1, 5, 90, 100, 100, -3, 2**31 - 1, None]

FIRST_DAY = date(2024, 12, 20)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the edge-case tables to `output_dir`, using a fixed seed for reproducibility."""
    rng = random.Random(7)
    choice = rng.choice

    def random_ids(count: int) -> list[int]:
        return rng.sample(range(-(2**40), 2**40), count)

    def random_timestamp(start: date, days: int) -> datetime:
        hours = 24 * rng.randrange(days) + choice([0, 6, 23])
        return datetime(start.year, start.month, start.day) + timedelta(hours=hours)

    def make_raw_row(feed) -> dict:
        periods = RAW_WEEKS if feed is FLU else RAW_DAYS
        keys = {feed.raw_state: choice(RAW_STATES), feed.raw_period: choice(periods)}
        return keys | {name: choice(RAW_NUMBERS) for name in feed.raw_measures}

    def make_measures(feed, names) -> dict:
        return {
            name: choice(COUNTS if feed.columns[name] == "int" else PERCENTS)
            for name in names
        }

    def make_json_body() -> str | None:
        entries = [
            make_raw_row(FLU) | {"ili": choice([1.5, 3, None, [1], True])}
            for _ in range(12)
        ]
        valid_body = json.dumps(
            {"epidata": [*entries, None, 7], "result": choice([1, 1.0]), "more": {}}
        )
        error_body = json.dumps(
            {"result": choice([-2, "1", True]), "message": "é", "epidata": entries}
        )
        no_records_body = json.dumps(
            {"result": 1, "epidata": choice([[], None, {"a": 1}, "[{}]"])}
        )
        return choice(
            [valid_body] * 8
            + [
                error_body,
                no_records_body,
                valid_body[:-9],
                valid_body + "x",
                f"[{valid_body}]",
                "",
                None,
            ]
        )

    def make_csv_body() -> str | None:
        columns = [*HOSPITAL.raw_columns, "remark"]
        header = rng.sample(columns, choice([8, 8, 8, 7, 5]))
        lines = [header]
        for _ in range(choice([0, 15, 15, 15])):
            row = make_raw_row(HOSPITAL) | {
                "remark": 'a "long", one' * choice([1, 2000])
            }
            fields = [row[name] for name in header][: choice([9, 9, 9, 3])]
            lines += [fields + choice([[], [], ["surplus"]]), []]
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=choice(["\n", "\r\n"])
        ).writerows(lines)
        return choice(
            [buffer.getvalue()] * 8 + ["\ufeff" + buffer.getvalue(), "\n\r\n", "", None]
        )

    def make_responses(id_column: str, make_body, days: int) -> list[dict]:
        return [
            {
                id_column: response_id,
                "fetched_at": random_timestamp(
                    date(2025, 5, 6) + timedelta(2 - days), days
                ),
                "http_status": choice([200] * 8 + [304, 400]),
                "body": make_body(),
            }
            for response_id in random_ids(40)
        ]

    days = [FIRST_DAY + timedelta(offset) for offset in [*range(25), 30, 42, 43, 80]]
    weeks = [
        date(2024, 9, 21) + timedelta(7 * offset) for offset in [*range(18), 21, 52, 53]
    ]
    weeks.append(date(2024, 12, 25))
    stored_days = sorted({*days[::2], *weeks[::2]})
    stored_states = [
        *dict.fromkeys(state for state in STATES[::2] if state is not None),
        "GONE",
    ]
    location_ids = [2**33 + 5 * n for n in range(len(stored_states))]

    def make_reports(feed, dates: list[date], count: int) -> list[dict]:
        return [
            {
                "row_id": row_id,
                "state": choice(STATES),
                feed.date: choice([*dates, None]),
                "epiweek": choice([202451, 202452, 202501, None]),
                "received_at": random_timestamp(FIRST_DAY, 40),
                **make_measures(feed, feed.measures),
            }
            for row_id in random_ids(count)
        ]

    def make_facts(feed) -> list[dict]:
        rows = [
            {
                feed.fact_id: fact_id,
                "date_id": choice(
                    [*(int(f"{day:%Y%m%d}") for day in stored_days), 20241221, None]
                ),
                "location_id": choice([*location_ids, location_ids[-1] + 1, None]),
                "source_id": choice([2, 2, 2, 4, 4, 4, 9, 3, None]),
                **make_measures(feed, feed.fact_measures),
            }
            for fact_id in random_ids(300)
        ]
        return rows + rows[:20]

    files = [
        ("a.csv", 5),
        ("c.csv", 9),
        ("b.csv", 9),
        ("empty.csv", 7),
        ("z.csv.tmp", 20),
    ]
    snapshots = [
        {
            "snapshot_id": first_id + n,
            "feed": feed.code,
            "file_path": f"raw/{feed.code}/{name}",
            "run_date": date(2025, 1, 10 - n),
            "modified_at": datetime(2025, 1, day),
        }
        for feed, first_id in ((FLU, 10), (HOSPITAL, 20))
        for n, (name, day) in enumerate(files)
    ]

    def make_raw_table(feed, snapshot_ids: list[int]) -> list[dict]:
        return [
            {"row_id": n, "snapshot_id": choice(snapshot_ids), **make_raw_row(feed)}
            for n in random_ids(800)
        ]

    return write_tables(
        output_dir,
        cdc_payloads=make_responses("payload_id", make_json_body, days=2),
        hhs_downloads=make_responses("download_id", make_csv_body, days=1),
        raw_snapshots=snapshots,
        raw_cdc=make_raw_table(FLU, [10, 11, 12, 14, 99]),
        raw_hhs=make_raw_table(HOSPITAL, [20, 21, 22, 24, 10]),
        flu_reports=make_reports(FLU, weeks, 500),
        hospital_reports=make_reports(HOSPITAL, days, 900),
        dim_source=[
            {"source_id": 4, "source_code": "cdc_fluview", "source_name": "Weekly"},
            {"source_id": 2, "source_code": "hhs_hospital", "source_name": "Daily"},
            {"source_id": 9, "source_code": "pilot", "source_name": "Pilot"},
        ],
        dim_location=[
            {"location_id": location_id, "state_code": state}
            for location_id, state in zip(location_ids, stored_states)
        ],
        dim_date=[
            {
                "date_id": int(f"{day:%Y%m%d}"),
                "full_date": day,
                "epiweek": choice([202450, None]),
                "year": choice([day.year] * 5 + [None]),
                "month": choice([day.month] * 5 + [None]),
            }
            for day in stored_days
        ],
        fact_flu_weekly=make_facts(FLU),
        fact_hospital_daily=make_facts(HOSPITAL),
    )
