"""Table schemas: column names and Spark SQL types, in storage order."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Maximum length of a location code in the warehouse.
MAX_STATE_LENGTH = 10

# Raw column names of the daily feed's three COVID measures.
RAW_ICU = "staffed_icu_adult_patients_confirmed_and_suspected_covid"
RAW_CONFIRMED = "previous_day_admission_adult_covid_confirmed"
RAW_SUSPECTED = "previous_day_admission_adult_covid_suspected"

ILLNESS_MEASURES = {
    "ili_pct": "double",
    "wili_pct": "double",
    "ili_cases": "int",
    "patient_visits": "int",
}
BED_MEASURES = {
    "inpatient_beds": "int",
    "inpatient_beds_used": "int",
    "bed_utilization_pct": "double",
}
COVID_MEASURES = {
    "icu_covid_patients": "double",
    "covid_admissions": "int",
    "covid_admissions_suspected": "double",
}
DIMENSIONS = ("dim_source", "dim_location", "dim_date")
FACTS = ("fact_flu_weekly", "fact_hospital_daily")
FACT_GRAIN = {"date_id": "bigint", "location_id": "bigint", "source_id": "bigint"}

FLU_WEEKLY = {
    "epiweek": "int",
    "week_ending": "date",
    "state": "string",
    **ILLNESS_MEASURES,
}
HOSPITAL_DAILY = {
    "report_date": "date",
    "state": "string",
    **BED_MEASURES,
    **COVID_MEASURES,
}

_RESPONSE_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "cdc_payloads": {"payload_id": "bigint", **_RESPONSE_COLUMNS},
    "hhs_downloads": {"download_id": "bigint", **_RESPONSE_COLUMNS},
    "raw_snapshots": {
        "snapshot_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "run_date": "date",
        "modified_at": "timestamp_ntz",
    },
    "flu_reports": {"row_id": "bigint", **FLU_WEEKLY, "received_at": "timestamp_ntz"},
    "hospital_reports": {
        "row_id": "bigint",
        **HOSPITAL_DAILY,
        "received_at": "timestamp_ntz",
    },
    "stg_flu_weekly": FLU_WEEKLY,
    "stg_hospital_daily": {"report_date": "date", "state": "string", **BED_MEASURES},
    "dim_source": {
        "source_id": "bigint",
        "source_code": "string",
        "source_name": "string",
    },
    "dim_location": {"location_id": "bigint", "state_code": "string"},
    "dim_date": {
        "date_id": "bigint",
        "full_date": "date",
        "epiweek": "int",
        "year": "int",
        "month": "int",
    },
    "fact_flu_weekly": {"flu_fact_id": "bigint", **FACT_GRAIN, **ILLNESS_MEASURES},
    "fact_hospital_daily": {"hospital_fact_id": "bigint", **FACT_GRAIN, **BED_MEASURES},
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format columns as a DDL string for `DataFrameReader.schema` and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
