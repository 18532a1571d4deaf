"""Configuration of the two feeds, so that the same jobs can process both."""

from dataclasses import dataclass

from epimart import schemas


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's table and column names in each layer, from landing to the warehouse."""

    code: str

    # Landing layer. `position` is the column holding a row's position within its response.
    landed_table: str
    response_id: str
    position: str

    # Raw layer, where all values are strings. `raw_counts` map to the warehouse's int columns.
    raw_table: str
    raw_state: str
    raw_period: str
    raw_measures: tuple[str, ...]
    raw_counts: tuple[str, ...]
    raw_extras: tuple[str, ...]

    # Curated layer. `percent` is `part` over `total`; `headline` is the main dashboard metric.
    dataset: str
    report_table: str
    columns: schemas.ColumnTypes
    key: tuple[str, str]
    date: str
    step_days: int
    part: str
    total: str
    percent: str
    headline: str

    # Warehouse layer.
    source_code: str
    source_name: str
    staging_table: str
    fact_table: str
    fact_id: str
    fact_measures: tuple[str, ...]

    @property
    def raw_columns(self) -> list[str]:
        """The raw columns that curation reads."""
        return [self.raw_state, self.raw_period, *self.raw_measures]

    @property
    def landing_order(self) -> list[str]:
        """The columns that sort landed rows from oldest to newest."""
        return ["fetched_at", self.response_id, self.position]

    @property
    def grain(self) -> list[str]:
        """The state and date columns that identify a report."""
        return ["state", self.date]

    @property
    def measures(self) -> list[str]:
        """The curated columns other than the key and date columns."""
        return [name for name in self.columns if name not in (*self.key, self.date)]


FLU = Feed(
    code="cdc",
    landed_table="cdc_payloads",
    response_id="payload_id",
    position="entry_no",
    raw_table="raw_cdc",
    raw_state="region",
    raw_period="epiweek",
    raw_measures=("ili", "wili", "num_ili", "num_patients"),
    raw_counts=("num_ili", "num_patients"),
    raw_extras=("num_providers", "issue", "extra_columns"),
    dataset="flu_weekly",
    report_table="flu_reports",
    columns=schemas.FLU_WEEKLY,
    key=("epiweek", "state"),
    date="week_ending",
    step_days=7,
    part="ili_cases",
    total="patient_visits",
    percent="ili_pct",
    headline="wili_pct",
    source_code="cdc_fluview",
    source_name="CDC FluView (ILI)",
    staging_table="stg_flu_weekly",
    fact_table="fact_flu_weekly",
    fact_id="flu_fact_id",
    fact_measures=tuple(schemas.ILLNESS_MEASURES),
)

HOSPITAL = Feed(
    code="hhs",
    landed_table="hhs_downloads",
    response_id="download_id",
    position="record_no",
    raw_table="raw_hhs",
    raw_state="state",
    raw_period="date",
    raw_measures=(
        "inpatient_beds",
        "inpatient_beds_used",
        schemas.RAW_ICU,
        schemas.RAW_CONFIRMED,
        schemas.RAW_SUSPECTED,
    ),
    raw_counts=("inpatient_beds", "inpatient_beds_used"),
    raw_extras=("extra_columns",),
    dataset="hospital_daily",
    report_table="hospital_reports",
    columns=schemas.HOSPITAL_DAILY,
    key=("report_date", "state"),
    date="report_date",
    step_days=1,
    part="inpatient_beds_used",
    total="inpatient_beds",
    percent="bed_utilization_pct",
    headline="bed_utilization_pct",
    source_code="hhs_hospital",
    source_name="HHS Hospital Capacity",
    staging_table="stg_hospital_daily",
    fact_table="fact_hospital_daily",
    fact_id="hospital_fact_id",
    fact_measures=tuple(schemas.BED_MEASURES),
)

FEEDS = (FLU, HOSPITAL)
