"""Validate and parse the daily feed's CSV downloads, each using its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.feeds import HOSPITAL
from epimart.functions import csv_text
from epimart.ingest import verdicts
from epimart.operators.rows import repartition_evenly


def judge_downloads(downloads: DataFrame) -> DataFrame:
    """Validate downloads, adding `header`, `records`, `row_count`, `verdict` and `message`.

    The header is null if the body has no lines. The message of a rejected download is its first
    line, which is where servers report the error.
    """
    lines = F.col("lines")
    first_line = F.get(lines, 0)
    row_count = F.greatest(F.array_size(lines) - 1, F.lit(0))
    verdict = (
        F.when(~verdicts.request_succeeded(), verdicts.HTTP_ERROR)
        .when(row_count == 0, verdicts.NO_ROWS)
        .otherwise(verdicts.OK)
    )
    lines_df = repartition_evenly(downloads, "download_id").withColumn(
        "lines", csv_text.lines(F.col("body"))
    )
    return lines_df.select(
        *downloads.columns,
        csv_text.fields(first_line).alias("header"),
        F.slice(lines, 2, row_count).alias("records"),
        row_count.alias("row_count"),
        verdict.alias("verdict"),
        F.when(verdict != verdicts.OK, first_line).alias("message"),
    )


def download_records(downloads: DataFrame) -> DataFrame:
    """Explode accepted downloads into one raw row per record, with its position as `record_no`.

    A column used by curation is null if its field is empty or missing from the record or header.
    All other columns are stored in `extra_columns`, a JSON array of name-value pairs, so that the
    archive schema stays stable under schema drift.
    """
    lines = F.when(F.col("verdict") == verdicts.OK, F.col("records"))
    return _to_raw_rows(judge_downloads(downloads), lines)


def accepted_records(accepted: DataFrame) -> DataFrame:
    """Like `download_records`, but skip validation because the downloads are already accepted."""
    lines = F.col("lines")
    lines_df = accepted.withColumn("lines", csv_text.lines(F.col("body")))
    with_header_df = lines_df.withColumn("header", csv_text.fields(F.get(lines, 0)))
    return _to_raw_rows(with_header_df, F.slice(lines, 2, F.array_size(lines)))


def _to_raw_rows(with_header_df: DataFrame, lines: Column) -> DataFrame:
    indexes = [F.array_position("header", name) - 1 for name in HOSPITAL.raw_columns]
    indexed_header = F.transform(
        "header", lambda name, i: F.struct(name.alias("name"), i.alias("index"))
    )
    extra_columns = F.filter(
        indexed_header, lambda column: ~F.array_contains("indexes", column["index"])
    )
    records_df = (
        with_header_df.withColumn("indexes", F.array(*indexes).cast("array<int>"))
        .withColumn("extras", extra_columns)
        .select("fetched_at", "download_id", "indexes", "extras", F.posexplode(lines))
        .withColumn("fields", csv_text.fields(F.col("col")))
    )

    def get_field(index: Column) -> Column:
        return F.nullif(F.get("fields", index), F.lit(""))

    extra_pairs = F.transform(
        "extras", lambda column: F.array(column["name"], get_field(column["index"]))
    )
    return records_df.select(
        "fetched_at",
        "download_id",
        (F.col("pos") + 1).alias("record_no"),
        *(
            get_field(F.col("indexes")[i]).alias(name)
            for i, name in enumerate(HOSPITAL.raw_columns)
        ),
        F.when(F.array_size("extras") > 0, F.to_json(extra_pairs)).alias(
            "extra_columns"
        ),
    )
