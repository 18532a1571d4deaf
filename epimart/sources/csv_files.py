"""CSV readers and writers that round-trip values losslessly.

Spark's defaults trim values, escape quotes with a backslash and read an empty string as null.
The options here follow RFC 4180 instead: null is an empty field and the empty string is `""`.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from epimart.errors import MissingInputError
from epimart.functions.numbers import to_count
from epimart.schemas import ColumnTypes, to_ddl
from epimart.sources.files import HadoopFolder

# Values may contain newlines, so files are not splittable. Cap their size to keep reads parallel.
ROWS_PER_FILE = 2_000_000

_CURRENT_DIR = "current"

# The reader substitutes this value for an unquoted empty field and then converts it to null.
# With the default (the empty string), quoted empty fields would also become null.
_NULL_SENTINEL = "\uffff null \uffff"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that emits a header, ISO dates and untrimmed values."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def csv_reader(
    spark: SparkSession, columns: ColumnTypes | None = None, line_end: str | None = "\n"
) -> DataFrameReader:
    """Return a reader for `csv_writer` output. Pass `line_end=None` to also accept CRLF files.

    If `columns` is given, a header or value that does not match the schema fails the read.
    Otherwise, column names come from the header and all values are strings.
    """
    reader = spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine="true", nullValue=_NULL_SENTINEL
    )
    if line_end:
        reader = reader.option("lineSep", line_end)
    if columns is None:
        return reader
    return reader.schema(to_ddl(columns)).options(
        mode="FAILFAST", enforceSchema="false", enableDateTimeParsingFallback="false"
    )


def read_typed_csv(
    spark: SparkSession, path: str, columns: ColumnTypes, line_end: str | None = "\n"
) -> DataFrame:
    """Read CSV with an explicit schema, accepting counts that another tool wrote as `12.0`."""
    count_columns = [name for name, data_type in columns.items() if data_type == "int"]
    read_schema = {**columns, **dict.fromkeys(count_columns, "double")}
    df = csv_reader(spark, read_schema, line_end).load(path)
    return df.withColumns({name: to_count(F.col(name)) for name in count_columns})


class CsvDataset:
    """A CSV export published to the `current` subdirectory, giving dashboards a stable path.

    New files are written to a staging directory. Two renames then move the old files under
    `earlier` and the new files to `current`. If a job fails between the renames, reads through
    this class fall back to the old files.
    """

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes):
        self.spark = spark
        self.columns = columns
        self._folder = HadoopFolder(spark, path)

    def replace(self, df: DataFrame) -> str:
        """Publish `df` as the current export, preserving row order, and return its directory."""
        folder = self._folder
        with folder.workbench() as staging_dir:
            csv_writer(df.select(*self.columns)).save(folder / f"{staging_dir}/rows")
            if folder.exists(_CURRENT_DIR):
                folder.move(
                    _CURRENT_DIR,
                    f"earlier/{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}",
                )
            folder.move(f"{staging_dir}/rows", _CURRENT_DIR)
        return folder / _CURRENT_DIR

    def path(self) -> str | None:
        """Return the directory of the current export, or None if it was never written."""
        candidates = self._folder.matching(_CURRENT_DIR) or self._folder.matching(
            "earlier/*"
        )
        return self._folder / candidates[-1] if candidates else None

    def read(self) -> DataFrame:
        """Read the current export with its declared schema."""
        path = self.path()
        if path is None:
            raise MissingInputError(f"nothing has been exported to {self._folder.path}")
        return read_typed_csv(self.spark, path, self.columns)

    def read_as_text(self) -> DataFrame | None:
        """Read the export for validation, as strings named by its header; None if it is missing."""
        path = self.path()
        return csv_reader(self.spark).load(path) if path else None
