"""Tests for file, versioned, partitioned and JDBC sources. Malformed inputs are synthetic."""

import math
import os
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from epimart.errors import JobError, MissingInputError
from epimart.operators.latest import keep_latest
from epimart.schemas import to_ddl
from epimart.sources import database, landed_files, partitioned, scratch
from epimart.sources.csv_files import CsvDataset, read_typed_csv
from epimart.sources.database import Database
from epimart.sources.files import HadoopFolder
from epimart.sources.partitioned import PartitionedTable
from epimart.sources.versions import VersionedDataset, replace_parquet
from tests.support import assert_same_rows, to_local_path, collect_sorted_rows

DAY = date(2025, 1, 4)


def test_csv_round_trips_arbitrary_text_and_numbers(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        *",\"\\ \t\r\n#'\0",
        "\r\n",
        '""',
        "\ufeff",
        "é",
        "\U0001f600",
        "null",
        "\\N",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=1 + n % 5)) for n in range(3000)),
    ]
    numbers = [None, 0.0, 0.1 + 0.2, 5e-324, 1e300, math.nan, math.inf, -math.inf]
    rows = [
        (text, rng.choice(numbers), rng.choice([DAY, None]), text) for text in texts
    ]
    rows.append((None, None, None, None))
    columns = {"first": "string", "number": "double", "day": "date", "last": "string"}
    dataset = CsvDataset(spark, str(tmp_path), columns)
    dataset.replace(spark.createDataFrame(rows, to_ddl(columns)))
    assert_same_rows(dataset.read().collect(), rows)


def test_int_columns_accept_decimal_notation(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day,beds\r\n2025-01-04,12.0\r\n2025-01-04,\r\n")
    df = read_typed_csv(
        spark, str(tmp_path), {"day": "date", "beds": "int"}, line_end=None
    )
    assert df.dtypes == [("day", "date"), ("beds", "int")]
    assert collect_sorted_rows(df) == [(DAY, None), (DAY, 12)]


@pytest.mark.parametrize(
    "content",
    ["day,beds\nsoon,1\n", "day,beds\n2025-02-30,1\n", "when,beds\n2025-01-04,1\n"],
)
def test_invalid_date_or_header_raises(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_typed_csv(spark, str(tmp_path), {"day": "date", "beds": "int"}).collect()


def test_missing_csv_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        CsvDataset(spark, str(tmp_path), {"day": "date"}).read()
    with pytest.raises(AnalysisException):
        read_typed_csv(spark, str(tmp_path / "absent.csv"), {"day": "date"})


def test_export_has_stable_path_and_recovers_from_failure(spark, tmp_path, monkeypatch):
    dataset = CsvDataset(spark, str(tmp_path), {"id": "bigint"})
    assert (
        dataset.replace(spark.range(1))
        == dataset.replace(spark.range(2))
        == dataset.path()
    )
    original_move = HadoopFolder.move

    def fail_on_move_to_current(folder, source, target):
        if target == "current":
            raise OSError("stopped for the test")
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFolder, "move", fail_on_move_to_current)
        dataset.replace(spark.range(3))
    assert dataset.read().count() == 2
    assert spark.read.csv(dataset.replace(spark.range(4)), header=True).count() == 4


def test_interrupted_replace_keeps_previous_version_current(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    replace_parquet(spark.range(3), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), dataset.new() as version:
        spark.range(5).write.parquet(version.path)
        raise KeyboardInterrupt
    assert spark.read.parquet(dataset.current().path).count() == 3

    replace_parquet(spark.range(7), str(tmp_path))
    assert spark.read.parquet(dataset.current().path).count() == 7


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    columns = {"key": "int", "turn": "int", "value": "string"}

    def upsert(partition_expr, *rows):
        table = PartitionedTable(spark, str(tmp_path), columns, partition_expr)
        table.upsert(
            spark.createDataFrame(list(rows), to_ddl(columns)), ["key"], ["turn"]
        )
        return table

    upsert("key div 10", (1, 5, "a"), (2, 5, "b"), (-11, 5, "c"))
    table = upsert("key div 1000", (1, 4, "late"), (2, 6, None), (25, 1, "d"))
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (-11, "c"),
        (1, "a"),
        (2, None),
        (25, "d"),
    ]
    versions = {
        part: to_local_path(path).parent.name
        for part, path in table.partitions().items()
    }
    assert versions == {-1: "v00000001", 0: "v00000002", 2: "v00000002"}

    table.replace(table.read().limit(0), [0])
    assert collect_sorted_rows(table.read(), "key") == [(-11,), (25,)]


def test_writer_deletes_only_its_own_superseded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "GRACE_CHANGES", 1)
    for keys_per_commit in ([[1]], [[1, 2], [1], [1], [1]]):
        table = PartitionedTable(spark, str(tmp_path), {"key": "int"}, "key")
        for keys in keys_per_commit:
            table.replace(spark.createDataFrame(zip(keys), "key int"), keys)

    remaining = {
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("*/part=*")
    }
    assert remaining == {
        "v00000001/part=1",
        "v00000002/part=2",
        "v00000004/part=1",
        "v00000005/part=1",
    }
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_find_latest_csv_uses_modification_time(spark, tmp_path):
    with pytest.raises(MissingInputError):
        landed_files.find_latest_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError):
        landed_files.find_latest_csv(spark, str(tmp_path))

    mtimes = {"1 st/a.csv": 9, "1 st/b.csv": 9, "2/z.csv": 5, "2/z.csv.tmp": 20}
    for name, mtime in mtimes.items():
        file = tmp_path / name
        file.parent.mkdir(exist_ok=True)
        file.write_text("state\nCA\n")
        os.utime(file, (mtime, mtime))
    assert (
        to_local_path(landed_files.find_latest_csv(spark, str(tmp_path)))
        == tmp_path / "1 st/b.csv"
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    file = tmp_path / "raw.csv"
    file.write_text("key,line\n" + "".join(f"{n % 3},{n}\n" for n in range(30_000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    raw_df = landed_files.read_raw_csv(session, str(file))
    assert raw_df.select("block_start").distinct().count() > 5
    latest_df = keep_latest(raw_df, ["key"], landed_files.LINE_ORDER_COLUMNS)
    assert collect_sorted_rows(latest_df, "line") == [
        ("29997",),
        ("29998",),
        ("29999",),
    ]


def test_quoted_newline_requires_multi_line_mode(spark, tmp_path):
    single_line_csv = tmp_path / "plain.csv"
    multi_line_csv = tmp_path / "broken.csv"
    single_line_csv.write_text('remark,beds\n5" wide,1\n"a ""b"", c",2\n')
    multi_line_csv.write_text('remark,beds\n"one\ntwo",10\n')
    assert collect_sorted_rows(
        landed_files.read_raw_csv(spark, str(single_line_csv)), "beds"
    ) == [("1",), ("2",)]
    with pytest.raises(JobError, match="quote open"):
        landed_files.read_raw_csv(spark, str(multi_line_csv))
    multi_line_df = landed_files.read_raw_csv(
        spark, str(multi_line_csv), multi_line=True
    )
    assert collect_sorted_rows(multi_line_df, "remark", "beds") == [("one\ntwo", "10")]


def test_connection_count_is_configurable(spark):
    session = spark.newSession()
    session.conf.set(database.URL_SETTING, "jdbc:made-up")
    assert Database.from_settings(session).connections == 8
    session.conf.set(database.CONNECTIONS_SETTING, "64")
    assert Database.from_settings(session).connections == 64


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch.new_scratch_path(spark, "label")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    assert path != scratch.new_scratch_path(spark, "label")


def test_cluster_requires_checkpoint_dir_and_database_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "label")
    with pytest.raises(MissingInputError, match=database.URL_SETTING):
        Database.trial(spark)


def test_jdbc_reload_replaces_rows_and_recovers_from_duplicate_write(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(database.URL_SETTING, Database.trial(spark).url)
    target_db = Database.from_settings(session)

    def reload_table(*states, column_types="state VARCHAR(3)"):
        df = session.createDataFrame(
            [(state, DAY) for state in states], "state string, day date"
        )
        target_db.deliver("reports", df, "day", column_types)
        target_db.switch({"reports": df.columns})
        return collect_sorted_rows(target_db.read("reports", "day"), "state")

    assert reload_table("NY") == [("NY",)]

    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        if mode == "ignore":
            return
        for write_mode in [mode] if calls else [mode, "append"]:
            calls.append(original_jdbc(writer, url, table, write_mode, properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert reload_table("CA", "CA ", "ca") == [("CA",), ("CA ",), ("ca",)]
    assert len(calls) == 3

    with pytest.raises(Exception, match="truncation"):
        reload_table("the first definition is kept", column_types="state VARCHAR(99)")
    with pytest.raises(Exception, match="ABSENT"):
        target_db.switch({"reports": ["state", "day"], "absent": ["state"]})
    assert target_db.read("reports", "day").count() == 3
