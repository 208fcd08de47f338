"""Test reading staged files. The malformed lines in these tests are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimledger import CsvFormat, Stage, Table
from dimledger.operators.lines import (
    parse_lines,
    build_file_report,
    count_null_fields,
    parse_positional_fields,
)
from dimledger.plans.staging import QUARANTINE_SCHEMA, ingest_lines, insert_by_position
from dimledger.retail.model import STAGING_SCHEMA, Workspace
from dimledger.retail.staging import refresh_staging
from dimledger.sources.literals import create_local_df
from dimledger.sources.stage import LINE_SCHEMA
from tests.helpers import (
    FIRST_BATCH,
    STAGING,
    to_multiset,
    history,
    october_date,
    staging,
    stored,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "stage").mkdir()
    return tmp_path / "stage"


def test_null_markers_headers_and_line_breaks(spark, folder):
    (folder / "a b+c.csv.gz").write_bytes(
        gzip.compress(b'Store_ID,Location\r\nA,NULL\r\nB,\r\n\r\nC,""\r\n')
    )
    (folder / "plain.csv").write_text("\nD,null\n  \nE")
    stage = Stage(spark, str(folder))
    assert to_multiset(
        parse_positional_fields(stage.lines(), stage.csv, 2)
    ) == to_multiset(
        [
            ("a b+c.csv.gz", "A", None),
            ("a b+c.csv.gz", "B", None),
            ("a b+c.csv.gz", "C", '""'),
        ]
        + [("plain.csv", "D", "null"), ("plain.csv", "E", None)]
    )


def test_parses_custom_csv_format_and_column_types(spark, folder):
    (folder / "rates.csv").write_text(
        "title\nheader\n1.50|2022-10-26|true\n-||-\n1.5|26.10.|true\n"
    )
    stage = Stage(
        spark, str(folder), CsvFormat("|", header_lines=2, null_markers=["-", ""])
    )
    parsed_df = parse_lines(
        stage.lines(),
        stage.csv,
        StructType.fromDDL("rate double, day date, final boolean"),
    )
    assert to_multiset(parsed_df.select("line_no", "row.*", "reason")) == to_multiset(
        [
            (3, 1.5, october_date(26), True, None),
            (4, None, None, None, None),
            (5, 1.5, None, True, "bad_value"),
        ]
    )


def test_ingest_quarantines_invalid_lines_and_keeps_latest_valid_row_per_key(
    spark, database, folder
):
    (folder / "1.csv").write_text(
        "h\nA,York,1\nB,York,1\nB,York,2\nA,York,3,x\nTOOLONG,York,x\n,York,1\n"
    )
    (folder / "2.csv").write_text("h\nA,Leeds,+04\nA,York, 5\n")
    stage = Stage(spark, str(folder))
    table = stored(spark, f"{database}.staging", schema=STAGING)
    quarantine = Table.create(spark, f"{database}.rejected", QUARANTINE_SCHEMA)
    ingest_lines(
        stage.lines(), stage.csv, STAGING_SCHEMA, table, quarantine, keys=["store_id"]
    )
    assert to_multiset(table) == to_multiset([("A", "Leeds", 4), ("B", "York", 2)])
    assert to_multiset(quarantine) == to_multiset(
        [
            ("1.csv", 5, "A,York,3,x", "surplus_fields"),
            ("1.csv", 6, "TOOLONG,York,x", "too_long"),
            ("1.csv", 7, ",York,1", "null_key"),
            ("2.csv", 3, "A,York, 5", "bad_value"),
        ]
    )


@pytest.mark.parametrize(("files", "count"), [(2, 25_000), (100, 500)])
def test_upload_writes_one_ordered_gzip_file_per_name(spark, folder, files, count):
    lines_df = spark.range(files * count).select(
        F.concat(F.col("id") % files, F.lit(".csv.gz")).alias("file_name"),
        (-F.col("id")).alias("line_no"),
        (count - F.floor(F.col("id") / files)).cast("string").alias("line_text"),
    )
    stage = Stage(spark, str(folder))
    stage.upload(lines_df)
    assert set(stage.folder.names()) == {f"{i}.csv.gz" for i in range(files)}
    for name in stage.folder.names():
        assert gzip.decompress((folder / name).read_bytes()).split() == [
            b"%d" % n for n in range(1, count + 1)
        ]
    assert stage.lines().filter("line_no = line_text").count() == files * (count - 1)
    with pytest.raises(FileExistsError):
        stage.upload(create_local_df(spark, [("0.csv.gz", 1, "again")], LINE_SCHEMA))


def test_file_split_across_partitions_preserves_order_and_skips_header_once(
    spark, folder
):
    (folder / "long.csv").write_text("".join(f"{i}\n" for i in range(3000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = Stage(session, str(folder)).lines()
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [
        int(row.line_text) for row in lines_df.orderBy("line_no").collect()
    ] == list(range(1, 3000))


def test_insert_by_position_pads_missing_columns_and_rejects_extra_columns(
    spark, database
):
    wide_table = stored(spark, f"{database}.wide")
    insert_by_position(
        staging(spark, FIRST_BATCH).toDF("value", "store_id", "location"), wide_table
    )
    assert to_multiset(wide_table) == to_multiset(
        (*row, None, None, None) for row in FIRST_BATCH
    )
    with pytest.raises(ValueError, match="6 values do not fit"):
        insert_by_position(
            history(spark, []), stored(spark, f"{database}.narrow", schema=STAGING)
        )


def test_file_reports_include_every_staged_file(spark, folder):
    content = b"header\nA,York,1\n\n,NULL,1\nA,York,x\nTOOLONG\nA,York,1,more\n"
    files = {
        "a.csv.gz": gzip.compress(content),
        "b c.csv": content,
        "header.csv": b"header\n",
        "void.csv": b"",
    }
    for name, data in files.items():
        (folder / name).write_bytes(data)
    stage = Stage(spark, str(folder))
    expected_counts = (5, 1, 1, 1, 1, 1)
    assert to_multiset(
        build_file_report(stage, STAGING_SCHEMA, ["store_id"])
    ) == to_multiset(
        [
            ("a.csv.gz", *expected_counts, None),
            ("b c.csv", *expected_counts, "a.csv.gz"),
        ]
        + [(name, 0, 0, 0, 0, 0, 0, None) for name in ("header.csv", "void.csv")]
    )
    assert to_multiset(count_null_fields(stage, STAGING_SCHEMA.names)) == to_multiset(
        [
            ("a.csv.gz", 5, 1, 2, 1),
            ("b c.csv", 5, 1, 2, 1),
            ("header.csv", 0, 0, 0, 0),
            ("void.csv", 0, 0, 0, 0),
        ]
    )


def test_refresh_staging_is_idempotent(spark, data_root):
    workspace = Workspace(spark, str(data_root / "sf0.001"))
    first_run, second_run = (
        (
            to_multiset(refresh_staging(workspace)),
            to_multiset(spark.table(workspace.name("rejected_lines"))),
        )
        for _ in range(2)
    )
    assert first_run == second_run and all(first_run)
