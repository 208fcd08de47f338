"""Ingest staged files into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from dimledger.functions.columns import pack
from dimledger.operators.lines import parse_lines
from dimledger.operators.screening import get_latest_per_key
from dimledger.sources.folders import materialize, scratch_folder
from dimledger.sources.stage import CsvFormat
from dimledger.sources.tables import WriteOffset, Table, label_of

QUARANTINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
    .add("reason", StringType())
)

_BAD_LINE = "_bad_line"


def insert_by_position(
    df: DataFrame, table: Table, replace: bool = False, mark: WriteOffset | None = None
) -> None:
    """Append rows, or overwrite the table if `replace` is set. Columns match by position; the rest are null."""
    _write_rows(_align_by_position(df, table), table, replace, mark)


def _align_by_position(
    df: DataFrame, table: Table, trailing_cols: Sequence[str] = ()
) -> DataFrame:
    """Rename all columns except `trailing_cols` to match the table by position, and add missing columns as nulls."""
    target_cols = table.latest().schema.names
    n_cols = len(df.columns) - len(trailing_cols)
    if n_cols > len(target_cols):
        raise ValueError(
            f"{n_cols} values do not fit into the {len(target_cols)} columns of {table.name}"
        )
    return df.toDF(*target_cols[:n_cols], *trailing_cols).withColumns(
        {name: F.lit(None) for name in target_cols[n_cols:]}
    )


def _write_rows(
    df: DataFrame, table: Table, replace: bool, mark: WriteOffset | None
) -> None:
    if replace:
        table.rewrite(lambda _: df, mark=mark)
    else:
        table.append(df, mark=mark)


def ingest_lines(
    lines_df: DataFrame,
    csv_format: CsvFormat,
    schema: StructType,
    table: Table,
    quarantine: Table,
    keys: Sequence[str] = (),
    *,
    with_file_name: bool = False,
    replace: bool = False,
    mark: WriteOffset | None = None,
) -> None:
    """Append valid staged lines to `table` and bad lines to `quarantine`, reading each file once.

    If `keys` is given, lines with a missing key are quarantined and the rest are deduplicated, keeping the
    last line per key by file name and line number, so the table is a valid load source. `with_file_name`
    adds the file name as the first column. With `replace`, each table is overwritten atomically, so readers
    never see an empty intermediate state.
    """
    is_bad = F.col("reason").isNotNull()
    parsed_df = parse_lines(lines_df, csv_format, schema, keys).select(
        F.when(~is_bad, F.col("file_name")).alias("file_name"),
        "line_no",
        F.when(~is_bad, F.col("row")).alias("row"),
        F.when(is_bad, pack(QUARANTINE_SCHEMA.names)).alias(_BAD_LINE),
    )
    output_cols = ["file_name", "row.*"] if with_file_name else ["row.*"]
    if not keys:
        aligned_df = _align_by_position(
            parsed_df.select(*output_cols, _BAD_LINE), table, [_BAD_LINE]
        )
        _write_and_quarantine(aligned_df, table, quarantine, replace, mark)
        return
    with scratch_folder(table.spark, "stage-lines") as scratch:
        parsed_df = materialize(parsed_df, scratch)
        keyed_df = parsed_df.filter("row is not null").withColumn(
            "key", F.struct(*(F.col("row")[key] for key in keys))
        )
        _write_rows(_select_bad_lines(parsed_df), quarantine, replace, mark)
        latest_df = get_latest_per_key(keyed_df, ["key"], ["file_name", "line_no"])
        insert_by_position(latest_df.select(*output_cols), table, replace, mark)


def _write_and_quarantine(
    df: DataFrame,
    table: Table,
    quarantine: Table,
    replace: bool,
    mark: WriteOffset | None,
) -> None:
    """Write all lines once, partitioned by validity. Commit valid lines in place and copy only bad ones to quarantine."""
    base = table.latest()
    written = table.write(
        df,
        base,
        F.when(F.col(_BAD_LINE).isNull(), "good").otherwise("bad"),
        extra=[_BAD_LINE],
    )
    written_df = table.spark.read.schema(df.select(_BAD_LINE).schema).parquet(
        written.root.uri
    )
    _write_rows(_select_bad_lines(written_df), quarantine, replace, mark)
    valid_folders = [folder for folder in written.folders if label_of(folder) == "good"]
    table.adopt(written._replace(folders=valid_folders), base, mark, replace)


def _select_bad_lines(df: DataFrame) -> DataFrame:
    return df.select(f"{_BAD_LINE}.*").filter("reason is not null")
