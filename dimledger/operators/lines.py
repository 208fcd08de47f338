"""Parse the lines of delimited files into typed rows, with a reject reason for each invalid line."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from dimledger.functions.columns import any_of, resolve_column_name
from dimledger.functions.schemas import (
    get_length_limits,
    replace_char_varchar_with_string,
)
from dimledger.operators.skew import salted_lookup_join
from dimledger.sources.folders import materialize, new_work_folder
from dimledger.sources.stage import CsvFormat, Stage, is_blank

# Reasons for rejecting a line. A line gets the first reason that applies.
REJECT_REASONS = ("surplus_fields", "too_long", "bad_value", "null_key")

_LINES_PER_BLOCK = 10_000


def _split_fields(
    lines: DataFrame, csv: CsvFormat, width: int
) -> tuple[DataFrame, list[Column]]:
    """Return the lines with a `_fields` array, and the first `width` fields as string columns.

    Any surplus fields end up in one extra array element.
    """
    raw_fields = [F.get("_fields", position) for position in range(width)]
    return (
        lines.withColumn(
            "_fields", F.split("line_text", re.escape(csv.delimiter), width + 1)
        ),
        [F.when(~text.isin(*csv.null_markers), text) for text in raw_fields],
    )


def parse_positional_fields(lines: DataFrame, csv: CsvFormat, width: int) -> DataFrame:
    """Return `file_name` and each line's first `width` fields as strings (`field_1`, ...). No line is rejected."""
    split_df, fields = _split_fields(lines, csv, width)
    return split_df.select(
        "file_name",
        *(text.alias(f"field_{position}") for position, text in enumerate(fields, 1)),
    )


def parse_lines(
    lines: DataFrame, csv: CsvFormat, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into a `row` struct and add a `reason`: one of REJECT_REASONS, or null if valid.

    Fields map to `schema` by position. VARCHAR lengths count code points. The `required` columns must not be null.
    """
    split_df, fields = _split_fields(lines, csv, len(schema))
    raw_values = dict(zip(schema.names, fields))
    values = {
        field.name: _parse_field(raw_values[field.name], field.dataType)
        for field in replace_char_varchar_with_string(schema)
    }
    checks = (
        F.size("_fields") > len(schema),
        any_of(
            F.length(raw_values[name]) > limit
            for name, limit in get_length_limits(schema).items()
        ),
        any_of(
            raw_values[name].isNotNull() & values[name].isNull() for name in raw_values
        ),
        any_of(
            raw_values[resolve_column_name(name, raw_values) or name].isNull()
            for name in required
        ),
    )
    return split_df.withColumns(
        {
            "row": F.struct(*(value.alias(name) for name, value in values.items())),
            "reason": F.coalesce(
                *(
                    F.when(check, reason)
                    for reason, check in zip(REJECT_REASONS, checks)
                )
            ),
        }
    ).drop("_fields")


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if invalid. A cast alone would accept padded integers."""
    if isinstance(data_type, IntegralType):
        text = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text)
    return text.try_cast(data_type)


def count_null_fields(stage: Stage, field_names: Sequence[str]) -> DataFrame:
    """Count the `data_lines` and the nulls in each field (`null_<name>`) per staged file.

    Fields are named by position. A file without data lines gets a row of zeros.
    """
    lines = parse_positional_fields(
        stage.lines(), stage.csv, len(field_names)
    ).withColumn("is_line", F.lit(True))
    null_counts = [
        F.count_if(F.col("is_line") & F.col(f"field_{position}").isNull()).alias(
            f"null_{name}"
        )
        for position, name in enumerate(field_names, 1)
    ]
    by_file = lines.unionByName(stage.files(), allowMissingColumns=True).groupBy(
        "file_name"
    )
    return by_file.agg(F.count("is_line").alias("data_lines"), *null_counts)


def build_file_report(
    stage: Stage, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Report `data_lines`, a count for each of REJECT_REASONS and `good_lines` for every staged file.

    For a duplicate file, `copy_of` names the first identical one. Files are compared by a 128-bit
    digest of all lines and their positions, headers included.
    """
    lines = _with_line_numbers(stage.raw_lines()).unionByName(
        stage.files(), allowMissingColumns=True
    )
    is_data = (F.col("position") > stage.csv.header_lines) & ~is_blank()
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "position", "line_text"))
            for seed in (1, 2)
        )
    )
    file_stats = (
        parse_lines(lines, stage.csv, schema, required)
        .groupBy("file_name")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            *(
                F.count_if(is_data & (F.col("reason") == reason)).alias(reason)
                for reason in REJECT_REASONS
            ),
            F.count_if(is_data & F.col("reason").isNull()).alias("good_lines"),
            digest.alias("digest"),
        )
    )
    file_stats = materialize(
        file_stats, new_work_folder(lines.sparkSession, "file-counts")
    )
    originals = file_stats.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    joined = salted_lookup_join(
        file_stats, originals, ["digest"], spread_by=["file_name"]
    )
    return joined.withColumn("copy_of", F.nullif("copy_of", "file_name")).drop("digest")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based `position` in its file. Large files are ranked in blocks for parallelism."""
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / _LINES_PER_BLOCK))
    block_offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("count")
    offsets = (
        blocks.groupBy("file_name", "block")
        .count()
        .select("file_name", "block", block_offset.alias("offset"))
    )
    return (
        blocks.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("file_name", "block").orderBy("line_no")
            ),
        )
        .join(offsets, ["file_name", "block"])
        .select(
            "file_name",
            "line_text",
            (F.col("offset") + F.col("rank")).alias("position"),
        )
    )
