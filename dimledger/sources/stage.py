"""Read and write the stage, a landing directory for delimited files.

Files are read as numbered lines, which `operators.lines` parses into rows. Spark's CSV reader is
unsuitable: it treats the first non-blank line as the header, provides no line numbers and does not
report why a line is malformed.
"""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimledger.sources.folders import Folder
from dimledger.sources.literals import create_local_df

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

# Other names could make Spark skip the file or misdetect its codec, so they are stored as name=<encoded>.gz.
_PLAIN_NAME = r"^[A-Za-z0-9][A-Za-z0-9._-]*\.gz\z"
_ENCODED_NAME = r"^name=(.*)\.gz\z"

_PARALLEL_RENAMES = 8


@dataclass(frozen=True)
class CsvFormat:
    """Delimited text format without quoting or trimming. Compression is inferred from the file extension.

    If `line_break` is None, LF, CRLF and CR are all accepted.
    """

    delimiter: str = ","
    header_lines: int = 1
    null_markers: Sequence[str] = ("", "NULL")
    line_break: str | None = None


class CompressedFile(NamedTuple):
    """A fully written gzip file in its own directory, with its target file name in the stage."""

    name: str
    folder: Folder


class Stage:
    """A flat directory of files in one format. Reading a missing directory raises instead of returning no rows."""

    def __init__(
        self, spark: SparkSession, folder: str, csv: CsvFormat = CsvFormat()
    ) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, folder)
        self.csv = csv

    def lines(self) -> DataFrame:
        """Read the data lines of all files as LINE_SCHEMA, skipping headers and blank lines."""
        return self.raw_lines().filter(self._is_data())

    def raw_lines(self) -> DataFrame:
        """Read every line of every file as LINE_SCHEMA."""
        return _with_original_file_names(self._text())

    def files(self) -> DataFrame:
        """Return the `file_name` of every file, including empty files."""
        names = [(path.rpartition("/")[2],) for path in self._text().inputFiles()]
        return create_local_df(self.spark, names, "name string").select(
            _decode_file_name(F.col("name")).alias("file_name")
        )

    def arriving_lines(self, max_files_per_batch: int = 10_000) -> DataFrame:
        """Like `lines`, but return a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        return _with_original_file_names(
            reader.text(self.folder.uri, lineSep=self.csv.line_break)
        ).filter(self._is_data())

    def without_repeats(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a micro-batch from `arriving_lines` by file name and line number.

        If a file name contains a glob character, Spark's file source reads the rest of the batch twice.
        Deduplication needs a shuffle, so it runs only when the stage contains such a name.
        """
        if self.folder.names(r"*[\*\?\[\]\{\}\\]*"):
            return batch_df.dropDuplicates(["file_name", "line_no"])
        return batch_df

    def _text(self) -> DataFrame:
        return self.spark.read.text(self.folder.uri, lineSep=self.csv.line_break)

    def _is_data(self) -> Column:
        return (F.col("line_no") > self.csv.header_lines) & ~is_blank()

    def upload(self, lines_df: DataFrame, skip_present: bool = False) -> None:
        """Write LINE_SCHEMA rows to the stage as one gzip file per file name.

        With `skip_present`, existing files are left unchanged, which makes the upload idempotent.
        """
        with self.packed(lines_df) as files:
            existing_names = set(self.folder.names()) if skip_present else set()
            self.land(file for file in files if file.name not in existing_names)

    @contextmanager
    def packed(self, lines_df: DataFrame) -> Iterator[list[CompressedFile]]:
        """Yield an upload's gzip files from a temporary directory that is hidden from readers and deleted on exit.

        A gzip file is a single stream, so each is written by one task, whose sort can spill to disk.
        """
        temp_dir = self.folder.new_child("_upload-")
        try:
            (
                lines_df.repartition("file_name")
                .select(
                    _encode_file_name(F.col("file_name")).alias("file"),
                    "line_no",
                    "line_text",
                )
                .sortWithinPartitions("file", "line_no")
                .drop("line_no")
                .write.partitionBy("file")
                .option("maxRecordsPerFile", 0)
                .text(temp_dir.uri, compression="gzip", lineSep=self.csv.line_break)
            )
            yield [
                CompressedFile(unquote(entry.removeprefix("file=")), temp_dir / entry)
                for entry in temp_dir.names("file=*")
            ]
        finally:
            temp_dir.remove()

    def land(self, files: Iterable[CompressedFile]) -> None:
        """Move each compressed file into the stage atomically. Raise FileExistsError if its name already exists."""

        def move_to_stage(file: CompressedFile) -> None:
            if (self.folder / file.name).exists():
                raise FileExistsError(f"{file.name} is already in {self.folder.uri}")
            (part_file,) = file.folder.names("part-*")
            (file.folder / part_file).move_to(self.folder / file.name)

        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(move_to_stage, files))


def _with_original_file_names(text_df: DataFrame) -> DataFrame:
    lines_df = _number_lines(
        text_df.select("_metadata.file_name", "_metadata.file_block_start", "value")
    )
    return lines_df.withColumn("file_name", _decode_file_name(F.col("file_name")))


def _encode_file_name(file_name: Column) -> Column:
    encoded = F.replace(F.url_encode(file_name), F.lit("*"), F.lit("%2A"))
    return F.when(file_name.rlike(_PLAIN_NAME), file_name).otherwise(
        F.concat(F.lit("name="), encoded, F.lit(".gz"))
    )


def _decode_file_name(uri_name: Column) -> Column:
    stored_name = F.url_decode(F.replace(uri_name, F.lit("+"), F.lit("%2B")))
    decoded = F.when(
        stored_name.rlike(_ENCODED_NAME),
        F.try_url_decode(F.regexp_extract(stored_name, _ENCODED_NAME, 1)),
    )
    is_escaped = uri_name.contains("%") | uri_name.contains("=")
    return F.when(is_escaped, F.coalesce(decoded, stored_name)).otherwise(uri_name)


def is_blank() -> Column:
    """Return a predicate for lines that are empty or contain only spaces."""
    return F.trim("line_text") == ""


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Assign line numbers to (file name, block start, line) rows in a single pass, without a shuffle.

    Numbering starts from the block's byte offset. It is exact for compressed files, which are read as
    one block, and preserves line order for large uncompressed files.
    """

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, line_no = None, 0
        for batch in batches:
            file_names, offsets, lines = batch.columns
            line_numbers = np.empty(batch.num_rows, dtype=np.int64)
            run_ends = np.union1d(
                pc.run_end_encode(file_names).run_ends,
                pc.run_end_encode(offsets).run_ends,
            ).tolist()
            for start, end in zip([0, *run_ends], run_ends):
                file_name = file_names[start].as_py()
                offset = offsets[start].as_py()
                if (file_name, offset) != current_block:
                    current_block = (file_name, offset)
                    line_no = offset
                line_numbers[start:end] = np.arange(
                    line_no + 1, line_no + 1 + end - start
                )
                line_no += end - start
            yield pa.record_batch(
                [file_names, line_numbers, lines],
                names=["file_name", "line_no", "line_text"],
            )

    return text_df.mapInArrow(add_line_numbers, LINE_SCHEMA)
