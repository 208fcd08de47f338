"""Helpers for document DataFrames, which have an integer `doc_id`, a `text` column and optional extra columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimledger.functions.columns import pack
from dimledger.llm.arrays import find_run_starts
from dimledger.llm.work import ship_package_to_executors

CHUNK_BYTES = 1 << 19


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row with the greatest text in sort order."""
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    return (
        docs_with_id.groupBy("doc_id")
        .agg(F.max_by(pack(docs.columns), text_or_empty()).alias("row"))
        .select("row.*")
    )


def hash_sample(df: DataFrame, key: Column, fraction: float) -> DataFrame:
    """Sample a fraction of rows by hashing `key`. The sample is deterministic across reruns and task retries."""
    n_buckets = 1 << 48
    return (
        df
        if fraction >= 1
        else df.where(
            F.pmod(F.xxhash64(key), F.lit(n_buckets)) < int(fraction * n_buckets)
        )
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `text` to limit memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)
        for start, n_rows in zip(
            chunk_starts, np.diff(chunk_starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, n_rows)


def map_texts(
    df: DataFrame,
    map_fn: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `map_fn` to chunks of the non-null `text` column, replacing it with the output columns in `schema`."""
    ship_package_to_executors(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            arrays = [
                *(chunk[field.name] for field in passthrough_fields),
                *map_fn(chunk["text"]),
            ]
            yield pa.record_batch(arrays, names=output_schema.names).cast(arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorised `predicate` on `text`. Nulls are passed as empty strings; rows are not modified."""
    ship_package_to_executors(docs.sparkSession)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk.filter(predicate(chunk["text"].fill_null("")))
            for chunk in iter_chunks(batches)
        )

    # Use temporary column names because `mapInArrow` does not support names containing dots.
    renamed_docs = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"c{k}"
            for k, name in enumerate(docs.columns)
        )
    )
    return renamed_docs.mapInArrow(filter_batches, renamed_docs.schema).toDF(
        *docs.columns
    )
