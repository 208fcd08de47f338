"""State stores for streaming jobs, backed by published tables. Each batch reads only the state it needs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from dimledger.functions.columns import any_of, column, columns, pack
from dimledger.functions.schemas import align_for_write
from dimledger.sources.shards import build_shard_filter, shard_label
from dimledger.sources.tables import WriteOffset, Table
from dimledger.streaming.sink import compact_tiers

log = logging.getLogger(__name__)

_ID_CELLS_PER_DOUBLING = 128
_ID_RANGES = 16

# Label of a shard that covers all keys, and so matches every non-empty batch.
_SINGLE_SHARD_LABEL = "0of1"


class BatchStateShards:
    """The shards of a state table (one row per key) that cover a batch's keys."""

    def __init__(self, table: Table, batch_df: DataFrame, keys: Sequence[str]) -> None:
        declared_schema = table.latest().declared_schema
        key_schema = StructType(
            [
                field
                for field in declared_schema
                if field.name.lower() in map(str.lower, keys)
            ]
        )
        self._table = table
        self._keys = keys
        self._batch_keys = align_for_write(batch_df, key_schema)
        observation = Observation()
        n_keys = F.approx_count_distinct(F.xxhash64(*columns(keys))).alias("n_keys")
        self._is_hit = build_shard_filter(
            self._batch_keys.observe(observation, n_keys), keys
        )
        # Spark drops the observation from a plan that turns out to have no rows.
        self._n_batch_keys = (
            observation.get["n_keys"] if self._is_hit(_SINGLE_SHARD_LABEL) else 0
        )

    def read(self) -> DataFrame:
        """Read the rows in these shards."""
        snapshot = self._table.latest()
        return self._table.read(
            replace(snapshot, folders=list(filter(self._is_hit, snapshot.folders)))
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], mark: WriteOffset
    ) -> None:
        """Overwrite these shards with `transform(df)`, leaving the other shards unchanged.

        New shards are sized for the larger of the stored and batch key counts, which is at least half the total.
        """
        n_keys = max(self.read().count(), self._n_batch_keys)
        label = shard_label(
            self._batch_keys, self._keys, n_keys, self._table.latest().folders
        )
        declared_schema = self._table.latest().declared_schema
        self._table.rewrite(
            lambda df: align_for_write(transform(df), declared_schema),
            label,
            mark,
            only=self._is_hit,
        )


class ProcessedIdStore:
    """Tracks a job's processed IDs in `<output>_seen` for deduplication across batches.

    Add a batch's IDs after all other writes, so that a replayed batch treats the same rows as new.
    """

    def __init__(self, output: Table, stream_df: DataFrame, id_column: str) -> None:
        self._id = id_column
        self._table = Table.create(
            output.spark,
            f"{output.name}_seen",
            stream_df.select(column(id_column)).schema,
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID was not processed by an earlier batch."""
        if not self._table.latest().folders:
            return df
        return df.join(self.near(df), self._id, "left_anti").select(
            *columns(df.columns)
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read the processed IDs in a few narrow ranges around those in `df`. Parquet statistics prune the rest."""
        return self._table.read().filter(
            _build_id_range_filter(df.select(column(self._id)))
        )

    def add(self, df: DataFrame, mark: WriteOffset) -> None:
        """Append a batch's IDs, sorted to keep the Parquet min/max statistics selective."""
        self._table.append(
            df.select(column(self._id)).sortWithinPartitions(column(self._id)),
            mark=mark,
        )
        compact_tiers(self._table, [self._id])


class LateMessageStore:
    """Stores messages that arrived too late to apply in `<output>_late`, deduplicated and with a `reason`."""

    def __init__(self, output: Table, schema: StructType) -> None:
        self._message = pack(schema.names).alias("message")
        late_schema = StructType([*schema, StructField("reason", StringType())])
        self._table = Table.create(output.spark, f"{output.name}_late", late_schema)

    def keep(self, messages_df: DataFrame, reason: str) -> None:
        """Append the messages that are not already stored, and log a warning with their count."""
        if messages_df.isEmpty():
            return
        new_df = messages_df.select(self._message).subtract(
            self._table.read().select(self._message)
        )
        if n_messages := new_df.count():
            self._table.append(
                new_df.select("message.*", F.lit(reason).alias("reason"))
            )
            log.warning(
                "%s: %d messages set aside: %s", self._table.name, n_messages, reason
            )
            compact_tiers(self._table)


def _build_id_range_filter(ids_df: DataFrame) -> Column:
    """Build a range predicate covering the single column of `ids_df`. Integer IDs are split at their widest gaps.

    Gaps are measured between log-scale buckets that widen with distance from an arbitrary anchor ID.
    This finds them in one pass and keeps the bucket count low however widely the IDs are spread.
    """
    id_col = column(ids_df.columns[0])
    non_null_df = ids_df.filter(id_col.isNotNull())
    bounds = [F.min(id_col), F.max(id_col)]
    if not isinstance(ids_df.schema[0].dataType, IntegralType):
        return id_col.between(*ids_df.agg(*bounds).first())
    if (anchor := non_null_df.first()) is None:
        return F.lit(False)
    offset = id_col.cast("double") - anchor[0]
    bucket = F.floor(
        F.signum(offset) * F.log2(F.abs(offset) + 1) * _ID_CELLS_PER_DOUBLING
    )
    bucket_bounds = sorted(
        row[1:] for row in non_null_df.groupBy(bucket).agg(*bounds).collect()
    )
    gaps = sorted(
        ((left[1], right[0]) for left, right in pairwise(bucket_bounds)),
        key=lambda gap: gap[0] - gap[1],
    )
    edges = sorted(
        [
            bucket_bounds[0][0],
            bucket_bounds[-1][1],
            *(edge for gap in gaps[: _ID_RANGES - 1] for edge in gap),
        ]
    )
    return any_of(
        id_col.between(lower, upper)
        for lower, upper in zip(edges[::2], edges[1::2], strict=True)
    )
