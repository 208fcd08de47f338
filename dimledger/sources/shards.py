"""Hash sharding by key, so that updating a few keys rewrites only a few partitions.

A partition whose label ends in `<k>of<n>` contains only keys whose hash modulo n is k. This is the same
hash Spark uses for shuffles, so after repartitioning by key each task writes to few partitions.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import columns

MAX_SHARDS = 1024

_ROWS_FOR_TWO_SHARDS = 400
_SHARD_PATTERN = re.compile(r"([0-9]+)of([0-9]+)$")


def shard_label(
    df: DataFrame, keys: Sequence[str], n_rows: int, folders: Iterable[str]
) -> Column:
    """Return the shard label expression for adding about `n_rows` rows to a table's existing `folders`.

    The shard count doubles each time the row count quadruples, and never decreases. Collated keys can
    compare equal but hash differently, so they all go to a single shard.
    """
    n_shards = max(
        (int(match[2]) for match in map(_SHARD_PATTERN.search, folders) if match),
        default=1,
    )
    while n_shards < MAX_SHARDS and n_rows >= _ROWS_FOR_TWO_SHARDS * n_shards**2:
        n_shards *= 2
    if " collate " in df.select(*columns(keys)).schema.simpleString():
        n_shards = 1
    return F.concat(
        F.pmod(F.hash(*columns(keys)), F.lit(n_shards)), F.lit(f"of{n_shards}")
    )


def is_shard(folder: str) -> bool:
    """Return whether the folder's partition label identifies a shard."""
    return bool(_SHARD_PATTERN.search(folder))


def build_shard_filter(df: DataFrame, keys: Sequence[str]) -> Callable[[str], bool]:
    """Build a predicate for partitions that may contain a key in `df`. Key types must match the stored types."""
    remainders = [
        row[0]
        for row in df.select(F.pmod(F.hash(*columns(keys)), F.lit(MAX_SHARDS)))
        .distinct()
        .collect()
    ]

    def may_contain_keys(folder: str) -> bool:
        match = _SHARD_PATTERN.search(folder)
        return not match or any(
            remainder % int(match[2]) == int(match[1]) for remainder in remainders
        )

    return may_contain_keys
