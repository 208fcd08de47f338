"""Mitigate data skew by salting hot keys across several tasks.

A hot key gets several salt buckets. Each of its rows is assigned to one bucket and the matching rows
on the other side are replicated to all of them, so that a join or window by key and salt gives the
same result as by key alone. All other keys use salt 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import columns

ROWS_PER_SALT_BUCKET = 10_000

# More salt buckets per shuffle partition would only increase replication without adding parallelism.
_SALT_BUCKETS_PER_PARTITION = 4

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for under 1 / 50,000 of the work
# and is processed entirely in bucket 0.
MAX_HOT_KEYS = 50_000

KEY_HASH = "_key_hash"
SALT_COUNT = "_lanes"
SALT = "_lane"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. A collision only causes one extra key to be salted."""
    return F.xxhash64(*columns(keys)).alias(KEY_HASH)


def top_hot_keys(keys: DataFrame, weight_col: str = SALT_COUNT) -> DataFrame:
    """Return up to MAX_HOT_KEYS rows with the highest `weight_col` above 1.

    Expects one row per KEY_HASH, which breaks ties so that the result is deterministic.
    """
    return (
        keys.filter(F.col(weight_col) > 1)
        .orderBy(F.desc(weight_col), KEY_HASH)
        .limit(MAX_HOT_KEYS)
    )


def salt_bucket_count(
    row_count: Column, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> Column:
    """Return the number of salt buckets (SALT_COUNT) needed for a key with `row_count` rows."""
    return F.ceil(row_count / rows_per_lane).alias(SALT_COUNT)


def salt_rows(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Assign each row a SALT by hashing the `spread_by` columns. `hot_keys` comes from `top_hot_keys`."""
    return (
        _with_salt_count(df, hot_keys, keys)
        .withColumn(SALT, _hash_salt(spread_by))
        .drop(SALT_COUNT)
    )


def replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row for every SALT of its key. `hot_keys` comes from `top_hot_keys`."""
    return (
        _with_salt_count(df, hot_keys, keys)
        .withColumn(SALT, F.explode(_all_salts()))
        .drop(SALT_COUNT)
    )


def salt_or_replicate(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    should_replicate: Column,
) -> DataFrame:
    """Replicate rows matching `should_replicate` and salt the rest, for a DataFrame holding both join sides."""
    salts = F.when(should_replicate, _all_salts()).otherwise(
        F.array(_hash_salt(spread_by))
    )
    return (
        _with_salt_count(df, hot_keys, keys)
        .withColumn(SALT, F.explode(salts))
        .drop(SALT_COUNT)
    )


def _hash_salt(spread_by: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns(spread_by)), F.col(SALT_COUNT))


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.col(SALT_COUNT) - 1)


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        hot_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        df.select("*", key_hash(keys))
        .join(F.broadcast(hot_keys), KEY_HASH, "left")
        .withColumn(
            SALT_COUNT, F.least(F.coalesce(SALT_COUNT, F.lit(1)), F.lit(max_buckets))
        )
        .drop(KEY_HASH)
    )


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left join `df` to a lookup table with one row per key, salting hot keys to handle skew.

    Both sides must have the same key types. `spread_by` names columns that distinguish rows within a key.
    """
    hot_keys = top_hot_keys(
        df.groupBy(key_hash(keys)).agg(salt_bucket_count(F.count("*"), rows_per_lane))
    )
    return salted_join_with_hot_keys(df, table, hot_keys, keys, spread_by)


def salted_join_with_hot_keys(
    df: DataFrame,
    table: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join like `salted_lookup_join`, using precomputed `hot_keys`."""
    salted = salt_rows(df, hot_keys, keys, spread_by)
    replicated = replicate_across_salts(table, hot_keys, keys)
    return salted.join(replicated, [*keys, SALT], "left").drop(SALT)
