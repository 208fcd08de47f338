"""Deduplicate raw rows to one row per key. All operators here aggregate before they shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import (
    all_not_null,
    column,
    columns,
    resolve_column_name,
    pack,
    unpack_struct,
)
from dimledger.operators import skew

# Values of the `verdict` column added by `screen_rows`.
LOAD = "load"
NULL_KEY = "null_key"
CONFLICT = "conflict"


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count as `copies`."""
    return df.groupBy(*columns(df.columns)).agg(F.count("*").alias("copies"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and their number of distinct rows as `variants`."""
    return (
        count_copies(df)
        .groupBy(*columns(keys))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
    )


def screen_rows(
    df: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
    rows_per_lane: int = skew.ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Deduplicate rows, adding their number of `copies` and a `verdict`: NULL_KEY, CONFLICT or LOAD.

    Rows conflict if they match on `keys` and `within` but differ in other columns. The `within` columns
    are nullable and compared with null-safe equality.
    """
    deduped = count_copies(df).withColumn("_identity", pack([*keys, *within]))
    variants = F.col("_variants")
    conflicts = (
        deduped.groupBy("_identity")
        .agg(F.count_if(F.col("copies") > 0).alias("_variants"))
        .filter(variants > 1)
    )
    salt_counts = conflicts.groupBy(skew.key_hash(["_identity"])).agg(
        skew.salt_bucket_count(F.sum(variants), rows_per_lane)
    )
    joined = skew.salted_join_with_hot_keys(
        deduped, conflicts, skew.top_hot_keys(salt_counts), ["_identity"], df.columns
    )
    verdict = (
        F.when(~all_not_null(keys), NULL_KEY)
        .when(variants.isNull(), LOAD)
        .otherwise(CONFLICT)
    )
    return joined.select(*columns(df.columns), "copies", verdict.alias("verdict"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns. Nulls sort lowest."""
    non_key_cols = [
        name for name in df.columns if resolve_column_name(name, keys) is None
    ]
    latest = df.groupBy(*columns(keys)).agg(
        F.max_by(pack(non_key_cols), pack(order_by)).alias("_latest")
    )
    return latest.select(
        *columns(keys), *unpack_struct(F.col("_latest"), non_key_cols)
    ).select(*columns(df.columns))


def profile_keys(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Profile the uniqueness of each non-empty subset of the candidate key columns.

    Returns `key_columns`, `distinct_keys`, `repeated_keys`, `largest_group` and `is_unique`. A subset's
    groups are rolled up from those of its smallest parent: the one that adds the missing column with the
    lowest cardinality. The number of subsets doubles with every candidate, so pass only plausible ones.
    """
    cardinalities = df.agg(
        *(F.approx_count_distinct(column(name)) for name in candidates)
    ).first()
    names = [name for _, name in sorted(zip(cardinalities, candidates, strict=True))]
    groups = count_copies(df.select(*columns(names))).withColumnRenamed(
        "copies", "_count"
    )
    groups = groups.withColumns(
        {"_subset": F.lit(2 ** len(names) - 1), "_size": F.lit(None).cast("long")}
    )
    for _ in names:
        groups = _roll_up(groups, names)

    all_subsets = df.sparkSession.range(1, 2 ** len(names), numPartitions=1).selectExpr(
        "id", "0", "0"
    )
    label = F.concat_ws(
        ",",
        *(
            F.when(F.getbit("_subset", F.lit(names.index(name))) == 1, name)
            for name in candidates
        )
    )
    return (
        groups.select("_subset", "_size", "_count")
        .union(all_subsets)
        .groupBy(label.alias("key_columns"))
        .agg(
            F.sum("_count").alias("distinct_keys"),
            F.sum(F.when(F.col("_size") > 1, F.col("_count")).otherwise(0)).alias(
                "repeated_keys"
            ),
            F.max("_size").alias("largest_group"),
        )
        .withColumn("is_unique", F.col("repeated_keys") == 0)
    )


def _roll_up(groups: DataFrame, names: Sequence[str]) -> DataFrame:
    """Aggregate each subset's groups into those of its child subsets and into a histogram of group sizes.

    `_subset` is a bitmask over `names`. A row with a null `_size` is a group of `_count` rows; any other row
    is a histogram entry counting groups of that size. A child omits one of its parent's leading columns.
    """
    subset = F.col("_subset")
    is_group = F.col("_size").isNull()
    dropped_bit = F.col("_dropped")
    bits = [1 << position for position in range(len(names))]
    droppable_bits = (
        F.when(is_group & ((subset + 1) % (2 * bit) == 0) & (subset != bit), bit)
        for bit in bits
    )
    is_histogram = dropped_bit == 0
    values = (
        F.when(~is_histogram & (dropped_bit != bit), column(name)).alias(name)
        for bit, name in zip(bits, names)
    )
    size = F.when(is_histogram, F.coalesce("_size", "_count")).alias("_size")
    return (
        groups.withColumn("_dropped", F.explode(F.array(F.lit(0), *droppable_bits)))
        .filter(dropped_bit.isNotNull())
        .groupBy((subset - dropped_bit).alias("_subset"), size, *values)
        .agg(
            F.sum(F.when(is_histogram & is_group, 1).otherwise(F.col("_count"))).alias(
                "_count"
            )
        )
    )
