"""Low-cost estimates with known error bounds, for sizing loads and detecting broken exports."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import all_not_null, column, columns, pack
from dimledger.functions.comparison import to_comparable
from dimledger.operators.versions import align_source, current_rows
from dimledger.spec import HistorySpec

# A theta sketch of 2 ** 14 entries is exact up to that many keys and has a standard error of 0.8% above that.
_SKETCH_SIZE_LOG2 = 14

# A frequent-items sketch tracking m items over N rows has a count error below this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5

_SAMPLING_RISK = 1e-12
_SAMPLING_SALT = "change rate"


def estimate_daily_key_counts(
    df: DataFrame, keys: Sequence[str], day: Column
) -> DataFrame:
    """Return the exact `row_count` and approximate distinct `keys` and cumulative `keys_so_far` per `day`.

    Only one sketch per task and day is shuffled, and the cumulative union processes one row per day.
    """
    daily_sketches = (
        df.filter(all_not_null(keys))
        .groupBy(day.alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64(*columns(keys)), _SKETCH_SIZE_LOG2).alias(
                "sketch"
            ),
        )
    )
    cumulative_sketch = F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2).over(
        Window.orderBy("day")
    )
    return daily_sketches.select(
        "day",
        "row_count",
        F.theta_sketch_estimate("sketch").alias("keys"),
        F.theta_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def estimate_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters with one sketch: all keys with at least `share` of the rows and none below `share / 2`.

    The error in `row_estimate` is less than `0.1 * share * total_rows`, and `total_rows` is exact.
    """
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(10 * _FREQUENT_ITEMS_ERROR / share)
    top_k = F.call_function(
        "approx_top_k", column(key), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        df.filter(column(key).isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .select(
            F.col("item").alias(key), F.col("count").alias("row_estimate"), "total_rows"
        )
    )


def estimate_version_lifetimes(
    history: DataFrame,
    spec: HistorySpec,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the count of closed `versions` and approximate quantiles of their duration in days per `end_year`."""
    duration_days = F.datediff(column(spec.end), column(spec.start)) + 1
    estimates = F.percentile_approx(
        duration_days, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        history.filter(~spec.is_current() & (duration_days > 0))
        .groupBy(F.year(column(spec.end)).alias("end_year"))
        .agg(
            F.count("*").alias("versions"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_change_rate(
    source: DataFrame, history: DataFrame, spec: HistorySpec, tolerance: float = 0.02
) -> DataFrame:
    """Estimate the `share` of keys that a full refresh would classify as new, changed, unchanged or missing.

    Hash-based sampling selects the same keys on both sides, so only a fixed-size sample is shuffled.
    Hoeffding's bound sets the sample size so that each share is within `tolerance` with high probability.
    Populations smaller than the sample size are counted exactly.
    """
    keys = columns(spec.keys)
    tracked = pack(spec.tracked(history.columns)).alias("_state")
    incoming = align_source(source, history, spec).select(
        *keys, tracked, F.lit(True).alias("_offered")
    )
    current = current_rows(history, spec).select(
        *keys, tracked, F.lit(False).alias("_offered")
    )
    combined = incoming.unionByName(current)

    sample_size = math.log(2 / _SAMPLING_RISK) / (2 * tolerance**2)
    sample_rate = combined.agg(
        F.lit(sample_size) / (F.approx_count_distinct(F.xxhash64(*keys)) + 1)
    ).scalar()
    uniform_hash = F.xxhash64(F.lit(_SAMPLING_SALT), *keys) / 2.0**64 + 0.5

    state = to_comparable(F.col("_state"), combined.schema["_state"].dataType)
    change_type = (
        F.when(F.bool_and("_offered"), "new")
        .when(~F.bool_or("_offered"), "missing")
        .when(F.min(state) == F.max(state), "unchanged")
        .otherwise("changed")
    )
    kinds = ["new", "changed", "unchanged", "missing"]
    shares = [
        F.coalesce(F.avg((F.col("_kind") == kind).cast("int")), F.lit(0.0)).alias(kind)
        for kind in kinds
    ]
    sampled = (
        combined.filter(uniform_hash <= sample_rate)
        .groupBy(*keys)
        .agg(change_type.alias("_kind"))
    )
    return sampled.agg(*shares).unpivot([], kinds, "change_type", "share")
