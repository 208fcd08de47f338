"""Point-in-time and range joins against history tables.

Joining on the key and filtering by date would compare every row of a hot key with all of its
versions in a single task. These joins avoid that skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import (
    all_not_null,
    column,
    columns,
    pack,
    unpack_struct,
)
from dimledger.functions.comparison import is_distinct_from
from dimledger.functions.days import UNBOUNDED_END, bound_as_date, date_literal
from dimledger.operators import skew
from dimledger.operators.timeline import (
    FROM_DAY,
    TO_DAY,
    old_and_new_columns,
    valid_spans,
)
from dimledger.spec import HistorySpec

_MAX_RANGE_BINS = 256


def point_in_time_join(
    facts: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    event_date: Column,
    spread_by: Sequence[str] = (),
    rows_per_lane: int = skew.ROWS_PER_SALT_BUCKET,
    drop_copies: bool = False,
) -> DataFrame:
    """Add `matched` and the attributes of the `valid_spans` row that covers each fact's `event_date`.

    The join neither drops nor duplicates facts. Facts and spans are sorted together by day, and each
    fact is forward-filled from the preceding span. Hot keys are salted by the `spread_by` columns; omit
    them only if the facts are already aggregated to a few rows per key and day. With `drop_copies`,
    those columns identify a fact, and duplicates are removed without an extra shuffle.
    """
    attribute_cols = spans.drop(*columns(keys)).drop(FROM_DAY, TO_DAY).columns
    span, epoch_day = F.col("_span"), F.col("_day")
    tagged_facts = facts.withColumns(
        {"_day": F.unix_date(event_date), "_is_fact": F.lit(True)}
    )
    span_starts = _cast_join_keys(spans, facts, keys).select(
        *columns(keys),
        F.col(FROM_DAY).alias("_day"),
        pack([TO_DAY, *attribute_cols]).alias("_span")
    )
    df = tagged_facts.unionByName(
        span_starts.filter(all_not_null(keys)), allowMissingColumns=True
    )
    partition_cols = columns(keys)
    if spread_by:
        key_stats = tagged_facts.groupBy(skew.key_hash(keys)).agg(
            skew.salt_bucket_count(F.count("*"), rows_per_lane),
            F.min(epoch_day).alias("_earliest"),
            F.max(epoch_day).alias("_latest"),
        )
        is_out_of_range = (span[TO_DAY] < F.col("_earliest")) | (
            epoch_day > F.col("_latest")
        )
        df = skew.salt_or_replicate(
            df, skew.top_hot_keys(key_stats), keys, spread_by, span.isNotNull()
        )
        df = df.filter(~is_out_of_range.eqNullSafe(True))
        partition_cols = [*partition_cols, F.col(skew.SALT)]

    sort_cols = ["_day", "_is_fact", *(spread_by if drop_copies else ())]
    window = Window.partitionBy(*partition_cols).orderBy(*columns(sort_cols))
    is_duplicate = (
        F.lag(pack(sort_cols)).over(window).eqNullSafe(pack(sort_cols))
        if drop_copies
        else F.lit(False)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    valid_span = F.when(epoch_day <= span[TO_DAY], span)
    return (
        df.withColumns(
            {
                "_span": F.last(span, ignorenulls=True).over(running_window),
                "_is_copy": is_duplicate,
            }
        )
        .filter(F.col("_is_fact") & ~F.col("_is_copy"))
        .select(
            *columns(facts.columns),
            valid_span.isNotNull().alias("matched"),
            *unpack_struct(valid_span, attribute_cols)
        )
    )


def restated_spans(
    history: DataFrame,
    states: DataFrame,
    spec: HistorySpec,
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Return the spans where backdated states differ from the history, for use with `point_in_time_join`.

    `states` has one row per key and day, with the day in the start column. A state applies until the key's
    next state, or until a version starts or ends. Each span has a `kind` ("gained" if no version was valid,
    otherwise "changed"), the `old_` and `new_` tracked columns, and the state's `attribute_cols`.
    """
    keys = columns(spec.keys)
    tracked = spec.tracked(history.columns)
    from_day = F.col(FROM_DAY)
    boundaries = F.explode(F.array(spec.first_day(), spec.last_day() + 1)).alias(
        FROM_DAY
    )
    events = states.select(
        *keys,
        spec.first_day().alias(FROM_DAY),
        *columns(attribute_cols),
        pack(tracked).alias("_new")
    )
    events = events.unionByName(
        history.filter(spec.has_days()).select(*keys, boundaries),
        allowMissingColumns=True,
    )
    old = F.when(F.col("matched"), pack(tracked))
    new = F.col("_new")
    to_day = (
        F.lead(from_day, 1, UNBOUNDED_END).over(
            spec.by_key().orderBy(from_day, new.isNotNull())
        )
        - 1
    )
    corrections = events.withColumn(TO_DAY, to_day).filter(new.isNotNull())
    history_spans = valid_spans(history, spec, tracked)
    joined = point_in_time_join(
        corrections, history_spans, spec.keys, F.date_from_unix_date(from_day)
    )
    kind = F.when(F.col("matched"), "changed").otherwise("gained").alias("kind")
    return joined.filter(
        is_distinct_from(old, new, events.schema["_new"].dataType)
    ).select(
        *keys,
        FROM_DAY,
        TO_DAY,
        kind,
        *old_and_new_columns(old, new, tracked),
        *columns(attribute_cols)
    )


def join_histories(
    left: DataFrame,
    left_spec: HistorySpec,
    right: DataFrame,
    right_spec: HistorySpec,
    pairs_per_lane: int = 10 * skew.ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join two histories on the right history's key and overlapping validity ranges.

    Returns the columns of both sides, which must have distinct names apart from the join key, and the
    inclusive overlap as `from_date` and `to_date`. Open-ended overlaps use `right_spec.open_end`.

    For a key with more than `pairs_per_lane` candidate pairs, the left rows are salted and the timeline
    is split into range bins, each holding about sqrt(n) of its n right versions. Versions are compared
    only within the bins they overlap, and each pair is emitted once, in its first shared bin.
    """
    keys = list(right_spec.keys)
    left = _with_validity_bounds(left, left_spec)
    right = _with_validity_bounds(_cast_join_keys(right, left, keys), right_spec)
    hot_keys = _plan_hot_key_bins(left, right, keys, pairs_per_lane)

    left_range = F.col("_left")
    right_range = F.col("_right")
    start = F.greatest(left_range["first"], right_range["first"])
    end = F.least(left_range["last"], right_range["last"])
    return (
        _explode_range_bins(
            skew.salt_rows(left, hot_keys, keys, [*left_spec.keys, left_spec.start]),
            "_left",
        )
        .join(
            _explode_range_bins(
                skew.replicate_across_salts(right, hot_keys, keys), "_right"
            ),
            [*keys, skew.SALT, "_page"],
        )
        .filter(
            (start <= end)
            & (F.col("_page") == F.greatest(left_range["page"], right_range["page"]))
        )
        .withColumns(
            {
                "from_date": bound_as_date(start),
                "to_date": F.coalesce(
                    bound_as_date(end), date_literal(right_spec.open_end)
                ),
            }
        )
        .drop(skew.SALT, "_page", "_left", "_right")
    )


def _cast_join_keys(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast join keys to the target's types for matching hashes. Failed or lossy casts become null and never match."""
    casts = {
        key: column(key).try_cast(field.dataType)
        for key, field in zip(keys, target.select(*columns(keys)).schema)
    }
    return df.withColumns(
        {key: F.when(cast == column(key), cast) for key, cast in casts.items()}
    )


def _with_validity_bounds(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return history.filter(spec.has_days()).withColumns(
        {"_first": spec.first_day(), "_last": spec.last_day()}
    )


def _plan_hot_key_bins(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_lane: int
) -> DataFrame:
    """Return the salt count and bin boundaries (`_cuts`) for the hottest keys.

    With up to _MAX_RANGE_BINS boundaries per key, the result is at most about 50 MB.
    """
    key_counts = left.select(
        skew.key_hash(keys), F.lit(1.0).alias("lefts"), F.lit(0.0).alias("rights")
    ).union(right.select(skew.key_hash(keys), F.lit(0.0), F.lit(1.0)))
    left_count = F.sum("lefts")
    right_count = F.greatest(F.sum("rights"), F.lit(1))
    load_factor = left_count * F.greatest(
        right_count / pairs_per_lane, F.lit(1 / skew.ROWS_PER_SALT_BUCKET)
    )

    # Right versions are replicated to every salt bucket. Cap the count so replicas never far outnumber left rows.
    salt_count = F.ceil(F.least(load_factor, left_count / right_count)).alias(
        skew.SALT_COUNT
    )
    key_stats = key_counts.groupBy(skew.KEY_HASH).agg(
        salt_count, load_factor.alias("overload")
    )
    hot_keys = skew.top_hot_keys(key_stats, "overload").drop("overload")

    bin_size = F.ceil(
        F.greatest(F.sqrt(F.size("_starts")), F.size("_starts") / _MAX_RANGE_BINS)
    )
    boundaries = F.filter("_starts", lambda _, index: index % bin_size == 0)
    return (
        right.select(skew.key_hash(keys), "_first")
        .join(F.broadcast(hot_keys), skew.KEY_HASH)
        .unionByName(hot_keys, allowMissingColumns=True)
        .groupBy(skew.KEY_HASH, skew.SALT_COUNT)
        .agg(F.sort_array(F.collect_set("_first")).alias("_starts"))
        .select(skew.KEY_HASH, skew.SALT_COUNT, boundaries.alias("_cuts"))
    )


def _explode_range_bins(versions: DataFrame, range_col: str) -> DataFrame:
    """Return one row per version and overlapping bin (`_page`), with its bounds and first bin in struct `range_col`."""

    def get_bin(day_col: str) -> Column:
        return F.coalesce(
            F.array_size(
                F.filter("_cuts", lambda boundary: boundary <= F.col(day_col))
            ),
            F.lit(0),
        )

    bounds = F.struct(
        F.col("_first").alias("first"),
        F.col("_last").alias("last"),
        get_bin("_first").alias("page"),
    )
    return (
        versions.withColumns({range_col: bounds, "_last_page": get_bin("_last")})
        .withColumn(
            "_page",
            F.explode(F.sequence(F.col(range_col)["page"], F.col("_last_page"))),
        )
        .drop("_cuts", "_first", "_last", "_last_page")
    )
