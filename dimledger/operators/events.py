"""Derive change events from a history table.

Window sizes are bounded by the number of days rather than table size: a key has at most one version per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.columns import column, columns, pack
from dimledger.functions.comparison import is_distinct_from
from dimledger.operators.timeline import old_and_new_columns
from dimledger.spec import HistorySpec


def build_change_log(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return insert, update and delete events with `effective_date`, `operation` and `old_`/`new_` columns."""
    tracked = spec.tracked(history.columns)
    version_window = spec.by_start()
    start = column(spec.start)
    end = column(spec.end)
    state = F.col("_state")
    prev_state = F.col("_before")
    versions = (
        history.filter(spec.has_days())
        .select(*columns(spec.keys), start, end, pack(tracked).alias("_state"))
        .withColumns(
            {
                "_before": F.lag(state).over(version_window),
                "_follows_on": F.datediff(
                    start, F.lag(end).over(version_window)
                ).eqNullSafe(1),
                "_is_followed": F.datediff(
                    F.lead(start).over(version_window), end
                ).eqNullSafe(1),
            }
        )
    )
    state_type = versions.schema["_state"].dataType.toNullable()
    null_state = F.lit(None).cast(state_type)

    def make_event(operation: str, day: Column, old: Column, new: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(operation).alias("operation"),
            old.alias("old"),
            new.alias("new"),
        )

    upsert = F.when(
        ~F.col("_follows_on"), make_event("insert", start, null_state, state)
    ).when(
        is_distinct_from(prev_state, state, state_type),
        make_event("update", start, prev_state, state),
    )
    delete = F.when(
        ~spec.is_current() & ~F.col("_is_followed"),
        make_event("delete", F.date_add(end, 1), state, null_state),
    )
    event = F.col("_event")
    return (
        versions.withColumn("_event", F.explode(F.array(upsert, delete)))
        .filter(event.isNotNull())
        .select(
            *columns(spec.keys),
            event["day"].alias("effective_date"),
            event["operation"].alias("operation"),
            *old_and_new_columns(event["old"], event["new"], tracked),
        )
    )


def compute_daily_churn(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count versions `opened`, `closed` and still open (`open_after`), plus `keys_touched`, per `load_date`."""
    day = F.col("load_date")
    closed_on = F.when(~spec.is_current(), F.date_add(column(spec.end), 1))
    events = F.stack(F.lit(2), column(spec.start), F.lit(True), closed_on, F.lit(False))
    daily_counts = (
        history.select(*columns(spec.keys), events.alias("load_date", "_opens"))
        .filter(F.col("_opens") | day.isNotNull())
        .groupBy(day, *columns(spec.keys))
        .agg(
            F.count_if("_opens").alias("_opened"),
            F.count_if(~F.col("_opens")).alias("_closed"),
        )
        .groupBy(day)
        .agg(
            F.sum("_opened").alias("opened"),
            F.sum("_closed").alias("closed"),
            F.count("*").alias("keys_touched"),
        )
    )

    # The unpartitioned window has only one row per day. Versions with a null (unbounded) start date sort first.
    open_after = F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy(day))
    return daily_counts.withColumn("open_after", open_after).filter(day.isNotNull())
