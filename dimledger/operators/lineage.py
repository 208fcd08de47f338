"""Track an entity across changes of its business key."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import all_not_null, column, pack
from dimledger.operators.skew import salted_lookup_join
from dimledger.sources.folders import materialize, new_work_folder, scratch_folder
from dimledger.spec import HistorySpec


def find_predecessors(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each `key` of a single-key history with its `predecessor`, or null if it has none.

    A key succeeds another if its first version starts the day after the other's last one ends and
    both have the same tracked values, none of them null. If several keys match, the smallest is used.
    """
    if len(spec.keys) != 1:
        raise ValueError("key lineage needs a history with a single key column")
    tracked = spec.tracked(history.columns)

    def build_join_key(day: Column) -> Column:
        return F.when(
            day.isNotNull() & all_not_null(tracked),
            F.struct(day.alias("day"), pack(tracked).alias("state")),
        )

    key_boundaries = (
        history.filter(spec.has_days())
        .groupBy(column(spec.keys[0]).alias("key"))
        .agg(
            F.min_by(
                build_join_key(F.unix_date(column(spec.start))), spec.first_day()
            ).alias("arrival"),
            F.max_by(
                build_join_key(F.unix_date(column(spec.end)) + 1), spec.first_day()
            ).alias("departure"),
        )
    )
    predecessors = (
        key_boundaries.filter(F.col("departure").isNotNull())
        .groupBy(F.col("departure").alias("arrival"))
        .agg(F.min("key").alias("predecessor"))
    )
    return salted_lookup_join(
        key_boundaries.select("key", "arrival"), predecessors, ["arrival"], ["key"]
    ).select("key", "predecessor")


def trace_origins(links: DataFrame) -> DataFrame:
    """Add each key's root (`origin`) and distance to it (`hops`) to acyclic `key`, `predecessor` links.

    Uses pointer jumping, so a chain of n keys takes O(log n) iterations. Only keys with a predecessor
    are processed, and each iteration is materialized to truncate the Spark lineage.
    """
    spark = links.sparkSession
    links = materialize(links, new_work_folder(spark, "key-links"))
    has_predecessor = F.col("predecessor").isNotNull()
    origins = links.filter(~has_predecessor).withColumns(
        {"origin": F.col("key"), "hops": F.lit(0)}
    )
    paths = links.filter(has_predecessor).withColumns(
        {"origin": F.col("predecessor"), "hops": F.lit(1), "arrived": F.lit(False)}
    )
    with ExitStack() as stack:
        while not paths.filter(~F.col("arrived")).isEmpty():
            paths = materialize(
                _jump_pointers(paths),
                stack.enter_context(scratch_folder(spark, "key-paths")),
            )
        resolved = materialize(
            paths.drop("arrived"), new_work_folder(spark, "key-origins")
        )
    return origins.unionByName(resolved)


def _jump_pointers(paths: DataFrame) -> DataFrame:
    ancestor_path = F.col("onward")
    ancestors = paths.select(
        F.col("key").alias("origin"),
        F.struct("origin", "hops", "arrived").alias("onward"),
    )
    extended_paths = salted_lookup_join(
        paths.filter(~F.col("arrived")), ancestors, ["origin"], ["key"]
    ).select(
        "key",
        "predecessor",
        F.coalesce(ancestor_path["origin"], "origin").alias("origin"),
        (F.col("hops") + F.coalesce(ancestor_path["hops"], F.lit(0))).alias("hops"),
        F.coalesce(ancestor_path["arrived"], F.lit(True)).alias("arrived"),
    )
    return paths.filter("arrived").unionByName(extended_paths)
