"""Point-in-time joins of a fact stream to a dimension history.

Facts are deduplicated by ID, however late a duplicate arrives. Unmatched facts are held for retry.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dimledger.functions.columns import column, columns, pack
from dimledger.operators.temporal_joins import point_in_time_join
from dimledger.operators.timeline import FROM_DAY, TO_DAY, valid_spans
from dimledger.sources.folders import materialize, scratch_folder
from dimledger.sources.tables import (
    PART_COLUMN,
    DEFAULT_LABEL,
    WriteOffset,
    Table,
    label_of,
)
from dimledger.spec import HistorySpec
from dimledger.streaming.sink import for_each_batch
from dimledger.streaming.state import ProcessedIdStore

# Fact statuses: matched on the first attempt, matched on retry, or still unmatched.
MATCHED = "matched"
RECOVERED = "recovered"
HELD = "held"


@dataclass(frozen=True)
class FactSpec:
    """Column names of a fact table. Rows with the same `fact_id` are duplicates."""

    fact_id: str
    keys: Sequence[str]
    time: str
    amount: str

    def day(self) -> Column:
        """Return the fact's event date."""
        return F.to_date(column(self.time))


@dataclass(frozen=True)
class FactMatcher:
    """Writes facts with their dimension version's `carry` columns to `matched`, and unmatched facts to `held`."""

    fact: FactSpec
    history: Table
    spec: HistorySpec
    carry: Sequence[str]
    matched: Table
    held: Table

    def match_arriving(
        self, uploads_df: DataFrame, arrival_order: Sequence[str], checkpoint: str
    ) -> DataStreamWriter:
        """Join each fact's first upload to the history as of processing time. Matches are never updated."""
        processed_ids = ProcessedIdStore(self.matched, uploads_df, self.fact.fact_id)
        first_upload = F.min_by(pack(uploads_df.columns), pack(arrival_order)).alias(
            "_first"
        )

        def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
            new_df = (
                processed_ids.unseen(batch_df)
                .groupBy(column(self.fact.fact_id))
                .agg(first_upload)
                .select("_first.*")
            )
            with scratch_folder(self.matched.spark, "matched-facts") as temp_dir:
                joined_df = materialize(
                    self._with_versions(materialize(new_df, temp_dir / "fresh")),
                    temp_dir / "found",
                )
                self.matched.append(joined_df.filter("matched"), F.lit(MATCHED), mark)
                self.held.append(joined_df.filter(~F.col("matched")), mark=mark)
                processed_ids.add(joined_df, mark)

        return for_each_batch(
            uploads_df, checkpoint, process_batch, [self.matched, self.held]
        )

    def retry_held(self) -> int:
        """Retry the join for held facts and return the number recovered. Do not run retries concurrently.

        Recovered facts are written before being removed from `held`, so a retry is safe to interrupt or rerun.
        """

        def join_recovered(df: DataFrame, how: str) -> DataFrame:
            return df.join(
                self.matched.read_labels([RECOVERED]), self.fact.fact_id, how
            )

        with scratch_folder(self.matched.spark, "recovered-facts") as temp_dir:
            recovered_df = materialize(
                self._with_versions(
                    join_recovered(self.held.read(), "left_anti")
                ).filter("matched"),
                temp_dir,
            )
            if n_recovered := recovered_df.count():
                self.matched.append(recovered_df, F.lit(RECOVERED))
        if not join_recovered(self.held.read(), "left_semi").isEmpty():
            self.held.rewrite(lambda df: join_recovered(df, "left_anti"))
        return n_recovered

    def read(self) -> DataFrame:
        """Return all facts with their `status`. The `carry` columns are null for held facts."""
        held_df = self.held.read().withColumn(PART_COLUMN, F.lit(HELD))
        return (
            self.matched.read_parts()
            .unionByName(held_df, allowMissingColumns=True)
            .withColumnRenamed(PART_COLUMN, "status")
        )

    def _with_versions(self, facts_df: DataFrame) -> DataFrame:
        first_day, last_day = facts_df.agg(
            F.min(self.fact.day()), F.max(self.fact.day())
        ).first()
        spans_df = valid_spans(
            self.history.read().filter(self.spec.reaches(first_day, last_day)),
            self.spec,
            self.carry,
        )
        return point_in_time_join(
            facts_df, spans_df, self.fact.keys, self.fact.day(), [self.fact.fact_id]
        )


def maintain_monthly_totals(
    facts_df: DataFrame,
    fact_spec: FactSpec,
    spans_df: DataFrame,
    group_cols: Sequence[str],
    totals: Table,
    unmatched: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Incrementally aggregate `facts` and `total` into `totals`, grouped by `month` and `group_cols`.

    `group_cols` come from `spans_df`, a history's `valid_spans`. Facts with no matching version are appended
    to `unmatched`. Each batch reads only the processed IDs near its own and the spans that overlap its
    date range, so `spans_df` should come from a stored table.
    """
    event_date = fact_spec.day()
    processed_ids = ProcessedIdStore(totals, facts_df, fact_spec.fact_id)

    def process_batch(batch_df: DataFrame, mark: WriteOffset) -> None:
        new_df = processed_ids.unseen(batch_df)
        first_day, last_day = new_df.agg(
            F.min(F.unix_date(event_date)), F.max(F.unix_date(event_date))
        ).first()
        batch_spans_df = spans_df.filter(
            (F.col(TO_DAY) >= first_day) & (F.col(FROM_DAY) <= last_day)
        )
        with scratch_folder(totals.spark, "matched-facts") as temp_dir:
            joined_df = materialize(
                point_in_time_join(
                    new_df.distinct(),
                    batch_spans_df,
                    fact_spec.keys,
                    event_date,
                    [fact_spec.fact_id],
                ),
                temp_dir,
            )
            increments_df = joined_df.filter("matched").select(
                F.substring_index(event_date.cast("string"), "-", 2).alias("month"),
                *columns(group_cols),
                F.lit(1).alias("facts"),
                F.coalesce(column(fact_spec.amount), F.lit(0)).alias("total"),
            )
            year_labels = {
                DEFAULT_LABEL,
                *(
                    year
                    for (year,) in increments_df.select(_year()).distinct().collect()
                ),
            }
            totals.rewrite(
                lambda existing_df: _aggregate_monthly_totals(
                    existing_df.unionByName(increments_df), group_cols
                ),
                _year(),
                mark,
                only=lambda folder: label_of(folder) in year_labels,
            )
            unmatched.append(joined_df.filter(~F.col("matched")), mark=mark)
            processed_ids.add(joined_df, mark)

    return for_each_batch(facts_df, checkpoint, process_batch, [unmatched])


def _year() -> Column:
    return F.substring("month", 1, 4)


def _aggregate_monthly_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy("month", *columns(group_cols)).agg(
        F.sum("facts").alias("facts"), F.sum("total").alias("total")
    )
