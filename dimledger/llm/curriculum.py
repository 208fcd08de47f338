"""Curriculum sampling: mix sources using weights that change during training.

A schedule defines a source's weight at fixed times (knots), with linear interpolation between them. Its
integral is the source's cumulative demand in words. Inverting the integral maps a document's word offset
within its source, across epochs, to a scheduled time. Sorting by that time interleaves the sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import pack
from dimledger.llm.documents import deduplicate_by_id, text_or_empty
from dimledger.llm.work import Workspace, broadcast_if_small, with_prefix_sum

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """Sampling configuration: knot times, word budget as a multiple of the corpus size, epoch limit and seed."""

    knots: Sequence[float] = (0.0, 1.0)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        is_increasing = len(self.knots) > 1 and all(
            start < end for start, end in pairwise(self.knots)
        )
        if not is_increasing or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                f"need two or more rising knots, a budget and at least one epoch: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a corpus.

    `sizes` has `doc_id, source, size, source_size, target` for every document. `draws` has `doc_id,
    epoch, size, time, position` for every draw, where `position` is its word offset in the training stream.
    """

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return `sizes` with each document's sampled word count (`taken`), `n_draws` and `first_position`."""
        draw_stats = self.draws.groupBy("doc_id").agg(
            F.sum("size").alias("taken"),
            F.count("*").alias("n_draws"),
            F.min("position").alias("first_position"),
        )
        return self.sizes.join(draw_stats, "doc_id", "left").fillna(
            0, ["taken", "n_draws"]
        )

    def training_stream(self) -> DataFrame:
        """Return one row per draw with the original document columns, range-partitioned and sorted by position."""
        doc_structs = self.docs.select("doc_id", pack(self.docs.columns).alias("row"))
        return (
            doc_structs.join(self.draws.select("doc_id", "position"), "doc_id")
            .orderBy("position")
            .select("row.*")
        )


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, curriculum: Curriculum = Curriculum()
) -> Mixture:
    """Plan document order and repetition from `schedules`, which has one `source, weights` row per source.

    The budget is allocated in proportion to the integral of each source's weights. Targets are capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources. Documents are
    sampled whole, in a seeded order, so a source deviates from its target by at most half a document.

    Null is a valid source. Sources without a schedule and texts that are null or have no words are never
    sampled. Rows are deduplicated by id, rows with a null id are dropped, and ties in scheduled time are
    broken by ascending id. An empty input produces an empty plan.
    """
    docs = deduplicate_by_id(docs)
    output_workspace = Workspace(docs.sparkSession, "mixture")
    with Workspace(docs.sparkSession, "curriculum") as workspace:
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("size")
        )
        sort_key = F.xxhash64("doc_id", F.lit(curriculum.seed)).alias("lot")
        doc_sizes = workspace.save(
            docs.select("doc_id", "source", word_count, sort_key)
        )
        doc_offsets = with_prefix_sum(
            doc_sizes, ["source", "lot", "doc_id"], F.col("size"), "before", workspace
        )
        totals = doc_offsets.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("origin")
        )
        sources = workspace.save(
            _join_on_source(totals, _validate_schedules(schedules, curriculum))
        )
        row_bytes = (
            F.expr("coalesce(octet_length(string(source)), 0)")
            + 8 * len(curriculum.knots)
            + 64
        )
        targets = broadcast_if_small(_with_targets(sources, curriculum), row_bytes)
        doc_targets = output_workspace.save(_join_on_source(doc_offsets, targets))

        epochs = doc_targets.filter("size > 0").withColumn(
            "epoch", F.explode(F.lit(list(range(curriculum.max_epochs))))
        )
        midpoint = F.expr("epoch * source_size + before - origin + size / 2")
        sampled = epochs.filter(midpoint < F.col("target")).withColumn(
            "progress", midpoint / F.col("target")
        )
        scheduled = workspace.save(
            sampled.select(
                "doc_id",
                "epoch",
                "size",
                _progress_to_time(F.col("progress"), curriculum.knots),
            )
        )
        draws = with_prefix_sum(
            scheduled,
            ["time", "doc_id", "epoch"],
            F.col("size"),
            "position",
            output_workspace,
        )
    return Mixture(
        docs,
        doc_targets.select("doc_id", "source", "size", "source_size", "target"),
        draws,
    )


def build_ramped_schedules(
    docs: DataFrame, mean_weights: Sequence[float], ramp: float = 0.5
) -> DataFrame:
    """Build two-knot schedules, assigning `mean_weights` round-robin to sources in code point order, nulls last.

    Each weight starts a fraction `ramp` of the way from its mean to a uniform mix and ends at the opposite offset.
    """
    workspace = Workspace(docs.sparkSession, "schedules")
    sources = workspace.save(docs.select("source").distinct())
    ranked = with_prefix_sum(
        sources, [F.col("source").asc_nulls_last()], F.lit(1), "rank", workspace
    )
    mean = F.get(
        F.lit([float(weight) for weight in mean_weights]),
        (F.col("rank") % len(mean_weights)).cast("int"),
    )
    offset = ramp * (sum(mean_weights) / len(mean_weights) - mean)
    return workspace.save(
        ranked.select("source", F.array(mean + offset, mean - offset).alias("weights"))
    )


def _validate_schedules(schedules: DataFrame, curriculum: Curriculum) -> DataFrame:
    schedules = schedules.select("source", F.col("weights").cast("array<double>"))
    has_valid_weights = F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    n_valid = F.count_if(
        has_valid_weights & (F.size("weights") == len(curriculum.knots))
    )
    validation_results = schedules.groupBy("source").agg(
        ((n_valid == 1) & (F.count("*") == 1)).alias("sound")
    )
    if invalid_row := validation_results.filter("not sound").first():
        raise ValueError(
            f"source {invalid_row.source!r} needs one schedule with a finite weight of 0 or more per knot"
        )
    return schedules


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    renamed_lookup = lookup_df.withColumnRenamed("source", "_source")
    return df.join(renamed_lookup, F.expr("source <=> _source"), "left").drop("_source")


def _cumulative_weights_at_knots(knots: Sequence[float]) -> list[Column]:
    """Integrate the `weights` column from the first knot to each knot using the trapezoidal rule."""
    weights = F.col("weights")
    areas = (
        (weights[k] + weights[k + 1]) / 2 * (end - start)
        for k, (start, end) in enumerate(pairwise(knots))
    )
    return list(accumulate(areas, initial=F.lit(0.0)))


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add `target` word counts by water-filling: scale up demand until uncapped sources use the remaining budget."""
    demand = F.coalesce(_cumulative_weights_at_knots(curriculum.knots)[-1], F.lit(0.0))
    max_words = F.col("source_size") * curriculum.max_epochs
    scale = 0.0
    while True:
        is_capped = scale * demand >= max_words
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, demand)),
        )
        corpus_size, capped_words, uncapped_demand = sources.agg(*sums).first()
        next_scale = (
            (curriculum.budget * corpus_size - capped_words) / uncapped_demand
            if uncapped_demand
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(scale * demand, max_words.cast("double"))
            )
        scale = next_scale


def _progress_to_time(progress: Column, knots: Sequence[float]) -> Column:
    """Return the time at which a source reaches the `progress` fraction of its demand, solving a quadratic per segment."""
    demands = _cumulative_weights_at_knots(knots)
    weights = F.col("weights")
    target_demand = progress * demands[-1]
    times = []
    for k, (start, end) in enumerate(pairwise(knots)):
        remaining = target_demand - demands[k]
        slope = (weights[k + 1] - weights[k]) / (end - start)
        weight_at_target = F.sqrt(
            F.greatest(weights[k] * weights[k] + 2 * slope * remaining, F.lit(0.0))
        )
        elapsed = F.coalesce(
            F.try_divide(2 * remaining, weights[k] + weight_at_target), F.lit(0.0)
        )
        times.append(F.when(target_demand < demands[k + 1], start + elapsed))
    return F.coalesce(*times, F.lit(float(knots[-1]))).alias("time")
