"""Quality rules with cutoffs calibrated to bound the false rejection rate.

All rules share a grid of levels running from their lenient to their strict cutoff. Documents labeled
good form a holdout set: they are used only to test the grid, which is fixed in advance. Each stratum
advances to the next level while an exact binomial test shows that its false rejection rate is below
the limit. Fixed-sequence testing over levels and a Bonferroni correction over strata make the guarantee
hold for all strata simultaneously (Learn then Test; Angelopoulos et al., 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import column
from dimledger.llm.signals import compute_text_signals
from dimledger.llm.work import Workspace, broadcast_if_small, stored

_BISECTION_STEPS = 40


@dataclass(frozen=True)
class ThresholdRule:
    """A rule that rejects a document when `measure`, a SQL expression over its signals, violates the cutoff.

    The cutoff is an upper bound if `strict` is less than `lenient`, and a lower bound otherwise. A null measure passes.
    """

    name: str
    measure: str
    lenient: float
    strict: float


RULES = (
    ThresholdRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.1),
    ThresholdRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.4),
    ThresholdRule("echoes", "try_divide(n_echo_words, n_words)", 0.6, 0.15),
    ThresholdRule("capitals", "try_divide(n_upper_words, n_words)", 0.9, 0.2),
    ThresholdRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", 0.7, 0.2
    ),
    ThresholdRule("long_words", "try_divide(word_chars, n_words)", 30.0, 12.0),
    ThresholdRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings for cutoff calibration.

    With probability `confidence`, the rules reject at most `max_false_rejection` of each stratum's good documents.
    Documents matching the SQL condition `base` are always rejected and are excluded from this guarantee.
    """

    max_false_rejection: float = 0.03
    confidence: float = 0.95
    rules: Sequence[ThresholdRule] = RULES
    top_level: int = 20
    base: str = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0 < self.confidence < 1
            and self.top_level > 0
        ):
            raise ValueError(
                "the rate and the confidence must lie between 0 and 1, and top_level be positive"
            )
        if not self.rules or any(rule.lenient == rule.strict for rule in self.rules):
            raise ValueError(
                "need at least one rule, and two different cutoffs for each"
            )


@dataclass(frozen=True)
class ScreeningResult:
    """The result of `screen_documents`.

    `verdicts` has `doc_id, stratum`, the signals and `base_failed, failed_rules, kept` for each input row.
    `cutoffs` has `stratum, level, n_good, n_rejected, upper_bound, cutoffs` for each certified stratum.
    """

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_documents(
    docs: DataFrame,
    good_docs: DataFrame,
    stratum: str = "lang",
    control: RiskControl = RiskControl(),
) -> ScreeningResult:
    """Calibrate cutoffs per `stratum` on documents whose `doc_id` is in `good_docs`, then apply them to all `docs`.

    If a stratum has too few good documents to certify any level, only the base condition applies.
    Duplicate texts count once during calibration, and a measure equal to the cutoff passes. Null is
    its own stratum, and null text is treated as empty. Every row gets a verdict, including duplicates
    and rows with a null ID. Other columns are ignored, and empty input produces empty results.
    """
    stratified_docs = docs.select(
        "doc_id", column(stratum).cast("string").alias("stratum"), "text"
    )
    signals = stored(
        compute_text_signals(stratified_docs, ["doc_id", "stratum"]), "signals"
    )
    signals = signals.withColumn("base_failed", F.expr(control.base))
    holdout = signals.filter("not base_failed").join(
        good_docs.select("doc_id"), "doc_id", "left_semi"
    )
    cutoffs = _calibrate_levels(holdout, control)

    levels = cutoffs.selectExpr("stratum AS certified", "level")
    levels = broadcast_if_small(
        levels, 32 + F.coalesce(F.octet_length("certified"), F.lit(0))
    )
    failures = (
        F.when(_first_rejecting_level(rule, control) <= F.col("level"), rule.name)
        for rule in control.rules
    )
    verdicts = signals.join(levels, F.expr("stratum <=> certified"), "left")
    verdicts = verdicts.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop("certified", "level")
    return ScreeningResult(
        verdicts.withColumn(
            "kept", F.expr("not base_failed and size(failed_rules) = 0")
        ),
        cutoffs,
    )


def binomial_cdf(k: int, n: int, rate: float) -> float:
    """Return the exact probability of at most `k` successes in `n` trials."""
    successes = np.arange(k)
    log_ratios = np.log((n - successes) / (successes + 1) * rate / (1 - rate))
    log_terms = n * np.log1p(-rate) + np.cumulative_sum(
        log_ratios, include_initial=True
    )
    return float(np.exp(np.logaddexp.reduce(log_terms)))


def upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which `binomial_cdf(k, n, rate)` equals `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if binomial_cdf(k, n, middle) > alpha else (low, middle)
        )
    return high


def _build_cutoff_grid(rule: ThresholdRule, control: RiskControl) -> Column:
    return F.lit(
        np.linspace(rule.lenient, rule.strict, control.top_level + 1).round(12).tolist()
    )


def _first_rejecting_level(rule: ThresholdRule, control: RiskControl) -> Column:
    """Return the lowest level at which the rule rejects a document, or `top_level + 1` if it never does."""
    measure = F.expr(rule.measure)
    sign = 1 if rule.strict < rule.lenient else -1
    violated_cutoffs = F.filter(
        _build_cutoff_grid(rule, control), lambda cutoff: sign * measure > sign * cutoff
    )
    return control.top_level + 1 - F.size(violated_cutoffs)


def _calibrate_levels(holdout: DataFrame, control: RiskControl) -> DataFrame:
    """Find the highest certified level per stratum from the holdout's histogram of first rejecting levels."""
    first_level = F.array_min(
        F.array(*(_first_rejecting_level(rule, control) for rule in control.rules))
    ).alias("level")
    with Workspace(holdout.sparkSession, "thresholds") as workspace:
        distinct_holdout = holdout.select(
            "stratum", "text_hash", first_level
        ).distinct()
        histograms = workspace.save(
            distinct_holdout.groupBy("stratum", "level").count()
        )
        alpha = (1 - control.confidence) / max(
            histograms.select("stratum").distinct().count(), 1
        )

        def calibrate_stratum(histogram: pa.Table) -> pa.Table:
            counts = np.zeros(control.top_level + 2, np.int64)
            counts[histogram["level"].to_numpy()] = histogram["count"].to_numpy()
            *rejection_counts, n_good = np.cumsum(counts).tolist()
            certified_counts = list(
                takewhile(
                    lambda k: binomial_cdf(k, n_good, control.max_false_rejection)
                    <= alpha,
                    rejection_counts,
                )
            )
            n_rejected = certified_counts[-1] if certified_counts else 0
            stats = {
                "level": [len(certified_counts) - 1],
                "n_good": [n_good],
                "n_rejected": [n_rejected],
            }
            bound = upper_bound(n_rejected, n_good, alpha)
            return pa.table(
                {"stratum": histogram["stratum"][:1], **stats, "upper_bound": [bound]}
            )

        schema = "stratum string, level long, n_good long, n_rejected long, upper_bound double"
        certified = (
            histograms.groupBy("stratum")
            .applyInArrow(calibrate_stratum, schema)
            .filter("level >= 0")
        )
        cutoff_cols = (
            F.get(_build_cutoff_grid(rule, control), F.col("level").cast("int")).alias(
                rule.name
            )
            for rule in control.rules
        )
        return stored(
            certified.withColumn("cutoffs", F.struct(*cutoff_cols)), "cutoffs"
        )
