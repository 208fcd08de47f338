"""A weakly supervised document quality classifier.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates their reliability
from their agreement (Dawid and Skene, 1979) and gives each document a posterior probability of being good.
A linear model on hashed features is then trained on these soft labels to generalise beyond the heuristics.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm import arrays
from dimledger.llm.documents import hash_sample, map_texts, text_or_empty
from dimledger.llm.signals import (
    SIGNALS_SCHEMA,
    count_signals,
    compute_repetition_flags,
    compute_text_signals,
)
from dimledger.llm.words import Words
from dimledger.llm.work import Workspace

BAD, GOOD, ABSTAIN = range(3)
# The label model is fitted on vote pattern counts, and n labellers produce up to 3 ** n patterns.
MAX_LABELLERS = 12
N_FEATURE_BUCKETS = 1 << 17

_EM_STEPS = 200
_GRADIENT_STEPS = 250
_L2 = 1e-6
_FEATURES_PER_SHARD = 1 << 19
_MAX_SHAPE_LENGTH = 16


class Labeller(NamedTuple):
    """A labelling function defined by two SQL predicates on document signals. Abstains if neither matches."""

    name: str
    bad: str
    good: str


LABELLERS = (
    Labeller("length", "n_words < 20", "n_words >= 50"),
    Labeller("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.03 * n_words"),
    Labeller(
        "plain_words", "n_plain_words < 0.8 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Labeller(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    Labeller(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Labeller(
        "capitals", "n_upper_words > 0.25 * n_words", "n_upper_words < 0.1 * n_words"
    ),
    Labeller(
        "repeats", "n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.2 * n_words"
    ),
    Labeller(
        "duplicate_lines", "n_dup_lines > 0.35 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Labeller(
        "echoes", "n_echo_words > 0.15 * n_words", "n_echo_words < 0.05 * n_words"
    ),
    Labeller(
        "vocabulary",
        "n_distinct_words < power(n_words, 0.87)",
        "n_distinct_words > power(n_words, 0.9)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: `prior[label]` is P(label) and `confusion[labeller, label, vote]` is P(vote | label)."""

    labellers: Sequence[Labeller]
    prior: np.ndarray
    confusion: np.ndarray
    n_documents: int

    @staticmethod
    def fit(
        signals: DataFrame, labellers: Sequence[Labeller] = LABELLERS
    ) -> "LabelModel":
        """Fit the model on all rows with EM, initially labelling rows with two or more BAD votes as bad."""
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(
                f"need 1 to {MAX_LABELLERS} labellers, got {len(labellers)}"
            )
        patterns = signals.groupBy(*map(_vote, labellers)).count().toArrow()
        *votes, counts = (column.to_numpy() for column in patterns.columns)
        one_hot = np.stack(votes, axis=1)[:, :, None] == np.arange(3)
        initial_bad_prob = np.minimum(one_hot[:, :, BAD].sum(axis=1), 2) ** 2 / 4
        probs = np.column_stack([initial_bad_prob, 1 - initial_bad_prob])
        for _ in range(_EM_STEPS):
            expected_counts = probs * counts[:, None]
            prior = _normalise(expected_counts.sum(axis=0) + 1)
            confusion = _normalise(
                np.einsum("pt,plv->ltv", expected_counts, one_hot) + 0.1 + np.eye(2, 3)
            )
            previous = probs
            probs = _normalise(
                prior * np.exp(np.einsum("plv,ltv->pt", one_hot, np.log(confusion)))
            )
            if np.allclose(previous, probs, rtol=0, atol=1e-7):
                break
        return LabelModel(labellers, prior, confusion, int(counts.sum()))

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.prior[:, None] * self.confusion[:, :, :ABSTAIN]
        scores = np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))
        return {
            labeller.name: float(score)
            for labeller, score in zip(self.labellers, scores, strict=True)
        }

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its signal columns."""
        log_ratios = np.log(self.confusion[:, GOOD] / self.confusion[:, BAD]).tolist()
        terms = (
            F.get(F.lit(row), _vote(labeller))
            for labeller, row in zip(self.labellers, log_ratios, strict=True)
        )
        return 1 / (
            1 + F.exp(-sum(terms, F.lit(math.log(self.prior[GOOD] / self.prior[BAD]))))
        )


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression model on the frequencies of hashed word, word shape and repetition features."""

    label_model: LabelModel
    weights: np.ndarray

    @staticmethod
    def fit(
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_rows: int = 30_000,
    ) -> "QualityScorer":
        """Fit the label model on all documents and the scorer on about `sample_rows` rows, deduplicated by text.

        Shards of the sample are fitted in parallel on the executors, and their weights are averaged.
        """
        label_model = LabelModel.fit(compute_text_signals(docs, carry=()), labellers)
        fraction = sample_rows / max(label_model.n_documents, 1)
        sample = hash_sample(
            docs.select(text_or_empty()), F.col("text"), fraction
        ).distinct()
        features = map_texts(
            sample,
            _featurize,
            f"{SIGNALS_SCHEMA}, slots array<int>, shares array<double>",
        )
        labelled = features.filter("n_words > 0").withColumn(
            "target", label_model.posterior()
        )
        with Workspace(docs.sparkSession, "weak-labels") as workspace:
            examples = workspace.save(
                labelled.select("text_hash", "slots", "shares", "target")
            )
            n_examples, n_features = examples.agg(
                F.count("*"), F.sum(F.size("slots"))
            ).first()
            shard_id = F.pmod(
                "text_hash", F.lit(math.ceil((n_features or 1) / _FEATURES_PER_SHARD))
            )
            shards = examples.withColumn("shard", shard_id).groupBy("shard")
            shard_weights = shards.applyInArrow(_fit_shard, "slot long, sum double")
            weight_sums = (
                shard_weights.groupBy("slot").agg(F.sum("sum").alias("sum")).toArrow()
            )
        weights = np.zeros(N_FEATURE_BUCKETS, np.float32)
        weights[weight_sums["slot"].to_numpy()] = weight_sums["sum"].to_numpy() / max(
            n_examples, 1
        )
        return QualityScorer(label_model, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, score, kept` for each row, where `kept` is true for scores of at least 0.5.

        Null texts and texts with no words score 0. Duplicate rows and rows with a null id are scored normally.
        Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select("doc_id", text_or_empty())
        scored = map_texts(texts, partial(_score, weights=self.weights), "score double")
        return scored.withColumn("kept", F.col("score") >= 0.5)


def _vote(labeller: Labeller) -> Column:
    return (
        F.when(F.expr(labeller.bad), BAD)
        .when(F.expr(labeller.good), GOOD)
        .otherwise(ABSTAIN)
        .alias(labeller.name)
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _hash_features(words: Words) -> np.ndarray:
    """Return three hash buckets per word: one each for the word, its shape and its repetition flags."""
    data, offsets = arrays.to_bytes(words.vocabulary)
    last_bytes = data[offsets[1:] - 1].astype(np.int64)
    suffixes = np.where(
        np.array([code > 127 or chr(code).isalpha() for code in range(256)])[
            last_bytes
        ],
        0,
        last_bytes,
    )
    shapes = np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH) // 4 << 9 | suffixes << 1
    shapes |= np.asarray(pc.utf8_is_upper(words.vocabulary))
    is_new, in_repeat, is_echo = compute_repetition_flags(words)
    hashes = (
        words.hashes,
        arrays.mix64(shapes)[words.codes],
        arrays.mix64(-1 - is_new - 2 * in_repeat - 4 * is_echo),
    )
    return arrays.hash_to_bucket(np.column_stack(hashes), N_FEATURE_BUCKETS)


def _featurize(texts: pa.Array) -> list:
    """Return each text's signals and sparse features: bucket indices, and counts normalised by word count."""
    words = Words.of(texts)
    flat_ids, counts = np.unique(
        words.rows[:, None] * N_FEATURE_BUCKETS + _hash_features(words),
        return_counts=True,
    )
    rows, ids = np.divmod(flat_ids, N_FEATURE_BUCKETS)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [
        *count_signals(texts),
        arrays.to_lists(ids, offsets),
        arrays.to_lists(counts / words.counts[rows], offsets),
    ]


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit logistic regression on soft labels with Nesterov momentum and return the weights scaled by row count.

    Each row's feature values sum to 3, so no bias term is needed and a learning rate of 1 is stable.
    """
    rows = pc.list_parent_indices(examples["slots"].combine_chunks()).to_numpy()
    buckets, indices = np.unique(
        pc.list_flatten(examples["slots"]).to_numpy().astype(np.int64),
        return_inverse=True,
    )
    values = pc.list_flatten(examples["shares"]).to_numpy()
    targets = examples["target"].to_numpy()
    row_starts = arrays.find_run_starts(rows)
    weights = previous = np.zeros(len(buckets))
    for step in range(_GRADIENT_STEPS):
        lookahead = weights + step / (step + 3) * (weights - previous)
        errors = (
            arrays.sigmoid(np.add.reduceat(lookahead[indices] * values, row_starts))
            - targets
        ) / len(targets)
        previous = weights
        weights = (
            lookahead - np.bincount(indices, errors[rows] * values) - _L2 * lookahead
        )
    return pa.table({"slot": buckets, "sum": weights * len(targets)})


def _score(texts: pa.Array, weights: np.ndarray) -> list[np.ndarray]:
    words = Words.of(texts)
    totals = np.bincount(
        words.rows,
        sum(weights[buckets] for buckets in _hash_features(words).T),
        len(texts),
    )
    return [
        np.where(
            words.counts > 0, arrays.sigmoid(totals / np.maximum(words.counts, 1)), 0.0
        )
    ]
