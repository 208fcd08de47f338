"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Identity terms are common in abusive text, so a naive classifier learns to flag neutral mentions too.
To counter this, each labeled sentence containing such a term is paired with variants that name other
groups, and the squared logit difference is added to the loss (Garg et al., 2019).

The model is a logistic regression over unigrams, word stems and bigrams. Weights are non-negative, so
surrounding toxic content with benign text cannot lower the score, regardless of document length.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.llm import arrays
from dimledger.llm.documents import filter_texts, map_texts, text_or_empty
from dimledger.llm.words import Words
from dimledger.llm.work import Workspace

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_SENTENCE = re.compile(r"[^.!?\n]+")
_STEM_LENGTHS = range(4, 8)
_TF_SATURATION = 4
_MAX_SWEEPS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization settings for training.

    Training uses at most `rows_per_class` documents from each class, sampled by hash, and the
    `max_features` features most strongly associated with the toxic class.
    """

    rows_per_class: int = 10_000
    max_features: int = 2048
    sparsity: float = 0.5
    shrinkage: float = 0.5
    counterfactual_penalty: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model: active feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(
        docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "ToxicityModel":
        """Train on the documents listed in `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

        Null labels are ignored. Texts are deduplicated and labeled toxic if any duplicate is. With no
        toxic examples, the model predicts every document as clean.
        """
        with Workspace(docs.sparkSession, "toxicity") as workspace:
            sample = workspace.save(
                _sample_labelled_texts(docs, labels, config.rows_per_class)
            )
            features = _select_toxic_features(sample, config.max_features)
            featurize = partial(_featurize, features=features)
            examples = (
                map_texts(sample, featurize, "columns array<int>, values array<double>")
                .toArrow()
                .sort_by("lot")
            )
            pairing_matrix = _build_logit_pairing_matrix(
                sample, features, config.identity_terms
            )
        weights, bias = _fit_coordinate_descent(
            examples, config.counterfactual_penalty * pairing_matrix, config
        )
        return ToxicityModel(features[weights > 0], weights[weights > 0], bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row on its full text alone and return `doc_id, score, predicted`.

        `predicted` is 1 when the score is at least 0.5. Null or empty text gets the model's minimum
        score. Duplicates and rows with a null ID are scored normally, other columns are ignored, and
        empty input produces an empty result.
        """
        texts = docs.select("doc_id", text_or_empty())
        scored = map_texts(
            texts, lambda chunk: [self.probabilities(chunk)], "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter to rows that score below 0.5, preserving all columns and avoiding a shuffle."""
        return filter_texts(docs, lambda chunk: self.probabilities(chunk) < 0.5)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a chunk."""
        rows, columns, values = _build_feature_matrix(texts, self.features)
        return arrays.sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each lowercased sentence containing identity terms, plus variants that rotate them within their groups."""
    alternatives = {
        term: [*group[k + 1 :], *group[:k]]
        for group in identity_terms
        for k, term in enumerate(group)
    }
    pattern = re.compile(_build_identity_pattern(identity_terms))
    for sentence in _SENTENCE.findall(text.lower()):
        if n_variants := max(
            (len(alternatives[term]) for term in pattern.findall(sentence)), default=0
        ):
            swaps = (
                partial(_swap_identity_term, others=alternatives, turn=variant_index)
                for variant_index in range(n_variants)
            )
            yield sentence, [pattern.sub(swap, sentence) for swap in swaps]


def _swap_identity_term(
    match: re.Match, others: dict[str, list[str]], turn: int
) -> str:
    choices = others[match[0]] or [match[0]]
    return choices[turn % len(choices)]


def _build_identity_pattern(identity_terms: Sequence[Sequence[str]]) -> str:
    terms = [re.escape(term) for group in identity_terms for term in group]
    return rf"\b(?:{'|'.join(terms)})\b" if terms else "(?!)"


def _hash_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and, for each word, the hashes of its unigram, its stems and the bigram it starts."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _ASCII_SEPARATORS,
    )
    stems = (
        (
            arrays.hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, length))
            + length
        )[words.codes]
        for length in _STEM_LENGTHS
    )
    return words, np.column_stack([words.hashes, *stems, words.phrase_hashes(2)]).view(
        np.int64
    )


def _extract_distinct_features(texts: pa.Array) -> list[pa.Array]:
    words, hashes = _hash_features(texts)
    return [
        arrays.to_lists(
            *arrays.distinct_per_row(hashes.ravel(), words.bounds * hashes.shape[1])
        )
    ]


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-feature matrix of saturated term frequencies in COO format (rows, columns, values)."""
    words, hashes = _hash_features(texts)
    feature_indices = pc.index_in(hashes.ravel(), pa.array(features))
    rows = words.rows[np.flatnonzero(feature_indices.is_valid()) // hashes.shape[1]]
    flat_indices, counts = np.unique(
        rows * len(features) + feature_indices.drop_null().to_numpy(),
        return_counts=True,
    )
    return *np.divmod(flat_indices, max(len(features), 1)), np.sqrt(
        np.minimum(counts, _TF_SATURATION)
    )


def _featurize(texts: pa.Array, features: np.ndarray) -> list[pa.Array]:
    rows, columns, values = _build_feature_matrix(texts, features)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [arrays.to_lists(columns, bounds), arrays.to_lists(values, bounds)]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample up to `rows_per_class` documents per class and return `text, toxic, lot`, deduplicated by text."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_key = F.xxhash64("doc_id")
    toxic, clean = (
        doc_labels.filter(condition).orderBy(sample_key).limit(rows_per_class)
        for condition in ("toxic", "not toxic")
    )
    sampled_docs = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return (
        sampled_docs.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("lot", F.xxhash64("text"))
    )


def _select_toxic_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Return up to `limit` features overrepresented in toxic texts, by descending log-likelihood ratio."""
    n_toxic, n_total = sample.agg(F.count_if("toxic"), F.count("*")).first()
    if not 0 < n_toxic < n_total:
        return np.zeros(0, np.int64)
    doc_features = map_texts(
        sample.select("toxic", "text"),
        _extract_distinct_features,
        "features array<long>",
    )
    counts = doc_features.select(
        "toxic", F.explode("features").alias("feature")
    ).groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("hits"), F.count("*").alias("n"))
    toxic_count = F.col("hits")
    n = F.col("n")
    toxic_rate = n_toxic / n_total

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    log_ratio = log_likelihood_term(toxic_count, n * toxic_rate) + log_likelihood_term(
        n - toxic_count, n * (1 - toxic_rate)
    )
    top_features = (
        counts.filter(toxic_count > n * toxic_rate)
        .orderBy(log_ratio.desc(), "feature")
        .limit(limit)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _build_logit_pairing_matrix(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build Q such that w'Qw sums each sentence's mean squared logit difference from its counterfactuals."""

    def compute_entries(text: str) -> list[tuple[int, int, float]]:
        entries = Counter()
        for sentence, variants in generate_counterfactuals(text, identity_terms):
            rows, columns, values = _build_feature_matrix(
                pa.array([sentence, *variants]), features
            )
            active_columns, inverse = np.unique(columns, return_inverse=True)
            dense = np.zeros((1 + len(variants), len(active_columns)))
            dense[rows, inverse] = values
            deltas = dense[1:] - dense[0]
            for i, j in product(np.flatnonzero(deltas.any(axis=0)), repeat=2):
                entries[active_columns[i], active_columns[j]] += np.mean(
                    deltas[:, i] * deltas[:, j]
                )
        return [(*cell, value) for cell, value in entries.items()]

    def compute_chunk_entries(texts: pa.Array) -> list[pa.Array]:
        entry_type = pa.struct(
            {"one": pa.int64(), "other": pa.int64(), "value": pa.float64()}
        )
        return [pa.array(map(compute_entries, texts.to_pylist()), pa.list_(entry_type))]

    identity_texts = sample.select("text").filter(
        F.col("text").rlike(f"(?iU){_build_identity_pattern(identity_terms)}")
    )
    doc_entries = map_texts(
        identity_texts,
        compute_chunk_entries,
        "entries array<struct<one: long, other: long, value: double>>",
    )
    summed_entries = (
        doc_entries.select(F.inline("entries"))
        .groupBy("one", "other")
        .sum("value")
        .toArrow()
    )
    row_indices, column_indices, totals = (
        column.to_numpy() for column in summed_entries.columns
    )
    matrix = np.zeros((len(features), len(features)))
    matrix[row_indices, column_indices] = totals
    return matrix


def _fit_coordinate_descent(
    examples: pa.Table, pairing_matrix: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimize logistic loss + w'Qw + an elastic net penalty by coordinate descent, with non-negative weights.

    The rarer a feature is in clean texts, the weaker its regularization (Wang and Manning, 2012). One
    clean example with no features is added to keep the bias finite and negative when there is no data.
    """
    feature_indices = examples["columns"].combine_chunks()
    order = np.argsort(feature_indices.flatten().to_numpy(), kind="stable")
    rows = feature_indices.value_parent_indices().to_numpy()[order]
    values = pc.list_flatten(examples["values"]).to_numpy()[order]
    bounds = np.searchsorted(
        feature_indices.flatten().to_numpy()[order], np.arange(len(pairing_matrix) + 1)
    )
    is_toxic = np.append(examples["toxic"].to_numpy(), False)

    toxic_counts = arrays.row_sums(is_toxic[rows], bounds)
    log_count_ratio = np.log((toxic_counts + 1) / (is_toxic.sum() + 1)) - np.log(
        (np.diff(bounds) - toxic_counts + 1) / ((~is_toxic).sum() + 1)
    )
    log_count_ratio = np.maximum(
        log_count_ratio * toxic_counts / (toxic_counts + 2), 0.1
    )
    l1 = config.sparsity / log_count_ratio
    l2 = config.shrinkage / log_count_ratio**2

    weights = np.zeros(len(pairing_matrix))
    bias = float(np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 0.5)))
    logits = np.full(len(is_toxic), bias)
    for sweep in range(_MAX_SWEEPS):
        for feature in np.flatnonzero(weights) if sweep % 10 else range(len(weights)):
            feature_slice = slice(bounds[feature], bounds[feature + 1])
            gradient, hessian = _loss_derivatives(
                logits[rows[feature_slice]],
                is_toxic[rows[feature_slice]],
                values[feature_slice],
            )
            gradient += (
                l1[feature]
                + l2[feature] * weights[feature]
                + 2 * (pairing_matrix[feature] @ weights)
            )
            step = -gradient / (
                hessian + l2[feature] + 2 * pairing_matrix[feature, feature] + 1e-9
            )
            step = max(min(step, 1.0), -1.0, -weights[feature])
            weights[feature] += step
            logits[rows[feature_slice]] += step * values[feature_slice]
        gradient, hessian = _loss_derivatives(logits, is_toxic, np.ones(len(is_toxic)))
        step = max(
            min(
                -(gradient + config.shrinkage * bias)
                / (hessian + config.shrinkage + 1e-9),
                1.0,
            ),
            -1.0,
        )
        bias += step
        logits += step
    return weights, float(bias)


def _loss_derivatives(
    logits: np.ndarray, is_toxic: np.ndarray, values: np.ndarray
) -> tuple[float, float]:
    """Return the first and second derivatives of the logistic loss with respect to one feature's weight."""
    scores = arrays.sigmoid(logits)
    return (scores - is_toxic) @ values, (scores * (1 - scores)) @ values**2
