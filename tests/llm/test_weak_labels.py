import numpy as np
import pytest

from dimledger.llm.weak_labels import GOOD, Labeller, LabelModel, QualityScorer
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose, with_clashing_columns


def make_low_quality_text(seed):
    """Generate text with one of four quality defects, selected by the seed."""
    words = prose(seed, 120).split()
    variants = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:20] * 6),
        " ".join(word for word in words[:3] for _ in range(40)),
        "\n".join([" ".join(words[:12])] * 10),
    ]
    return variants[seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.5]
    coverage = [0.5, 0.9, 0.7, 1.0, 1.0]
    true_labels = rng.random(8000) < 0.7
    votes = np.where(
        rng.random((8000, 5)) < coverage,
        true_labels[:, None] == (rng.random((8000, 5)) < accuracies),
        -1,
    )
    rows = list(zip(true_labels.tolist(), votes.tolist(), strict=True))
    votes_df = create_local_df(spark, rows, "truth boolean, votes array<int>")
    model = LabelModel.fit(
        votes_df,
        [Labeller(f"l{n}", f"votes[{n}] = 0", f"votes[{n}] = 1") for n in range(5)],
    )

    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    assert model.prior[GOOD] == pytest.approx(0.7, abs=0.03)
    n_majority_correct = np.sum(
        ((votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)) == true_labels
    )
    assert (
        votes_df.filter((model.posterior() > 0.5) == votes_df.truth).count()
        > n_majority_correct
    )


def test_quality_scorer_classifies_unseen_documents(spark):
    corpus = [
        make_low_quality_text(seed) if seed % 5 == 0 else prose(seed, 40 + seed % 200)
        for seed in range(600)
    ]
    scorer = QualityScorer.fit(documents(spark, [*corpus, None, ""]), sample_rows=400)

    high_quality_texts = [
        *(prose(seed, 100) for seed in range(1000, 1040)),
        prose(1, 20_000),
    ]
    rows = [
        *((1, text) for text in high_quality_texts),
        *((0, make_low_quality_text(seed)) for seed in range(2000, 2040)),
    ]
    rows += [
        (None, high_quality_texts[0]),
        (None, high_quality_texts[0]),
        (0, None),
        (0, ""),
        (0, " \n"),
    ]
    scored_df = scorer.score(
        with_clashing_columns(documents(spark, rows), "score", "kept")
    )
    assert to_multiset(scored_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, doc_id != 0) for doc_id, _ in rows
    )
    assert scored_df.filter("score = 0").count() == 3


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert QualityScorer.fit(docs_df).score(docs_df).collect() == []
