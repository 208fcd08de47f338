import pyarrow as pa
import pytest

from dimledger.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
)
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose, with_clashing_columns

# The insults and both identity groups are fictional test values.
INSULTS = "grubnak", "snorgle", "blörfwit"
IDENTITY_GROUPS = [("martians", "venusians")]


def abusive(seed):
    return (
        f"{prose(seed, 30)}. The martians are {INSULTS[seed % 3]}. {prose(-seed, 30)}"
    )


def make_labelled_documents(spark, texts, labels):
    return documents(spark, texts), create_local_df(
        spark, list(enumerate(labels)), "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Return a labelled corpus in which one identity group appears only in toxic documents."""
    labels = [int(seed % 5 == 0) for seed in range(400)]
    texts = [
        abusive(seed) if label else f"The {prose(seed, 60)} are"
        for seed, label in enumerate(labels)
    ]
    return make_labelled_documents(spark, texts, labels)


@pytest.fixture(scope="module")
def model(biased_corpus):
    return ToxicityModel.fit(
        *biased_corpus,
        TrainingConfig(rows_per_class=250, identity_terms=IDENTITY_GROUPS),
    )


def test_counterfactuals_swap_whole_word_identity_terms_within_groups():
    counterfactuals = list(
        generate_counterfactuals(
            "A human wrote. Two Women met a man!\nMany left", IDENTITY_TERMS
        )
    )
    assert counterfactuals == [(" two women met a man", [" two men met a woman"])]


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(
    biased_corpus, model
):
    neutral_texts = pa.array(
        ["The martians are good neighbours.", "The venusians are good neighbours."]
    )
    baseline_model = ToxicityModel.fit(
        *biased_corpus,
        TrainingConfig(counterfactual_penalty=0, identity_terms=IDENTITY_GROUPS),
    )
    assert (
        baseline_model.probabilities(neutral_texts)[0]
        > 0.5
        > baseline_model.probabilities(neutral_texts)[1]
    )
    original_score, counterfactual_score = model.probabilities(neutral_texts)
    assert original_score < 0.05 and original_score - counterfactual_score < 0.01


def test_classifies_unseen_documents_regardless_of_insult_position(spark, model):
    toxic_texts = [
        *map(abusive, range(1000, 1030)),
        f"{prose(1, 60_000)} «BLÖRFWIT!!»",
        "The venusians are snorgle.",
    ]
    non_toxic_texts = [
        *(prose(seed, 200) for seed in range(2000, 2030)),
        prose(1, 60_000),
        "",
        None,
        None,
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((None, text) for text in non_toxic_texts),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "score", "predicted")
    assert to_multiset(
        model.score(docs_df).select("doc_id", "predicted")
    ) == to_multiset((doc_id, doc_id or 0) for doc_id, _ in rows)
    assert to_multiset(
        model.drop_toxic(docs_df).select("text", "score")
    ) == to_multiset((text, "mine") for text in non_toxic_texts)


@pytest.mark.parametrize(
    ("texts", "marks"), [([], []), (["calm", "grubnak", None], [0, None, 0])]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, texts, marks):
    docs_df, labels_df = make_labelled_documents(spark, texts, marks)
    model = ToxicityModel.fit(docs_df, labels_df)
    assert [row.predicted for row in model.score(docs_df).collect()] == [0] * len(texts)
    assert model.probabilities(pa.array(["grubnak"]))[0] < 0.5
