"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.sources.literals import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ke di lo mu ra se ti no vu ga le mi po zu fé ñä".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "É ß İ 漢字 🙂 x  y",
    "a\x00b \x1c c",
    "x" * 3000,
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share almost no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs or from plain texts, numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those used internally by the operator under test."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "count", "odd.name")}
    )
