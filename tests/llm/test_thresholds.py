import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimledger.llm.signals import SIGNALS, count_signals
from dimledger.llm.thresholds import (
    RiskControl,
    ThresholdRule,
    binomial_cdf,
    screen_documents,
    upper_bound,
)
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import WORD_PATTERN, prose, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, lang string"


def reference_text_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


def reference_binomial_cdf(k, n, rate):
    return sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("ab  \n\n\r\té🙂#| \0", max_size=60) | st.text(), min_size=1))
def test_signals_match_reference_counts(texts):
    actual = dict(
        zip(SIGNALS, count_signals(pa.array(["sliced off", *texts])[1:]), strict=True)
    )
    for i, text in enumerate(texts):
        expected = reference_text_counts(text)
        assert {name: actual[name][i] for name in expected} == expected


@pytest.mark.parametrize(("k", "n"), [(0, 1), (0, 300), (7, 300), (40, 41)])
def test_cdf_and_upper_bound_match_exact_binomial(k, n):
    assert binomial_cdf(k, n, 0.03) == pytest.approx(reference_binomial_cdf(k, n, 0.03))
    assert reference_binomial_cdf(k, n, upper_bound(k, n, 0.01)) == pytest.approx(
        0.01, rel=1e-6
    )


def test_selects_strictest_cutoff_supported_by_holdout_per_stratum(spark):
    symbol_counts = {
        "prose": [n % 3 for n in range(200)],
        None: [n // 10 for n in range(200)],
        "rare": [0] * 30,
    }
    holdout_rows = [
        (f"word{n} " + "#" * count, lang)
        for lang, counts in symbol_counts.items()
        for n, count in enumerate(counts)
    ]
    holdout_rows += [("one text", "copied")] * 200
    test_rows = [
        ("#" * count, lang)
        for lang in ("prose", None, "rare", "copied", "unseen")
        for count in (2, 3, 25)
    ]
    docs_df = create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate([*test_rows, *holdout_rows])],
        DOCS_SCHEMA,
    )
    control = RiskControl(
        0.1, 0.9, [ThresholdRule("symbols", "n_symbols", 20, 0)], base="n_words = 0"
    )
    screening = screen_documents(
        docs_df, docs_df.filter(f"doc_id >= {len(test_rows)}"), control=control
    )

    expected = {}
    for lang, counts in symbol_counts.items():
        valid_cutoffs = [
            c
            for c in range(21)
            if reference_binomial_cdf(
                sum(count > c for count in counts), len(counts), 0.1
            )
            <= 0.1 / 4
        ]
        expected |= {lang: min(valid_cutoffs)} if valid_cutoffs else {}
    cutoffs = screening.cutoffs.collect()
    assert (
        {row.stratum: row.cutoffs.symbols for row in cutoffs}
        == expected
        == {"prose": 2, None: 18}
    )
    assert all(row.n_rejected / row.n_good < row.upper_bound <= 0.1 for row in cutoffs)
    rejected_df = screening.verdicts.filter(
        f"doc_id < {len(test_rows)} and not kept"
    ).select("stratum", "n_symbols")
    assert to_multiset(rejected_df) == to_multiset(
        [("prose", 3), ("prose", 25), (None, 25)]
    )


def test_returns_verdict_for_every_edge_case_row(spark):
    rows = [
        (1, None, None),
        (2, "", "en"),
        (None, prose(1, 80), None),
        *[(3, prose(2, 60_000), "en")] * 2,
    ]
    rows.append((4, "a b c " * 40, "en"))
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, DOCS_SCHEMA), "kept", "stratum", "level"
    )
    verdicts_df = screen_documents(docs_df, docs_df).verdicts.select(
        "doc_id", "base_failed", "kept"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (doc_id, doc_id in (1, 2, 4), doc_id in (None, 3))
        for doc_id in (1, 2, None, 3, 3, 4)
    )


def test_empty_input_returns_no_verdicts(spark):
    docs_df = create_local_df(spark, [], DOCS_SCHEMA)
    screening = screen_documents(docs_df, docs_df)
    assert screening.verdicts.collect() == screening.cutoffs.collect() == []
