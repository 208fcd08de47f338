import hashlib
import random
import re
from collections import defaultdict

import pytest

from dimledger.llm import work
from dimledger.llm.repeats import RepeatIndex
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def brute_force_repeated_spans(texts, width):
    seen, result = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + width] = b"x" * width
        seen.update(windows)
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return result


def brute_force_maximal_repeats(texts, min_length):
    occurrences_by_passage = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left_context = text[start - 1] if start else doc_id
                right_context = text[end : end + 1] or doc_id
                occurrences_by_passage[text[start:end]].append(
                    (doc_id, start, left_context, right_context)
                )
    for passage, occurrences in occurrences_by_passage.items():
        doc_ids, starts, left_contexts, right_contexts = zip(*occurrences, strict=True)
        if (
            min(len(set(doc_ids)), len(set(left_contexts)), len(set(right_contexts)))
            > 1
        ):
            digest = hashlib.sha256(passage.encode()).hexdigest()
            yield from (
                (digest, len(passage), len(occurrences), *location)
                for location in zip(doc_ids, starts, strict=True)
            )


def collect_cleaned_documents(index):
    rows = index.deduplicated().collect()
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    }


def test_substring_deduplication_matches_brute_force(spark):
    base_text = prose(1, 400)
    long_text = prose(2, 40_000)
    passage = prose(3, 70)
    ascii_text = "".join(map(chr, range(40, 120)))
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(20)),
        *(
            f"{prose(100 + seed, seed % 9)} {passage} {prose(400 + seed, seed % 7)}"
            for seed in range(150)
        ),
        *(long_text, f"before {long_text}", replace_random_words(long_text, 1, 300)),
        *(
            "ab " * 30_000,
            "start " + "ab " * 50_000 + "end",
            f"{passage}\n" * 50,
            prose(4, 30) * 3,
        ),
        *(
            ascii_text,
            f"!{ascii_text[:49]}!",
            f"#{ascii_text[10:60]}#",
            ascii_text[:25],
            ascii_text[25:50],
            ascii_text[:50],
        ),
        *("é" * 30 + "ä", "é" * 30 + "ö"),
        *EDGE_CASE_TEXTS * 2,
    ]
    assert collect_cleaned_documents(
        RepeatIndex.build(documents(spark, texts))
    ) == brute_force_repeated_spans(texts, 50)


@pytest.mark.parametrize(("seed", "min_length", "horizon"), [(0, 4, 6), (1, 9, 20)])
def test_maximal_repeats_returns_all_occurrences(spark, seed, min_length, horizon):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab", k=rng.randint(20, 70))) for _ in range(25)]
    texts += [f"c{texts[0]}", f"{texts[0]}c{texts[1]}", "a" * 30, "a" * 41]
    index = RepeatIndex.build(documents(spark, texts), min_length, horizon)
    assert collect_cleaned_documents(index) == brute_force_repeated_spans(
        texts, min_length
    )
    assert to_multiset(index.maximal_repeats()) == to_multiset(
        brute_force_maximal_repeats(texts, min_length)
    )


@pytest.mark.parametrize("broadcast_bytes", [work.MAX_BROADCAST_BYTES, -1])
def test_duplicate_rows_do_not_create_self_matches(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(work, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = "0123456789" * 6
    docs_df = documents(
        spark, [(-4, text), (-4, text), (None, text), (2, text), (3, None)]
    )
    index = RepeatIndex.build(
        with_clashing_columns(docs_df, "start", "block", "kept", "cuts")
    )
    assert collect_cleaned_documents(index) == {
        -4: (60, [], text.encode()),
        2: (60, [(0, 60)], b""),
        3: (0, [], b""),
    }
    assert to_multiset(index.copies) == to_multiset([(2, -4, 60)])


def test_empty_input_returns_no_repeats(spark):
    index = RepeatIndex.build(documents(spark, []))
    assert index.deduplicated().collect() == index.maximal_repeats().collect() == []
