from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from dimledger.llm.curriculum import Curriculum, plan_curriculum, build_ramped_schedules
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_sized_documents(spark, sizes_by_source):
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return create_local_df(
        spark,
        [
            (doc_id, "w\t" * size, source)
            for doc_id, (source, size) in enumerate(doc_sizes)
        ],
        DOCS_SCHEMA,
    )


def test_words_drawn_per_source_match_schedule_integral(spark):
    knots = [0.0, 0.25, 1.0]
    weights = {"early": [6.0, 1.0, 0.0], "late": [0.0, 0.0, 4.0], None: [1.0, 1.0, 1.0]}
    docs_df = make_sized_documents(
        spark, {source: [1 + n % 7 for n in range(200)] for source in weights}
    )
    mixture = plan_curriculum(
        docs_df,
        create_local_df(spark, list(weights.items()), SCHEDULE_SCHEMA),
        Curriculum(knots),
    )
    draws = mixture.draws.join(docs_df, "doc_id").orderBy("position").collect()

    assert [draw.time for draw in draws] == sorted(draw.time for draw in draws)
    assert [draw.position for draw in draws] == list(
        accumulate((draw.size for draw in draws[:-1]), initial=0)
    )
    assert [row.doc_id for row in mixture.training_stream().collect()] == [
        draw.doc_id for draw in draws
    ]
    words_per_unit = (
        3
        * sum(1 + n % 7 for n in range(200))
        / sum(
            np.trapezoid(source_weights, knots) for source_weights in weights.values()
        )
    )
    for progress in (0.1, 0.25, 0.6, 1.0):
        times = np.linspace(0, progress, 2001)
        for source, schedule in weights.items():
            expected_words = words_per_unit * np.trapezoid(
                np.interp(times, knots, schedule), times
            )
            actual_words = sum(
                draw.size
                for draw in draws
                if draw.source == source and draw.time <= progress
            )
            assert actual_words == pytest.approx(expected_words, abs=3.51)


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    docs_df = make_sized_documents(
        spark,
        {"B": [10] * 100, "a": [5] * 20, "é": [1] * 10, "z": [0], None: [10] * 89},
    )
    schedules_df = build_ramped_schedules(docs_df, [1, 2, 3])
    mean_weights = {row.source: sum(row.weights) / 2 for row in schedules_df.collect()}
    assert mean_weights == {"B": 1, "a": 2, "z": 3, "é": 1, None: 2}
    usage = plan_curriculum(docs_df, schedules_df).usage().collect()

    expected = {"B": 1670 / 3, "a": 300, "z": 0, "é": 30, None: 2 * 1670 / 3}
    assert {row.source: row.target for row in usage} == pytest.approx(expected)
    words_by_source = sum(
        (Counter({row.source: row.taken}) for row in usage), Counter()
    )
    assert {source: words_by_source[source] for source in expected} == pytest.approx(
        expected, abs=5
    )
    assert all(row.taken == row.n_draws * row.size <= 3 * row.size for row in usage)
    assert to_multiset(
        plan_curriculum(docs_df.repartition(3), schedules_df).usage()
    ) == to_multiset(usage)


def test_handles_edge_case_documents(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "s"),
        (3, "", "s"),
        (4, "d", "unplanned"),
    ]
    rows.append((5, "e " * 100_000, "s"))
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, DOCS_SCHEMA), "size", "position", "row"
    )
    mixture = plan_curriculum(
        docs_df,
        create_local_df(spark, [("s", [1.0, 1.0])], SCHEDULE_SCHEMA),
        Curriculum(budget=9),
    )
    usage_by_doc = {
        row.doc_id: (row.size, row.taken) for row in mixture.usage().collect()
    }
    assert usage_by_doc == {
        1: (2, 6),
        2: (0, 0),
        3: (0, 0),
        4: (1, 0),
        5: (100_000, 300_000),
    }
    assert to_multiset(
        mixture.training_stream().select("doc_id", "position")
    ) == to_multiset([(1, "mine"), (5, "mine")] * 3)


def test_empty_input_returns_empty_plan_and_invalid_schedule_raises(spark):
    docs_df = create_local_df(spark, [], DOCS_SCHEMA)
    assert (
        plan_curriculum(docs_df, build_ramped_schedules(docs_df, [1])).usage().collect()
        == []
    )
    with pytest.raises(ValueError, match="'s' needs one schedule"):
        plan_curriculum(
            docs_df, create_local_df(spark, [("s", [1.0, None])], SCHEDULE_SCHEMA)
        )
