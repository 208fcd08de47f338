"""Test that salting and range bucketing of hot keys leave results unchanged."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dimledger import FAR_FUTURE, HistorySpec
from dimledger.operators import skew
from dimledger.operators.lineage import trace_origins
from dimledger.operators.screening import screen_rows
from dimledger.operators.temporal_joins import point_in_time_join, join_histories
from dimledger.operators.timeline import valid_spans
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset

VERSION_SPEC = HistorySpec("k", "first", "last", flag=None)
VERSION_SCHEMA = "k bigint, first date, last date"


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


def pick_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 1, 2, None, rng.randrange(30)])


def make_overlapping_versions(rng: random.Random, count: int) -> list[tuple]:
    version_keys = dict.fromkeys(
        (pick_skewed_key(rng), rng.randrange(-5, 300)) for _ in range(count)
    )
    durations = [-1, 0, 1, 2, 3, 5, 20, 90]
    return [
        (
            key,
            day(start) if start >= 0 else None,
            day(start + rng.choice(durations)) if rng.random() < 0.98 else None,
        )
        for key, start in dict.fromkeys(
            (key, max(start, -1)) for key, start in version_keys
        )
    ]


@pytest.fixture(
    params=[skew.MAX_HOT_KEYS, 2], ids=["all hot keys listed", "list overflows"]
)
def hot_key_list(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", request.param)


def test_salting_distributes_hot_key_evenly(spark):
    df = spark.range(30_000).withColumn(
        "k", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    hot_keys_df = (
        df.filter("k = -1")
        .limit(1)
        .select(skew.key_hash(["k"]), F.lit(10).alias(skew.SALT_COUNT))
    )
    bucket_sizes_df = (
        skew.salt_rows(df, hot_keys_df, ["k"], ["id"]).groupBy("k", skew.SALT).count()
    )
    max_bucket_size, total_rows = bucket_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_bucket_size < 1200
    assert total_rows == 30_000


def test_salted_lookup_join_matches_left_join(spark, hot_key_list):
    rng = random.Random(1)
    df = create_local_df(
        spark, [(pick_skewed_key(rng), i) for i in range(600)], "k int, n int"
    )
    lookup_df = create_local_df(
        spark, [(key, str(key)) for key in (None, 0, 2, 7)], "k int, name string"
    )
    assert to_multiset(
        skew.salted_lookup_join(df, lookup_df, ["k"], ["n"], rows_per_lane=20)
    ) == to_multiset(df.join(lookup_df, "k", "left"))


def test_screen_rows_handles_keys_with_many_distinct_rows(spark, hot_key_list):
    rng = random.Random(2)
    rows = [(pick_skewed_key(rng), rng.randrange(150)) for _ in range(600)] + [
        (99, None)
    ] * 300
    row_counts = Counter(rows)
    distinct_counts = Counter(key for key, _ in row_counts)
    assert to_multiset(
        screen_rows(
            create_local_df(spark, rows, "k int, n int"), ["k"], rows_per_lane=10
        )
    ) == to_multiset(
        (
            key,
            n,
            count,
            (
                "null_key"
                if key is None
                else "conflict" if distinct_counts[key] > 1 else "load"
            ),
        )
        for (key, n), count in row_counts.items()
    )


def test_point_in_time_join_matches_brute_force(spark, hot_key_list):
    rng = random.Random(3)
    versions = make_overlapping_versions(rng, 300)
    facts = [
        (i, pick_skewed_key(rng), day(rng.randrange(-9, 420)) if i % 50 else None)
        for i in range(3000)
    ]

    def find_version_as_of(key, as_of):
        key_versions = [
            row for row in versions if as_of and key is not None and row[0] == key
        ]
        matches = [
            row
            for row in key_versions
            if (row[1] or date.min) <= as_of <= (row[2] or date.max)
        ]
        return (
            (True, *max(matches, key=lambda row: row[1] or date.min)[1:])
            if matches
            else (False, None, None)
        )

    joined_df = point_in_time_join(
        create_local_df(spark, facts, "n int, k int, day date"),
        valid_spans(
            create_local_df(spark, versions, VERSION_SCHEMA),
            VERSION_SPEC,
            ["first", "last"],
        ),
        VERSION_SPEC.keys,
        F.col("day"),
        spread_by=["n"],
        rows_per_lane=50,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*fact, *find_version_as_of(*fact[1:])) for fact in facts
    )


def test_join_histories_matches_brute_force(spark, hot_key_list):
    rng = random.Random(4)
    left_rows = [
        (*row, item)
        for item in range(12)
        for row in make_overlapping_versions(rng, 100)
    ]
    right_rows = make_overlapping_versions(rng, 250)
    expected = [
        (
            left_key,
            item,
            left_start,
            right_start,
            overlap_start if overlap_start > date.min else None,
            overlap_end,
        )
        for left_key, left_start, left_end, item in left_rows
        for right_key, right_start, right_end in right_rows
        if left_key is not None and left_key == right_key
        if (overlap_start := max(left_start or date.min, right_start or date.min))
        <= (overlap_end := min(left_end or FAR_FUTURE, right_end or FAR_FUTURE))
    ]
    joined_df = join_histories(
        create_local_df(spark, left_rows, "k int, since date, until date, item int"),
        replace(VERSION_SPEC, keys=["k", "item"], start="since", end="until"),
        create_local_df(spark, right_rows, VERSION_SCHEMA),
        VERSION_SPEC,
        pairs_per_lane=200,
    )
    assert to_multiset(
        joined_df.select("k", "item", "since", "first", "from_date", "to_date")
    ) == to_multiset(expected)


def test_trace_origins_handles_long_chain_with_high_fan_out(spark):
    chain = [(key, key - 1 if key else None, 0, key) for key in range(70)]
    branches = [(key, 40, 0, 41) for key in range(100, 200)]
    edges_df = create_local_df(
        spark, [row[:2] for row in chain + branches], "key int, predecessor int"
    )
    assert to_multiset(trace_origins(edges_df)) == to_multiset(chain + branches)
