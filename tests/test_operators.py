"""Test distributed operators against plain Python equivalents, with and without hot keys."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from farefence.operators import ordering, skew
from farefence.operators.components import connected_components
from farefence.operators.ordering import (
    get_top_n,
    with_global_row_number,
    with_running_totals,
    with_neighbours,
)
from farefence.operators.quantiles import exact_quantiles
from farefence.operators.range_medians import range_medians
from farefence.operators.relational import deduplicate, select_existing
from farefence.operators.skew import SaltSpec, find_hot_keys, join_lookup, salted_join
from farefence.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, index_by_key, collect_rows

_random_choice = random.Random(0).choice
ROWS = [
    (
        n,
        _random_choice(["hot", "hot", None, f"g{n % 40}"]),
        _random_choice([None, -2.5, 7.0, n / 7]),
        _random_choice([1, 3]),
    )
    for n in range(600)
]
GROUPS = defaultdict(list)
for _row in ROWS:
    GROUPS[_row[1]].append(_row)


def table(spark):
    return create_literal_df(
        spark, ROWS, "id bigint, key string, value double, weight bigint"
    )


def get_max_partition_rows(df) -> int:
    return max(
        Counter(
            partition_id
            for (partition_id,) in df.select(spark_partition_id()).collect()
        ).values()
    )


def test_detects_only_large_groups_as_hot_keys(spark, splitting):
    hot_keys = find_hot_keys(table(splitting), ["key"])
    assert {row.key for row in hot_keys.split(table(splitting))[1].collect()} == {
        "hot",
        None,
    }
    assert not find_hot_keys(table(spark), ["key"])


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_salts_many_hot_keys_without_salting_small_groups(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(skew.GROUP_ROWS_SETTING, 10)
    session.conf.set(skew.BROADCAST_BYTES_SETTING, broadcast_bytes)
    df = session.range(38_000).selectExpr("id", "if(id < 33000, id % 1100, id) AS key")
    hot_keys = find_hot_keys(df, ["key"])
    bucket_counts_df = (
        hot_keys.with_pieces(df, "pieces").groupBy("pieces").agg(count_distinct("key"))
    )
    assert dict(bucket_counts_df.collect()) == {3: 1100, 1: 5000}
    assert [split_df.count() for split_df in (hot_keys | hot_keys).split(df)] == [
        5000,
        33_000,
    ]

    totals_df = with_running_totals(df, ["key"], ["id"], {"n": lit(1)}, hot_keys)
    assert totals_df.filter("running_n <> if(id < 33000, id DIV 1100 + 1, 1)").isEmpty()
    keys_df = df.select("key").distinct()
    assert (
        salted_join(df, keys_df, ["key"], SaltSpec(hot_keys, ["id"])).count() == 38_000
    )


def test_salt_bucket_count_scales_with_group_size(splitting):
    df = splitting.range(8000).selectExpr("'all' AS key")
    assert list(find_hot_keys(df, ["key"]).heaviest.values()) == [8000 // 40]


def test_salted_join_emits_each_pair_once_and_balances_partitions(splitting):
    left_df = table(splitting).select("id", "key")
    right_df = left_df.withColumnRenamed("id", "other")
    hot_keys = find_hot_keys(left_df, ["key"])
    pairs_df = salted_join(
        left_df,
        right_df,
        ["key"],
        SaltSpec(hot_keys, ["id"]),
        SaltSpec(hot_keys, ["other"]),
    )
    expected = [(a[0], b[0]) for a in ROWS if a[1] for b in GROUPS[a[1]]]
    assert sorted(pairs_df.select("id", "other").collect()) == expected
    assert get_max_partition_rows(pairs_df) < len(expected) / 3


def test_left_join_rejects_salting_right_side(splitting):
    df = table(splitting)
    with pytest.raises(ValueError):
        salted_join(
            df,
            df,
            ["key"],
            SaltSpec(),
            SaltSpec(find_hot_keys(df, ["key"]), ["id"]),
            "left",
        )


def test_lookup_keeps_unmatched_rows(either):
    lookup_df = create_literal_df(
        either, [("hot", 1), ("g3", 2)], "key string, code int"
    )
    joined = index_by_key(
        join_lookup(table(either), lookup_df, ["key"], ["id"], "left"), "id"
    )
    codes = {"hot": 1, "g3": 2}
    assert {n: row["code"] for n, row in joined.items()} == {
        r[0]: codes.get(r[1]) for r in ROWS
    }


def test_broadcasts_only_within_size_threshold(spark, splitting):
    assert skew.fits_broadcast(table(spark))
    assert not skew.fits_broadcast(table(splitting))


@pytest.mark.parametrize("inline_cuts", [2, ordering.INLINE_CUTS])
def test_global_row_number_is_ordered_across_partitions(
    either, monkeypatch, inline_cuts
):
    monkeypatch.setattr(ordering, "INLINE_CUTS", inline_cuts)
    numbered_df = with_global_row_number(table(either), [-col("value"), "id"], "place")
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[2] is not None, -(row[2] or 0), row[0])
    )
    expected = [
        (row_number, row[0]) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert numbered_df.select("place", "id").collect() == expected
    assert get_max_partition_rows(numbered_df) < len(ROWS) / 3


def test_top_n_returns_ranked_rows(spark):
    top_df = get_top_n(table(spark), [-col("id")], 2, "place")
    assert top_df.select("id", "place").collect() == [(599, 1), (598, 2)]


def test_running_totals_and_lag_lead(either):
    df = table(either)
    hot_keys = find_hot_keys(df, ["key"])
    totals = index_by_key(
        with_running_totals(df, ["key"], ["id"], {"w": col("weight")}, hot_keys), "id"
    )
    neighbours = index_by_key(
        with_neighbours(df, ["key"], ["id"], ["id"], hot_keys), "id"
    )
    for group in GROUPS.values():
        ids, expected_totals = [row[0] for row in group], list(
            itertools.accumulate(r[3] for r in group)
        )
        assert [totals[n]["running_w"] for n in ids] == expected_totals
        assert {totals[n]["total_w"] for n in ids} == {expected_totals[-1]}
        assert [neighbours[n]["previous"] for n in ids] == [
            None,
            *({"id": n} for n in ids[:-1]),
        ]
        assert [neighbours[n]["next"] for n in ids] == [
            *({"id": n} for n in ids[1:]),
            None,
        ]


def test_quantiles_match_numpy(either):
    probabilities = {
        "low": 0.0,
        "third": 1 / 3,
        "middle": 0.5,
        "upper": 0.9,
        "high": 1.0,
    }
    extra_aggs = [count("*").alias("rows")]
    actual_df = exact_quantiles(
        table(either), ["key"], "value", probabilities, weight="weight", also=extra_aggs
    )
    expected = []
    for key, group in GROUPS.items():
        values = [
            value
            for *_, value, weight in group
            if value is not None
            for _ in range(weight)
        ]
        quantiles = (
            np.quantile(values, [*probabilities.values()]).tolist()
            if values
            else [None] * 5
        )
        expected.append(
            {"key": key, "rows": len(group), **dict(zip(probabilities, quantiles))}
        )
    assert_same_rows(collect_rows(actual_df), expected)


def test_range_medians_match_numpy(spark):
    points = [
        (n % 2, float(n % 23), float(n * 37 % 101), 1 + n % 3) for n in range(700)
    ]
    ranges = [(n % 3, n, float(n % 29), float(n % 29 + n % 7)) for n in range(90)]
    actual_df = range_medians(
        create_literal_df(
            spark, points, "group int, x double, value double, weight bigint"
        ),
        create_literal_df(
            spark, ranges, "group int, name int, low double, high double"
        ),
    )
    expected = []
    for group, name, low, high in ranges:
        values = [
            v
            for g, x, v, n in points
            if g == group and low <= x <= high
            for _ in range(n)
        ]
        expected += [(group, name, len(values), np.median(values))] if values else []
    assert sorted(actual_df.collect()) == sorted(expected)


def test_deduplicate_keeps_first_row_with_special_characters_in_column_names(spark):
    df = table(spark).withColumnRenamed("value", "a.b `c`")
    deduplicated_df = deduplicate(df, ["key"], "id")
    assert deduplicated_df.columns == df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        group[0] for group in GROUPS.values()
    )
    assert select_existing(df, ["absent", "a.b `c`", "id", "id"]).columns == [
        "a.b `c`",
        "id",
    ]


@pytest.mark.parametrize(("session", "chain_length"), [("spark", 70), ("splitting", 4)])
def test_connected_components_of_chain_star_and_cycle(request, session, chain_length):
    chain_edges = [(n, n + 1) for n in range(chain_length)]
    star_edges = [(150, n) for n in range(100, 150)]
    edges = [
        *chain_edges,
        *star_edges,
        (201, 202),
        (202, 200),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    edges_df = create_literal_df(
        request.getfixturevalue(session), edges, "a int, b int"
    )
    nodes = sorted({node for a, b in edges if a != b for node in (a, b)})
    assert sorted(connected_components(edges_df).collect()) == [
        (n, n - n % 100) for n in nodes
    ]
