"""Tests for skew-handling operators, checked against plain Python reference implementations."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import closes, day, quotes, collect_sorted_rows, table
from tests.sessions import NO_BROADCAST, get_query_plan, settings_changed
from troygram.operators.lookups import for_each_option, lookup_join
from troygram.operators.medians import daily_medians
from troygram.operators.resume import Cursors
from troygram.operators.sequences import BLOCK, Sequences, as_of_join
from troygram.operators.skew import quantile_boundaries, salted_join

TICK_SCHEMA = "key string, seq bigint, value int"


@pytest.fixture
def ticks():
    """Return 3,000 skewed rows, about half of which share one hot key."""
    rng = Random(1)
    keys = ["hot"] * 300 + [f"cold{i}" for i in range(300)]
    return [(rng.choice(keys), seq, rng.randrange(seq + 9)) for seq in range(3000)]


def max_block_size(sequences):
    return sequences.rows.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0]


def test_only_hot_key_is_split_into_small_blocks(spark, ticks):
    sequences = Sequences.of(table(spark, TICK_SCHEMA, ticks), ["key"], "seq")
    assert collect_sorted_rows(
        sequences.rows.where(F.isnotnull(BLOCK)).select("key").distinct()
    ) == [("hot",)]
    assert max_block_size(sequences) < len(ticks) / 16


def test_sampled_quantile_boundaries_stay_balanced_with_many_partitions(spark):
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "250"}):
        (boundaries,) = quantile_boundaries(spark.range(10**6), F.col("id"))
    sizes = [end - start for start, end in pairwise([0, *boundaries, 10**6])]
    assert sizes == pytest.approx([1000] * 1000, rel=0.8)


def test_many_duplicates_do_not_create_oversized_block(spark, ticks):
    duplicated_df = table(spark, TICK_SCHEMA, ticks + [ticks[77]] * 1500)
    assert max_block_size(Sequences.of(duplicated_df, ["key"], "seq")) < len(ticks) / 8


def test_salted_join_distributes_hot_key_across_partitions(spark, ticks):
    labels_df = table(spark, "key string, label int", [("hot", 1)])
    with settings_changed(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(table(spark, TICK_SCHEMA, ticks), labels_df, ["key"])
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < len(ticks) / 4


def test_salted_join_distributes_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, 1, 40).select(F.lit("hot").alias("key"))
    labels_df = table(spark, "key string, label int", [("hot", 1)])
    with settings_changed(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(duplicates_df, labels_df, ["key"])
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 2000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, ticks, either_join, how):
    ticks_df = table(spark, TICK_SCHEMA, [*ticks, (None, -1, 0)])
    labels_df = table(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("cold7", 3)]
    )
    expected_df = ticks_df.join(labels_df, "key", how)
    assert collect_sorted_rows(
        lookup_join(ticks_df, labels_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_running_max_propagates_across_blocks(spark, ticks):
    expected, seen = [], defaultdict(list)
    for key, seq, value in ticks:
        expected.append((seq, max(seen[key], default=None)))
        seen[key].append(value)
    sequences = Sequences.of(table(spark, TICK_SCHEMA, ticks), ["key"], "seq")
    result = sequences.with_running_max({"prior": F.col("value")})
    assert collect_sorted_rows(result.rows, "seq", "prior") == expected


def test_row_number_and_lead_continue_across_empty_blocks(spark, ticks):
    groups = defaultdict(list)
    for key, seq, value in ticks:
        if not 500 < seq < 1500:
            groups[key].append((seq, value))
    expected = sorted(
        (seq, row_number, group[row_number][1] if row_number < len(group) else None)
        for group in groups.values()
        for row_number, (seq, _) in enumerate(group, start=1)
    )
    sequences = Sequences.of(table(spark, TICK_SCHEMA, ticks), ["key"], "seq")
    filtered = sequences.where(~F.col("seq").between(501, 1499))
    result = filtered.with_number_and_next("number", "value", "next")
    assert collect_sorted_rows(result.rows, "seq", "number", "next") == expected


def test_as_of_join_matches_brute_force_search(spark, ticks, either_join):
    def make_timestamp(offset):
        return datetime(2024, 1, 1) + timedelta(minutes=offset // 7)

    facts = [(key, make_timestamp(seq), value) for key, seq, value in ticks]
    probes = [(seq, key, make_timestamp(value)) for key, seq, value in ticks[::9]] + [
        (9999, "other", make_timestamp(9))
    ]
    expected = [
        (
            probe_id,
            max((v for k, t, v in facts if k == key and t <= probe_ts), default=None),
        )
        for probe_id, key, probe_ts in probes
    ]
    probes_df = table(spark, "number int, key string, at timestamp_ntz", probes)
    facts_df = table(spark, "key string, at timestamp_ntz, value int", facts)
    joined_df = as_of_join(probes_df, facts_df, "key", "at", "value")
    assert collect_sorted_rows(joined_df, "number", "value") == expected


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_daily_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(2)
    values_by_date = {
        f"2024-01-{day_of_month:02}": [
            float(rng.randrange(upper_bound)) for _ in range(size)
        ]
        for day_of_month, (size, upper_bound) in enumerate(
            [
                (1, 9),
                (2, 99),
                (3, 99),
                (4, 99),
                (1000, 3),
                (1000, 10**6),
                (1001, 10**6),
            ],
            start=1,
        )
    }
    rows = [
        (price_date, value)
        for price_date, values in values_by_date.items()
        for value in values
    ]
    values_df = table(spark, "price_date date, value double", rows).repartition(6)
    assert collect_sorted_rows(daily_medians(values_df, "value", accuracy)) == [
        (price_date, len(values), statistics.median(values))
        for price_date, values in values_by_date.items()
    ]


@pytest.mark.parametrize("n_options", [0, 2, 5])
def test_for_each_option_matches_cross_join_for_any_option_count(spark, n_options):
    options_df = table(spark, "option int", [(i,) for i in range(n_options)])
    result_df = for_each_option(
        closes(spark, {"AU": range(30)}), options_df, max_inline=2
    )
    expected = [(close, option) for close in range(30) for option in range(n_options)]
    assert collect_sorted_rows(result_df, "close_usd", "option") == expected


def test_cursors_are_broadcast_only_within_threshold(spark):
    cursors = Cursors(
        table(spark, "symbol string, last_date date", [("AU", "2024-01-01")])
    )
    quotes_df = quotes(
        spark, [("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-01", 3, "NEW")]
    )
    broadcast_df = cursors.pending_closes(quotes_df, day("2024-01-09"))
    assert "BroadcastExchange" in get_query_plan(broadcast_df)
    for threshold_conf in (NO_BROADCAST, dict.fromkeys(NO_BROADCAST, "100b")):
        with settings_changed(spark, threshold_conf):
            shuffled_df = cursors.pending_closes(quotes_df, day("2024-01-09"))
            assert "BroadcastExchange" not in get_query_plan(shuffled_df)
            assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)
    assert collect_sorted_rows(broadcast_df, "symbol", "close_usd") == [
        ("AU", 2),
        ("NEW", 3),
    ]
