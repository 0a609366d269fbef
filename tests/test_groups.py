"""Test per-group operations against a Python reference on skewed data with one hot key."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from taxonloom.operators import groups, versions

ROWS_SCHEMA = "key STRING, turn INT, value INT"


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE coalescing so small test inputs span several partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def skewed():
    rng = random.Random(5)
    keys = ["hot"] * 1500 + [f"k{rng.randrange(40)}" for _ in range(300)]
    return [(key, seq, rng.randrange(200)) for seq, key in enumerate(keys)]


def group_by_key(rows):
    grouped = defaultdict(list)
    for row in sorted(rows):
        grouped[row[0]].append(row)
    return grouped


def test_latest_per_group_keeps_whole_row_and_nulls_sort_first(frame):
    df = frame(
        ROWS_SCHEMA, [("a", None, 1), ("a", 2, None), ("a", 1, 3), ("b", None, 4)]
    )
    assert sorted(
        groups.latest_per_group(df, ["key"], ["turn"], n=F.count("*")).collect()
    ) == [
        ("a", 2, None, 3),
        ("b", None, 4, 1),
    ]
    assert ("a", None, 1) in groups.earliest_per_group(df, ["key"], ["turn"]).collect()


@pytest.mark.parametrize("n", [3, 1200])
def test_first_n_per_group_returns_ranked_leading_rows(frame, skewed, n):
    expected = [
        (*row, rank)
        for rows in group_by_key(skewed).values()
        for rank, row in enumerate(rows[:n], 1)
    ]
    assert (
        sorted(
            groups.first_n_per_group(
                frame(ROWS_SCHEMA, skewed), ["key"], ["turn"], n
            ).collect()
        )
        == expected
    )


def test_hot_key_is_spread_across_partitions(frame, skewed):
    hot_key_df = groups.range_partition_groups(
        frame(ROWS_SCHEMA, skewed), ["key"], ["turn"]
    ).filter("key = 'hot'")
    partition_sizes = Counter(row[-1] for row in hot_key_df.collect())
    assert max(partition_sizes.values()) < 500


def test_medians_are_exact(frame, skewed):
    medians_df = groups.exact_medians(
        frame(ROWS_SCHEMA, skewed), ["key"], F.col("value"), "median"
    )
    expected = {
        key: median(row[2] for row in rows)
        for key, rows in group_by_key(skewed).items()
    }
    assert dict(medians_df.collect()) == expected


def test_validity_periods_span_partition_boundaries(frame, skewed):
    rows = [
        (key, seq, None if value < 150 else value // 180) for key, seq, value in skewed
    ]
    expected = []
    for key, history in group_by_key(rows).items():
        start_rows = [
            next(group) for _, group in groupby(history, key=lambda row: row[2])
        ]
        ends = [seq for _, seq, _ in start_rows[1:]] + [None]
        for period, ((_, seq, value), end) in enumerate(zip(start_rows, ends), 1):
            expected.append((key, period, value, seq, end))
    periods_df = versions.build_validity_periods(
        frame(ROWS_SCHEMA, rows), ["key"], "turn"
    )
    assert sorted(periods_df.collect()) == expected


def test_split_into_parts_preserves_all_entries_in_order(frame, skewed):
    rows = skewed + [("copies", 0, 7)] * 250
    arrays_df = frame(ROWS_SCHEMA, rows).withColumn("entries", F.array("turn", "value"))
    parts_df = groups.split_into_parts(arrays_df, ["key"], ["turn"], 99)
    expected = [
        (key, position, entry, position // 99, -(-2 * len(group) // 99))
        for key, group in group_by_key(rows).items()
        for position, entry in enumerate(entry for row in group for entry in row[1:])
    ]
    assert (
        sorted(parts_df.select("key", "place", "entry", "part", "n_parts").collect())
        == expected
    )


def test_large_group_is_presorted_in_slices_and_concatenated_in_order(frame, skewed):
    rows = skewed + skewed[:50]
    source_df = frame(ROWS_SCHEMA, rows).repartition(5)
    arrays_df = source_df.select(
        "key", "turn", F.array("turn", "value").alias("entries")
    )
    weights_df = source_df.withColumn("weight", F.lit(2))
    presorted_df = groups.presort_large_groups(
        arrays_df, ["key"], weights_df, slice_entries=100
    )
    assert 10 < presorted_df.filter("key = 'hot'").count() < 60
    assert dict(groups.concat_lists_in_order(presorted_df, ["key"]).collect()) == {
        key: [entry for row in group for entry in row[1:]]
        for key, group in group_by_key(rows).items()
    }


def test_presort_caps_slice_count_balances_sizes_and_sorts_nulls_first(spark):
    df = spark.range(40_000).selectExpr(
        "0 AS key", "nullif(id, 0) AS turn", "array(id) AS ids"
    )
    weights_df = df.withColumn("weight", F.lit(1))
    presorted_df = groups.presort_large_groups(
        df, ["key"], weights_df, slice_entries=10
    )
    slice_sizes = [size for (size,) in presorted_df.select(F.size("ids")).collect()]
    assert 32 < len(slice_sizes) <= 64 and max(slice_sizes) < 1200
    assert groups.concat_lists_in_order(presorted_df, ["key"]).first().ids == list(
        range(40_000)
    )


def test_collect_sorted_sets_sorts_hot_key_in_slices(frame, capsys):
    labels = [f"label {n}" for n in range(10 * groups.SLICE_ENTRIES)]
    rows = [("hot", label) for label in [*labels, None] * 2]
    rows += [(None, "b"), (None, "a"), (None, "b"), ("blank", None)]
    sets_df = groups.collect_sorted_sets(
        frame("key STRING, label STRING", rows), ["key"], "label"
    )
    expected = {"hot": [None, *sorted(labels)], None: ["a", "b"], "blank": [None]}
    assert dict(sets_df.collect()) == expected
    sets_df.explain()
    assert re.search(r"hashpartitioning\(key#\d+, _slice", capsys.readouterr().out)
