"""Test skew-resistant operators against native Spark or brute force on data with a hot key."""

import random
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    spark_partition_id,
)

from podium.operators import set_similarity
from podium.operators.edit_distance import close_texts
from podium.operators.graphs import connected_components
from podium.operators.joins import RepeatedJoin, pair_join, skew_join
from podium.operators.ranking import number_rows, rank_rows, top_k
from podium.operators.set_similarity import similar_sets
from podium.operators.slices import SLICE_COL, Descending, Slices, sort_keys
from podium.operators.windows import running, running_balance, sliced_window, whole
from podium.sources.scratch import materialize
from tests.helpers import (
    SIXTEEN_TASKS_CONF,
    assert_same_rows,
    largest_share,
    physical_plan,
    settings,
)
from tests.made_up import ASTRAL

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame skewed toward the `hot` and null keys, with many ties and some null values."""
    return materialize(
        spark.range(3000).selectExpr(
            "CASE WHEN id % 6 < 3 THEN 'hot' WHEN id % 6 = 3 THEN string(id % 50) END AS key",
            "nullif(pmod(hash(id), 11) - 5, 4) AS value",
            "id",
        )
    )


def test_slices_split_hot_key_across_partitions(skewed):
    assert (
        largest_share(Slices(skewed, ["key", "id"]).gathered(), spark_partition_id())
        < 0.35
    )


def test_sliced_window_matches_native_windows(skewed):
    value_col = col("value")
    order_by = ["key", desc("id")]
    key_window = Window.partitionBy("key")
    actual_df = sliced_window(
        skewed,
        ["key", Descending("id")],
        a=running(F.sum, value_col, ["key"]),
        b=running(F.max, value_col, ["key"]),
        c=whole(F.min, col("id"), ["key"]),
        d=whole(F.sum, value_col, ["key"]),
        e=running(F.sum, value_col),
    )
    expected_df = skewed.select(
        "*",
        F.sum(value_col).over(key_window.orderBy(*order_by)),
        F.max(value_col).over(key_window.orderBy(*order_by)),
        F.min("id").over(key_window),
        F.sum(value_col).over(key_window),
        F.sum(value_col).over(Window.orderBy(*order_by)),
    )
    assert_same_rows(actual_df, expected_df)


def test_number_rows_shuffles_input_once(skewed):
    plan = physical_plan(number_rows(skewed, ["key"], ["id"]))
    main_plan = plan.partition("BroadcastExchange")[0]
    assert main_plan.count("Exchange") == 1 and "from_json" not in plan


def test_slices_preserve_sort_order_across_types_and_directions(spark):
    df = spark.range(600).selectExpr(
        "elt(int(id % 4) + 1, '', string(X'FF'), '\\\\\"', NULL) AS text",
        "double(elt(int(id % 5) + 1, 'nan', '-inf', '-0.0', '0.1', NULL)) AS number",
        "timestamp_ntz'2024-03-10 02:30:00' + make_dt_interval(0, 0, 0, id % 7 / 1e6) AS moment",
        "struct(id % 3 = 0 AS flag, decimal(id) AS amount) AS nested",
    )
    order_by = [Descending("number"), "moment", Descending("nested")]
    position = row_number().over(
        Window.partitionBy("text").orderBy(*sort_keys(order_by))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 13}):
        numbered_df = number_rows(df, ["text"], order_by)
        assert largest_share(Slices(df, order_by).rows, SLICE_COL) < 0.1
    assert_same_rows(numbered_df, df.withColumn("position", position))


def test_running_balance_propagates_peak_across_slices(skewed):
    df = skewed.dropna(subset=["value"])
    window = Window.partitionBy("key").orderBy("id")
    expected_df = (
        df.withColumn("step", row_number().over(window))
        .withColumn("balance", 100 + F.sum("value").over(window))
        .withColumn("peak", F.max("balance").over(window))
    )
    assert_same_rows(running_balance(df, ["key"], ["id"], "value", 100), expected_df)


@pytest.mark.parametrize("group, slices", [(["key"], 40), ([], 3)])
def test_ties_share_a_rank_across_slices(spark, skewed, group, slices):
    rank = F.rank().over(Window.partitionBy(*group).orderBy(desc("value")))
    aqe_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": True,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": slices,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    }
    with settings(spark, aqe_conf):
        ranked_df = rank_rows(skewed, group, "value", ["id"])
    assert_same_rows(ranked_df, skewed.withColumn("rank", rank))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_with_small_and_large_k(skewed, k):
    order_by = [Descending("value"), "id"]
    window = Window.partitionBy("key")
    numbered_df = skewed.withColumn(
        "n", row_number().over(window.orderBy(desc("value"), "id"))
    )
    assert_same_rows(
        top_k(skewed, ["key"], order_by, k), numbered_df.filter(col("n") <= k)
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, skewed, how):
    right_rows = [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)]
    right_df = spark.createDataFrame(right_rows, "key string, partner int")
    assert_same_rows(
        skew_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_skew_join_distributes_duplicates_and_handles_mixed_numeric_key_types(spark):
    duplicates_df = spark.range(0, 4000, 1, 40).selectExpr("int(id div 4000) AS key")
    joined_df = skew_join(duplicates_df, spark.range(5).toDF("key"), ["key"])
    assert joined_df.count() == 4000
    assert largest_share(joined_df, spark_partition_id()) < 0.6


def test_pair_join_matches_native_join_and_balances_partitions(spark, skewed):
    left_df = skewed.filter("id < 300")
    right_df = skewed.filter("id < 60").toDF("key", "other", "partner")
    with settings(spark, SIXTEEN_TASKS_CONF):
        pairs_df = pair_join(left_df, right_df, ["key"])
        assert_same_rows(pairs_df, left_df.join(right_df, "key"))
        assert largest_share(pairs_df, spark_partition_id()) < 0.25


def test_repeated_join_does_not_reshuffle_cached_input(skewed):
    counts_df = materialize(skewed.groupBy("key").count())
    with RepeatedJoin(skewed, ["key"]) as repeated_join:
        assert_same_rows(repeated_join.join(counts_df), skewed.join(counts_df, "key"))
        downstream_plan = physical_plan(repeated_join.join(counts_df)).partition(
            "InMemoryTableScan"
        )[0]
        assert "Exchange" not in downstream_plan


def test_connected_components_handles_long_chain_star_and_small_components(spark):
    components = [range(0, 400), range(400, 700), range(700, 702), range(702, 703)]
    edges = [(n, n + 1) for n in components[0][:-1]] + [(n, 400) for n in components[1]]
    edges += [(700, 701), (701, 700), (702, 702)]
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    actual_df = labels_df.groupBy("label").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in actual_df.collect()) == [
        list(component) for component in components
    ]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_costs[j] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("segments", [3, 5])
def test_close_texts_finds_every_pair(spark, segments):
    rng = random.Random(segments)
    texts = ["", "ab" + ASTRAL, "abcabcab", "a fairly long name, as some are"]
    for _ in range(260):
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        letter = rng.choice(["", "a", "b", ASTRAL])
        texts.append(text[:position] + letter + text[position + rng.randint(0, 1) :])
    pairs = (
        (a, b, edit_distance(a, b)) for a, b in combinations(sorted(set(texts)), 2)
    )
    expected = [(0, *pair) for pair in pairs if pair[2] <= 2] + [
        (0, t, t, 0) for t in set(texts)
    ]

    rows = [(0, text) for text in texts] + [(1, "ab"), (None, "ab"), (1, None)]
    df = spark.createDataFrame(rows, "year int, name string")
    actual = close_texts(df, ["year"], "name", segments).collect()
    assert_same_rows(
        [(year, *sorted([a, b]), distance) for year, a, b, distance in actual],
        [*expected, (1, "ab", "ab", 0)],
    )


@pytest.mark.parametrize("small_block", [0, 20, 1000])
def test_close_texts_is_independent_of_small_block_threshold(spark, small_block):
    rng = random.Random(7)
    alphabet = ["a", "b", "é", ASTRAL]
    texts = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(300)}
    )
    blocks = {
        size: sorted(rng.sample(texts, size)) for size in (1, 2, 20, 21, len(texts))
    }
    expected = [
        (block, a, b, edit_distance(a, b))
        for block, names in blocks.items()
        for a, b in combinations_with_replacement(names, 2)
        if edit_distance(a, b) <= 2
    ]

    rows = [
        (block, name) for block, names in blocks.items() for name in [*names, None]
    ] * 2
    df = spark.createDataFrame(
        [*rows, (None, "a"), (None, "b")], "year int, name string"
    )
    actual = close_texts(df, ["year"], "name", small_block=small_block).collect()
    assert_same_rows(
        [(year, *sorted([a, b]), distance) for year, a, b, distance in actual], expected
    )


@pytest.mark.parametrize("threshold, part_size", [(0.6, 4096), (0.35, 3), (1.0, 8)])
def test_similar_sets_finds_every_pair(spark, threshold, part_size):
    rng = random.Random(1)
    sets = [
        {1},
        {1, 2},
        set(range(6)),
        set(range(10)),
        set(range(10)),
        set(range(20, 150)),
    ]
    for _ in range(200):
        mutated = rng.choice(sets) ^ {
            rng.randrange(40) for _ in range(rng.randrange(8))
        }
        sets.append(
            set(rng.sample(sorted(mutated), round(len(mutated) * rng.uniform(0.7, 1))))
        )
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    df = spark.createDataFrame(
        [*rows, *rows[:50], (0, None), (None, 1)], "who int, what int"
    )
    actual_df = similar_sets(df, "who", "what", threshold, part_size=part_size)
    assert_same_rows(actual_df, expected)


def test_candidate_pairs_grow_subquadratically_with_few_distinct_items(spark):
    def count_candidate_pairs(num_sets: int) -> int:
        """Count candidate pairs for random sets, 10% of which have a near-duplicate."""
        rng = random.Random(num_sets)
        rows = [
            (set_id, item)
            for set_id in range(num_sets)
            for item in rng.sample(range(120), 15)
        ]
        rows += [
            (-1 - set_id, item)
            for set_id, item in rows[: 15 * num_sets // 10]
            if item % 15
        ]
        members_df = materialize(spark.createDataFrame(rows, "owner int, item int"))
        ranked_items_df = set_similarity._rank_items_by_rarity(
            members_df, set_similarity._compute_fingerprints(members_df, 1)
        )
        return set_similarity._generate_candidate_pairs(
            ranked_items_df, Fraction(3, 5)
        ).count()

    assert count_candidate_pairs(4000) < 8 * count_candidate_pairs(1000)
