"""Test the generic operators against naive reference implementations."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from centavo.operators import bloom, similarity
from centavo.operators.components import connected_components
from centavo.operators.itemsets import frequent_itemsets
from centavo.operators.ranks import quantile_boundaries, with_rank
from centavo.operators.sampling import stratified_sample
from centavo.operators.similarity import find_similar_pairs
from centavo.operators.skew import HotKeys, grid_join, lookup_join
from centavo.operators.timelines import Nearest, Sum, Timeline, with_rolling_sum
from centavo.quality import matching
from centavo.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 60% of rows have key 0 and 20% have a null key."""
    key = F.when(F.col("id") % 5 < 3, 0).when(F.col("id") % 5 == 3, F.col("id") % 997)
    return spark.range(50_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup = spark.range(1000).select(
        (F.col("id") / 2).cast("int").alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_lookup_join_handles_unmatched_hot_key(spark, skewed, no_broadcast, how):
    lookup = spark.range(1, 500).toDF("key")
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_lookup_join_spreads_hot_keys_across_partitions(spark, skewed, no_broadcast):
    lookup = (
        spark.range(500)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("value"))
    )
    assert len(HotKeys(skewed, ["key"]).splits) == 2
    with session_settings(spark, FIXED_PARTITIONS):
        assert max_partition_fraction(skewed.join(lookup, "key")) > 0.8
        assert (
            max_partition_fraction(lookup_join(skewed, lookup, ["key"], "inner")) < 0.35
        )


def test_salting_is_deterministic_when_task_retry_reorders_rows(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    assert_same_rows(
        hot_keys.scatter(skewed),
        hot_keys.scatter(skewed.sortWithinPartitions(F.desc("id"))),
    )


@pytest.mark.parametrize(
    "hot_rows", ["key = 0", "key IS NULL", "key = 0 OR key IS NULL"]
)
def test_hot_key_predicate_is_pushed_down_and_null_safe(skewed, hot_rows):
    df = materialize(skewed)
    hot_keys = HotKeys(df.where(hot_rows), ["key"])
    assert re.search(
        r"PushedFilters: .*(EqualTo\(key,0\)|IsNull\(key\))",
        get_physical_plan(df.where(hot_keys.is_hot())),
    )
    assert_same_rows(df.where(hot_keys.is_hot()), df.where(hot_rows))
    assert_same_rows(
        df.where(~hot_keys.is_hot()), df.where(f"({hot_rows}) IS NOT TRUE")
    )


def test_hot_keys_can_be_detected_from_precomputed_counts(skewed):
    hot_keys = HotKeys.counted(skewed.groupBy("key").count(), ["key"], "count")
    assert list(hot_keys.splits) == list(HotKeys(skewed, ["key"]).splits)


@pytest.mark.parametrize(
    "words, most_kept", [(bloom.WORDS, 1010), (4, 20_000)], ids=["roomy", "overfull"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(bloom, "WORDS", words)
    build_keys = spark.range(0, 20_000, 20).select(F.col("id").cast("int"))
    candidate_ids = {
        row.id
        for row in bloom.apply_bloom_filter(
            spark.range(20_000), build_keys, ["id"]
        ).collect()
    }
    assert (
        candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) <= most_kept
    )


def test_grid_join_matches_plain_join(skewed):
    left = skewed.where("id < 300")
    right = skewed.where("id < 200").withColumnRenamed("id", "other_id")
    assert_same_rows(
        grid_join(left, right, ["key"], cell_side=16), left.join(right, "key")
    )


@pytest.fixture
def events(spark):
    rng = random.Random(0)
    start = datetime(1969, 12, 31, 18)
    rows = [
        (
            event_id,
            rng.choice([0, 0, 0, 1, 2, 3, 4]),
            start + timedelta(minutes=5 * rng.randrange(200)),
            value,
        )
        for event_id, value in enumerate(rng.choices([None] * 30 + [1, 2, 5], k=700))
    ]
    return spark.createDataFrame(
        rows, "id bigint, key bigint, time timestamp_ntz, value bigint"
    )


@pytest.mark.parametrize("backwards", [True, False])
def test_timeline_with_split_hot_keys_matches_plain_window(spark, events, backwards):
    events = events.replace(1, None, "key")
    timeline = Timeline(
        ["key"],
        ["time", "id"],
        HotKeys(events.where("key = 0 OR key IS NULL"), ["key"], 1.0),
    )
    aggregate = timeline.look_back if backwards else timeline.look_ahead
    frame = (
        (Window.unboundedPreceding, -1) if backwards else (1, Window.unboundedFollowing)
    )
    window = Window.partitionBy("key").orderBy("time", "id").rowsBetween(*frame)
    expected = events.withColumns(
        {
            "total": F.coalesce(F.sum("value").over(window), F.lit(0)),
            "nearest": (F.last if backwards else F.first)(
                "value", ignorenulls=True
            ).over(window),
        }
    )
    assert len(timeline.hot.splits) == 2
    with session_settings(spark, FIXED_PARTITIONS):
        assert_same_rows(
            aggregate(
                events, total=Sum(F.col("value")), nearest=Nearest(F.col("value"))
            ),
            expected,
        )


def test_timeline_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates = skewed.select("key", F.lit(0).alias("time"))
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("time")).cast("bigint")
    )
    with session_settings(spark, FIXED_PARTITIONS):
        actual = Timeline(["key"], ["time"]).look_back(
            duplicates, earlier=Sum(F.lit(1))
        )
        assert_same_rows(actual, duplicates.withColumn("earlier", row_number - 1))
        assert max_partition_fraction(actual.where("earlier >= 0")) < 0.35


def test_rolling_sum_matches_range_window(events):
    events = events.fillna(1)
    expected_sum = F.expr(
        "sum(value) OVER (PARTITION BY key ORDER BY time RANGE INTERVAL 600 SECONDS PRECEDING)"
    )
    actual = with_rolling_sum(events, ["key"], "time", "value", 600, "recent")
    assert_same_rows(actual, events.withColumn("recent", expected_sum))


@pytest.fixture
def grouped_values():
    rng = random.Random(0)
    sizes = {None: 500, "ties": 300, "one": 1, "few": 7}
    return [
        (group, rng.randrange(3 if group == "ties" else 400))
        for group, size in sizes.items()
        for _ in range(size)
    ]


@pytest.mark.parametrize("parts", [2, 4, 10])
def test_quantile_boundaries_are_exact(spark, grouped_values, parts):
    df = spark.createDataFrame(grouped_values, "name string, value int")
    with session_settings(spark, FIXED_PARTITIONS):
        actual = dict(
            quantile_boundaries(df, ["name"], F.col("value"), parts).collect()
        )
    assert len(actual) == 4
    for group, boundaries in actual.items():
        values = sorted(value for name, value in grouped_values if name == group)
        assert boundaries == [
            values[-(-k * len(values) // parts) - 1] for k in range(1, parts)
        ]


def test_ranks_are_exact(spark, grouped_values):
    df = spark.createDataFrame(grouped_values, "name string, value int")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("value")))
    expected = df.withColumn("rank", rank.cast("bigint"))
    with session_settings(spark, FIXED_PARTITIONS):
        assert_same_rows(with_rank(df, ["name"], [F.desc("value")], "rank"), expected)


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [*zip(range(300), range(1, 301)), *zip(shuffled, shuffled[1:])]
    edges += [(2999, leaf) for leaf in range(2000, 2500)]
    edges += [(rng.randrange(-600, 0), rng.randrange(-600, 0)) for _ in range(300)] + [
        (5000, 5000),
        (5001, None),
    ]

    components = {}
    for src, dst in (edge for edge in edges if None not in edge and edge[0] != edge[1]):
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    "alphabet, longest", [("AB", 11), ("ABCDEFGH", 4)], ids=["crowded", "sparse"]
)
def test_similar_pairs_match_brute_force_comparison(spark, alphabet, longest):
    rng = random.Random(0)
    texts = {
        (rng.randrange(2), "".join(rng.choices(alphabet, k=rng.randint(1, longest))))
        for _ in range(700)
    }
    if alphabet == "AB":
        texts |= {(0, "ABA" + "".join(rng.choices("ABC", k=6))) for _ in range(200)}
    texts |= {(0, "Z" * 1000 + suffix) for suffix in ("", "A", "ABC")}
    df = spark.createDataFrame(sorted(texts), "block int, text string")
    expected = (
        df.join(df.withColumnRenamed("text", "other_text"), "block")
        .withColumn("distance", F.levenshtein("text", "other_text"))
        .where(
            "distance <= 2 AND (length(text), text) < (length(other_text), other_text)"
        )
    )
    assert_same_rows(find_similar_pairs(df), expected)


def test_similarity_join_avoids_skew_for_long_names_with_common_prefix(
    spark, monkeypatch
):
    rng, joined_dfs = random.Random(0), []
    names = [(0, "A" * 40 + "".join(rng.choices("BCDEFGH", k=80))) for _ in range(5000)]
    monkeypatch.setattr(
        similarity,
        "grid_join",
        lambda *args: joined_dfs.append(grid_join(*args)) or joined_dfs[-1],
    )
    find_similar_pairs(spark.createDataFrame(names, "block int, text string"))
    assert len(joined_dfs) == 1 and max_partition_fraction(joined_dfs[0]) < 0.25


def test_duplicate_users_are_paired_across_id_chunks(spark, monkeypatch):
    monkeypatch.setattr(matching, "IDS_PER_PORTION", 4)
    names = ["Zé Lima"] * 15 + ["ze lina"] * 9
    users = spark.createDataFrame(
        list(enumerate(names)), ["user_id", "name"]
    ).withColumn("birth_date", F.curdate())
    expected = [
        (a, b, int(names[a] != names[b])) for a, b in combinations(range(len(names)), 2)
    ]
    assert collect_sorted_rows(matching.find_duplicate_users(users)) == expected


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(0)
    baskets = [
        sorted(set(rng.choices("ABCDEFGHIJ", range(10, 0, -1), k=rng.randint(1, 8))))
        for _ in range(200)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3)
        for subset in combinations(basket, size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    basket_items = spark.createDataFrame(rows, ["basket", "item"])
    actual = frequent_itemsets(basket_items, Fraction(5, 100), 3).collect()
    assert {tuple(row["items"]): row.baskets for row in actual} == {
        items: n for items, n in counts.items() if n >= 10
    }


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    num_strata, sample_size = 400, 5
    value = F.greatest(F.col("id") % 20, F.lit(7))
    df = spark.range(num_strata * 20).select(
        (F.col("id") / 20).cast("int").alias("stratum"), value.alias("value")
    )
    value_counts = Counter(
        row.value for row in stratified_sample(df, ["stratum"], sample_size).collect()
    )
    assert value_counts.total() == num_strata * sample_size
    assert value_counts.pop(7) == pytest.approx(
        num_strata * sample_size * 8 / 20, rel=0.08
    )
    assert all(
        count == pytest.approx(num_strata * sample_size / 20, rel=0.35)
        for count in value_counts.values()
    )
