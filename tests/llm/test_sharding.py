"""Tests that shard assignment balances sizes, preserves locality and keeps every row."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from centavo.llm import queries
from centavo.llm.sharding import assign_shards
from tests.llm.corpus import read_sample_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_writes,
    collect_sorted_rows,
)


@pytest.fixture
def number(spark):
    return F.col("id")


def test_sample_yields_eight_balanced_shards_without_python_udfs(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(sample_dir, "documents")
    }
    with recorded_writes() as write_plans:
        sharded_df = queries.balanced_shards(spark, sample_dir)
    rows = sharded_df.orderBy("doc_id").collect()
    sizes = Counter()
    slots = defaultdict(list)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert [row[:4] for row in rows] == expected
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sizes == pytest.approx(dict.fromkeys(range(8), sizes.total() / 8), rel=0.03)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    # A split point is at most half a group from its nearest boundary, so only groups over twice the tolerance are split.
    split_groups_df = (
        sharded_df.groupBy("text_crc32")
        .agg(F.sum("size"), F.count_distinct("shard").alias("n"))
        .where("n > 1")
    )
    assert all(
        size > 0.04 * sizes.total() / 8 for _, size, _ in split_groups_df.collect()
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        "".join([*write_plans[spark], get_physical_plan(sharded_df)]),
    )


def test_splits_grid_into_quadrants_to_meet_target_size(spark, number):
    x, y = number % 20, F.floor(number / 20)
    sharded_df = assign_shards(
        spark.range(400), F.lit(1), [x, 1000 * y], number, number, target_bytes=100
    )
    bounds_df = sharded_df.groupBy("shard").agg(F.min(x), F.max(x), F.min(y), F.max(y))
    assert collect_sorted_rows(bounds_df) == [
        (0, 0, 9, 0, 9),
        (1, 0, 9, 10, 19),
        (2, 10, 19, 0, 9),
        (3, 10, 19, 10, 19),
    ]


def test_splits_at_size_weighted_median(spark, number):
    sharded_df = assign_shards(
        spark.range(101), number, [number], number, number, shards=2
    )
    assert sharded_df.where("shard = 0").agg(F.max(number)).first()[0] == 71


def test_balances_skewed_group_with_odd_shard_count(spark, number):
    special_values = (
        F.when(number < 20, math.nan)
        .when(number < 40, math.inf)
        .when(number < 60, None)
    )
    group_key = special_values.when(number % 2 == 0, number).otherwise(777)
    sharded_df = assign_shards(
        spark.range(6000), F.lit(10), [group_key], group_key, number, shards=3
    )
    assert dict(sharded_df.groupBy("shard").count().collect()) == pytest.approx(
        dict.fromkeys(range(3), 2000), rel=0.03
    )


def test_preserves_edge_case_rows_and_columns(odd_docs):
    text, doc_id = F.col("text"), F.col("doc_id")
    sharded_df = assign_shards(
        odd_docs,
        F.octet_length(text),
        [doc_id, F.col("n_chars")],
        text,
        doc_id,
        shards=4,
    )
    assert_same_rows(sharded_df.drop("shard"), odd_docs.drop("shard"))
    assert {row.shard for row in sharded_df.select("shard").collect()} <= set(range(4))


def test_empty_table_returns_empty_result(spark, number):
    assert assign_shards(
        spark.range(0), number, [number], number, number, shards=2
    ).isEmpty()
