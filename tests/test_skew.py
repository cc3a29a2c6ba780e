import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from curbline.operators.sequence import with_sequence_columns
from curbline.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, lookup
from curbline.sources.local import inline_table
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the keys are 0, a third null and the rest unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    with settings(spark, {**LARGE_DATA_SETTINGS, HOT_KEY_ROWS_SETTING: "1000"}):
        yield spark.range(0, N_ROWS, numPartitions=8).withColumn("k", key)


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_include_null(skewed):
    assert collect_sorted_rows(find_hot_keys(skewed, ["k"])) == [(0,), (None,)]
    assert find_hot_keys(skewed, ["id"]) is None


def test_default_hot_key_threshold_accounts_for_task_size(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 32)
    assert collect_sorted_rows(
        find_hot_keys(spark.range(9_000_000).withColumn("k", key), ["k"])
    ) == [(-1,)]
    assert find_hot_keys(spark.range(9_000).withColumn("k", key), ["k"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join_without_partition_skew(spark, skewed, how):
    lookup_df = spark.range(0, N_ROWS, 2).select(
        col("id").alias("k"), (-col("id")).alias("v")
    )
    joined_df = lookup(skewed, lookup_df, ["k"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "k", how)
    )
    assert get_max_partition_rows(joined_df) < N_ROWS / 10


def test_sequence_columns_distribute_hot_keys_across_partitions(skewed):
    sequenced_df = with_sequence_columns(skewed, ["k"], ["id"], previous=["id"])
    assert get_max_partition_rows(sequenced_df.where(col("position") > 0)) < N_ROWS / 5


@pytest.mark.parametrize("hot_key_rows", ["1", "40", "100000"])
def test_sequence_columns_match_python_reference(spark, hot_key_rows):
    rng = random.Random(3)
    keys = [None, "hot", "hot", "hot", *"abcdefghijkl"]
    rows = [(rng.choice(keys), i, rng.choice([None, "x", "y"])) for i in range(400)]

    expected = set()
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        expected |= {
            (*row, i + 1, values[i], values[i + 2]) for i, row in enumerate(group)
        }

    df = inline_table(spark, rows + rows[:50], "k string, t int, v string")
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        actual = collect_sorted_rows(
            with_sequence_columns(df, ["k"], ["t"], previous=["v"], following=["v"])
        )
    assert len(actual) == len(expected) and set(actual) == expected
