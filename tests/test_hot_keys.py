"""Hot keys are spread over tasks without changing a join."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changelake import session as S
from changelake.operators.joins import SALT, hot_keys, salt_spread, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, None).otherwise(F.col("id"))
    return spark.range(9_000).select("id", key.cast("long").alias("k"))


def test_no_task_gets_a_whole_hot_or_missing_key(skewed):
    hot = hot_keys(skewed, "k", tasks=30)
    assert [r[0] for r in hot.table.collect()] == [7] and hot.most >= 10
    most = salt_spread(skewed, "k", hot).groupBy("k", SALT).count().agg(F.max("count")).first()[0]
    assert most <= 2 * 9_000 / 30


def test_keys_are_found_at_any_number_of_tasks(skewed):
    hot = hot_keys(skewed, "k", tasks=800_000)
    assert hot.table.count() == 3_001 and hot.most > 300_000
    assert hot_keys(skewed.where("id % 3 = 2"), "k", tasks=30).table is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_the_plain_one(spark, skewed, how):
    other = spark.createDataFrame([(7, "a"), (7, "b"), (2, "c"), (None, "d")], "k long, v string")
    got = salted_join(skewed, other, "k", how, hot_keys(skewed, "k", tasks=30))
    want = skewed.join(other, "k", how).select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_pointer_is_replaced_as_a_whole(spark):
    path = f"{S.new_run_dir(spark, 'pointer')}/_current"
    for text in ("one", "two"):
        S.write_text(spark, path, text)
        assert S.read_text(spark, path) == text
