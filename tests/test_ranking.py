"""Places in a total order. All rows are made up."""

from pyspark.sql import Window, functions as F

from changelake.operators.ranking import dense_ranks, positions


def test_places_equal_a_sort(spark):
    # A third of the rows share one value; nulls come first.
    value = F.when(F.col("id") % 3 == 0, 7).otherwise(F.nullif(F.col("id") % 50, F.lit(5)))
    rows = spark.range(5_000, numPartitions=6).select("id", value.alias("v"))
    got = [tuple(r) for r in positions(rows, [F.col("v").asc_nulls_first(), F.col("id").desc()]).collect()]
    want = sorted(((i, v) for i, v, _ in got), key=lambda r: (r[1] is not None, r[1] or 0, -r[0]))
    assert sorted(got, key=lambda r: r[2]) == [(*r, i + 1) for i, r in enumerate(want)]
    assert positions(rows.limit(0), [F.col("id")]).isEmpty()


def test_dense_ranks_equal_a_window(spark):
    # One group holds two thirds of the rows; some groups and values are null.
    group = F.when(F.col("id") % 3 > 0, "most").when(F.col("id") % 9 > 0, F.concat(F.lit("g"), F.col("id") % 7))
    value = F.nullif(F.col("id") * 7 % 101, F.lit(5)).cast("decimal(9,2)")
    rows = spark.range(3_000).select("id", group.alias("g"), value.alias("v"))
    want = rows.withColumn("rank", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert sorted(map(tuple, dense_ranks(rows, "g", "v").collect())) == sorted(map(tuple, want.collect()))
