"""Guarantees the jobs rely on: sink-log visibility and own-folder cleanup."""

from pyspark.sql import functions as F

from changelake import session as S
from changelake.plans import bronze


def test_files_dropped_into_bronze_by_others_are_not_read(spark, sf001):
    run = S.new_run_dir(spark, "foreign")
    paths = bronze.ingest_tables(spark, sf001, run, ("payments",))
    p = paths["payments"]
    before = p.rows(spark).count()
    # A batch write into the stream's folder, made up for the test.
    p.rows(spark).limit(5).withColumn("disposition", F.lit("written")).write.mode("append").partitionBy("disposition").parquet(p.bronze)
    assert p.rows(spark).count() == before


def test_only_folders_made_in_this_run_are_deleted(spark):
    foreign = S.new_run_dir(spark, "not-mine")
    spark.range(3).write.parquet(foreign)
    assert not S.delete_own_path(spark, foreign)
    assert S.path_exists(spark, foreign)
    mine = S.mark_created(S.new_run_dir(spark, "mine"))
    spark.range(3).write.parquet(mine)
    assert S.delete_own_path(spark, mine)
    assert not S.path_exists(spark, mine)
