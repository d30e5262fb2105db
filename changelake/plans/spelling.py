"""One spelling for every value of silver's descriptive columns.

Sources write the same city or category with other case, spaces or Unicode forms, and
each variant becomes a group of its own in a report. The spelling that most current
rows have stands for all variants.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from .. import session as S
from ..operators.joins import hot_keys, salted_join
from ..sources.snapshots import write_snapshot
from ..specs import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, SHIPPINGS
from .silver import read_current

DESCRIPTIVE = {
    CUSTOMERS.name: ("city", "state", "country"),
    ORDERS.name: ("status",),
    ITEMS.name: ("item_name", "category"),
    PAYMENTS.name: ("payment_method",),
    SHIPPINGS.name: ("shipping_method",),
}


@F.arrow_udf(T.StringType())
def composed(values: pa.Array) -> pa.Array:
    """Texts in Unicode's composed form (NFC), for which Spark has no function."""
    return pa.array([None if v is None else unicodedata.normalize("NFC", v) for v in values.to_pylist()], pa.string())


def stripped(value: Column) -> Column:
    """Without white space at both ends, whatever its Unicode character."""
    return F.regexp_replace(value, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def clean_spellings(current: dict[str, DataFrame]) -> DataFrame:
    """``table, column, value, clean_value, rows`` for every value that the rows hold.

    Rows are counted per value first; all further work is on distinct values.
    """
    counts = [
        df.select(F.lit(table).alias("table"), F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in DESCRIPTIVE[table]])).alias("v"))
        .select("table", "v.*").where("value IS NOT NULL").groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("rows"))
        for table, df in current.items()
    ]
    values = reduce(DataFrame.unionByName, counts).withColumn("trimmed", stripped(composed("value"))).withColumn("same", F.lower("trimmed")).checkpoint()
    group = ["table", "column", "same"]
    spellings = values.groupBy(*group, "trimmed").agg(F.sum("rows").alias("n"))
    # The least of (-rows, spelling) is the most frequent one, on ties the first by code points.
    best = spellings.groupBy(*group).agg(F.min(F.struct(-F.col("n"), "trimmed"))["trimmed"].alias("clean_value"))
    return values.join(best, group).select("table", "column", "value", "clean_value", "rows")


def with_clean_spellings(rows: DataFrame, table: str, spellings: DataFrame) -> DataFrame:
    """The rows of a table with their descriptive columns cleaned; rows, order of columns and nulls stay."""
    columns = rows.columns
    changed = spellings.where((F.col("table") == table) & (F.col("value") != F.col("clean_value")))
    for c in DESCRIPTIVE[table]:
        own = changed.where(F.col("column") == c).select(F.col("value").alias(c), F.col("clean_value").alias("__clean"))
        joined = salted_join(rows, own, c, "left", hot_keys(rows.select(c), c))
        rows = joined.withColumn(c, F.coalesce("__clean", c)).select(*columns)
    return rows


def silver_text_cleanup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five snapshots with clean spellings; returns each value with its spelling and its rows."""
    out = out or S.new_run_dir(spark, "silver-clean")
    S.ship_package(spark)
    current = {name: df.checkpoint() for name, df in read_current(spark, root).items()}
    spellings = clean_spellings(current).checkpoint()
    for name, rows in current.items():
        write_snapshot(spark, with_clean_spellings(rows, name, spellings), f"{out}/{name}_current")
    return spellings
