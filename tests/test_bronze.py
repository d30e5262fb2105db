import datetime as dt
import decimal

import pytest
from changelake.plans import bronze, reference_sql
from tests.oracle import assert_matches

CASES = {
    "drop_tombstones": bronze.records_without_tombstones,
    "strip_wire_header": bronze.wire_headers,
    "resolve_schemas": bronze.record_schemas,
    "topic_offset_gaps": bronze.topic_offset_gaps,
    "change_stream_source": bronze.stream_payments_topic,
    "schema_drift_report": bronze.schema_drift_report,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_matches(CASES[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    assert_matches(CASES[name](spark, odd), reference_sql(name), odd)


VECTOR_SCHEMA = """{"type": "record", "name": "Change", "fields": [
  {"name": "before", "type": ["null", {"type": "record", "name": "Row", "fields": [
    {"name": "id", "type": "long"}, {"name": "name", "type": ["null", "string"]}]}]},
  {"name": "after", "type": ["null", "Row"]},
  {"name": "source", "type": {"type": "record", "name": "Origin", "fields": [
    {"name": "lsn", "type": ["null", "long"]}]}},
  {"name": "op", "type": "string"},
  {"name": "ts_ms", "type": ["null", "long"]}]}"""

# Bodies produced by the Apache Avro Java library for the schema above.
VECTORS = [
    ("00 02 02 02 02 61 02 14 02 63 02 d0 0f", None, {"id": 1, "name": "a"}, 10, "c", 1000),
    ("02 02 02 02 61 02 02 02 02 62 02 16 02 75 02 a0 1f", {"id": 1, "name": "a"}, {"id": 1, "name": "b"}, 11, "u", 2000),
    ("02 02 00 00 02 18 02 64 02 f0 2e", {"id": 1, "name": None}, None, 12, "d", 3000),
]


def test_unencodable_rows_keep_a_row_with_null_value(spark, odd):
    from pyspark.sql import functions as F

    enc = bronze.encode_order_changes(spark, odd)
    src = spark.read.parquet(f"{odd}/order_changes.parquet")
    assert enc.count() == src.count()
    keyless = src.filter(F.col("after_order_id").isNull() & (F.col("after_customer_id").isNotNull() | F.col("after_status").isNotNull())).count()
    assert enc.filter(F.col("value").isNull()).count() == keyless
