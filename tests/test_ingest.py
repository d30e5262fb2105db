"""Bronze streams against batch decoding, and the decoder against Apache Avro."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from changelake.plans import bronze, reference_sql
from changelake.specs import ALL_TABLES
from tests.oracle import duck_rows, normalized


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_quarantine_reasons(spark, odd):
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in bronze.quarantine_bad_records(spark, odd).collect()}
    batch = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in bronze.quarantine_batch(spark, odd).collect()}
    assert got == batch
    for (topic, part, off), reason in got.items():
        v = spark.read.parquet(f"{odd}/topic_records.parquet").filter(
            (F.col("topic") == topic) & (F.col("partition") == part) & (F.col("offset") == off)
        ).first()["value"]
        if reason == "short":
            assert len(v) < 5
        elif reason == "magic":
            assert len(v) >= 5 and v[0] != 0
        else:
            assert v[0] == 0


def test_decoder_agrees_with_apache_avro(spark, sf001):
    jvm = spark.sparkContext._jvm
    reg = bronze.registry(spark, sf001)
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet").filter(F.col("value").isNotNull()).collect()
    decoded = {
        (r["topic"], r["partition"], r["offset"]): r
        for s in ALL_TABLES
        for r in bronze.decode_topic(spark, sf001, s.name).collect()
    }
    checked = 0
    for rec in recs:
        v = bytes(rec["value"])
        ids = reg.ids(f"{rec['topic']}-value")
        if len(v) < 5 or v[0] != 0 or int.from_bytes(v[1:5], "big", signed=True) not in ids:
            continue
        schema = jvm.org.apache.avro.Schema.Parser().parse(ids[int.from_bytes(v[1:5], "big", signed=True)])
        reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(v[5:]), None)
        mine = decoded[(rec["topic"], rec["partition"], rec["offset"])]
        try:
            value = reader.read(None, decoder)
            ok = decoder.isEnd()
        except Exception:
            ok = False
        assert (mine["reason"] is None) == ok, (rec["topic"], rec["offset"])
        if ok:
            assert str(value.get("op")) == mine["op"]
            assert value.get("ts_ms") == mine["ts_ms"]
            assert value.get("source").get("lsn") == mine["source_lsn"]
            after = value.get("after")
            key = [f for f in mine.asDict() if f.startswith("after_")][0]
            assert (after.get(key[len("after_"):]) if after is not None else None) == mine[key]
            checked += 1
    assert checked > 50


def _replay_expected(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("customer_changes", "order_changes", "item_changes", "payment_changes", "shipping_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    base = reference_sql("gold_project")
    mark = None
    out = []
    day = dt.date(2025, 2, 3)
    while day <= dt.date(2025, 4, 27):
        cut = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000) + 86400000
        sql = base.replace("WHERE after_order_id IS NOT NULL", f"WHERE after_order_id IS NOT NULL AND event_ts_ms < {cut}")
        for t, k in (("item", "item"), ("customer", "customer"), ("payment", "payment"), ("shipping", "shipping")):
            sql = sql.replace(f"WHERE after_{k}_id IS NOT NULL", f"WHERE after_{k}_id IS NOT NULL AND event_ts_ms < {cut}")
        got = con.execute(f"SELECT * FROM ({sql}) g" + ("" if mark is None else f" WHERE updated_at > TIMESTAMP '{mark}'")).fetchall()
        for r in got:
            out.append((day, r[0], r[3], r[5], r[2], r[11], r[13], r[14]))
        if got:
            m = max(r[14] for r in got)
            mark = m if mark is None or m > mark else mark
        day += dt.timedelta(days=1)
    return out
