"""Bronze jobs over a lake root holding ``topic_records`` and ``schema_versions``.

Batch jobs inspect and decode the topic tail directly; ingest jobs land the
records in a run folder and drain them through the bronze stream, then read
the bronze folder back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import session as S
from ..operators.bronze import (
    Registry,
    decode_records,
    encode_changes,
    envelope_project,
    good,
    quarantined,
    resolve_schemas as resolve,
    strip_wire_header as strip,
)
from ..operators.changes import drop_tombstones
from ..sources.lake import read_changes, read_table
from ..sources.replay import files_per_slice, land_in_order
from ..specs import ALL_TABLES, ORDERS
from ..streaming.bronze import WRITTEN, IngestPaths, append_stream, await_all, bronze_ingest, change_stream_source, replay_quarantine


def registry(spark: SparkSession, root: str) -> Registry:
    return Registry.from_table(read_table(spark, root, "schema_versions"))


def topic_of(table: str, prefix: str = "shopdb", schema: str = "public") -> str:
    return f"{prefix}.{schema}.{table}"


def records_without_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record that has a value, all seven columns unchanged."""
    return drop_tombstones(read_table(spark, root, "topic_records"))


def wire_headers(spark: SparkSession, root: str) -> DataFrame:
    """Magic byte, schema id and body of every value of at least 5 bytes."""
    return strip(read_table(spark, root, "topic_records"))


def record_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Per record: header schema id, its version, and the subject's latest id."""
    return resolve(read_table(spark, root, "topic_records"), read_table(spark, root, "schema_versions"))


def decode_topic(spark: SparkSession, root: str, table: str, resolve_by: str = "header") -> DataFrame:
    """All records of a table's topic, decoded, with a reason on bad ones."""
    topic = topic_of(table)
    recs = read_table(spark, root, "topic_records").filter(F.col("topic") == topic)
    return decode_records(drop_tombstones(recs), registry(spark, root), f"{topic}-value", resolve=resolve_by)


def decode_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customer envelopes decoded with the schema each header names."""
    reg = registry(spark, root)
    row = [n for n, _ in reg.row_fields("shopdb.public.customers-value")]
    d = good(decode_topic(spark, root, "customers"))
    cols = ["partition", "offset"] + [f"before_{n}" for n in row] + [f"after_{n}" for n in row]
    cols += ["source_db", "source_schema", "source_table", "source_snapshot", "source_tx_id", "source_lsn", "source_ts_ms", "op", "ts_ms"]
    return d.select(*cols)


def shipping_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Decoded shipment envelopes in bronze column layout (no table column)."""
    reg = registry(spark, root)
    row = [n for n, _ in reg.row_fields("shopdb.public.shippings-value")]
    return envelope_project(good(decode_topic(spark, root, "shippings")), row)


def encode_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order change rows framed as Avro under the latest registered schema."""
    enc = encode_changes(read_changes(spark, root, ORDERS), registry(spark, root), "shopdb.public.orders-value")
    return enc.select(F.col("source_lsn").alias("lsn"), "kafka_ts", "value")


def land_topic_records(spark: SparkSession, root: str, landing: str, tables: tuple[str, ...], slices: int = 4) -> dict[str, str]:
    """Land the records of each table's topic in arrival order, in a folder of its own."""
    records = read_table(spark, root, "topic_records")
    folders = {t: f"{landing}/{t}" for t in tables}

    def land(table: str) -> None:
        land_in_order(records, folders[table], "timestamp", slices, where=F.col("topic") == topic_of(table))

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(land, tables))
    return folders


def ingest_tables(
    spark: SparkSession,
    root: str,
    run: str,
    tables: tuple[str, ...],
    resolve_by: str = "latest",
    drop_fields: dict[str, tuple[str, ...]] | None = None,
    slices: int = 2,
    reg: Registry | None = None,
) -> dict[str, IngestPaths]:
    """Drain the topic tail of each table through its own bronze stream.

    ``reg`` holds the schemas that the streams know (default: all registered ones).
    """
    reg = reg or registry(spark, root)
    landed = land_topic_records(spark, root, f"{run}/landing", tables, slices)
    queries, paths = [], {}
    for t in tables:
        p = IngestPaths(run, t)
        topic = topic_of(t)
        stream = change_stream_source(spark, topic, landing=landed[t], max_per_trigger=files_per_slice(spark))
        queries += bronze_ingest(stream, reg, t, topic, p, resolve=resolve_by, drop_fields=(drop_fields or {}).get(t, ()))
        paths[t] = p
    await_all(queries)
    return paths


def bronze_ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders topic drained through the bronze stream, read back."""
    run = S.new_run_dir(spark, "bronze")
    p = ingest_tables(spark, root, run, ("orders",))["orders"]
    return p.rows(spark)


def stream_payments_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every payments-topic record exactly once, read through a stream."""
    run = S.new_run_dir(spark, "topic-stream")
    landed = land_topic_records(spark, root, f"{run}/landing", ("payments",))["payments"]
    stream = change_stream_source(spark, topic_of("payments"), landing=landed, max_per_trigger=files_per_slice(spark))
    await_all([append_stream(stream, f"{run}/out", f"{run}/_checkpoint")])
    return spark.read.parquet(f"{run}/out").select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def bronze_append_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments bronze written over several micro-batches, read back."""
    run = S.new_run_dir(spark, "bronze-append")
    p = ingest_tables(spark, root, run, ("payments",), slices=6)["payments"]
    return p.rows(spark).select("op", "event_ts_ms", "kafka_ts", F.col("source_lsn").alias("lsn"), "table")


def ingest_all(spark: SparkSession, root: str, run: str) -> dict[str, IngestPaths]:
    """All five topics, each decoded with the schema its header names."""
    return ingest_tables(spark, root, run, tuple(s.name for s in ALL_TABLES), resolve_by="header")


def multi_table_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the five bronze streams; count records per table and disposition."""
    run = S.new_run_dir(spark, "bronze-all")
    paths = ingest_all(spark, root, run)
    parts = []
    recs = read_table(spark, root, "topic_records")
    tomb = (
        recs.filter(F.col("value").isNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.regexp_extract("topic", r"([^.]+)$", 1).alias("table"), F.lit("tombstone").alias("disposition"), "records")
    )
    parts.append(tomb)
    for t, p in paths.items():
        counts = spark.read.parquet(p.bronze).groupBy("disposition").agg(F.count(F.lit(1)).alias("records"))
        parts.append(counts.select(F.lit(t).alias("table"), "disposition", "records"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.filter(F.col("records") > 0)


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the bronze streams could not decode, with the first reason."""
    run = S.new_run_dir(spark, "quarantine")
    paths = ingest_all(spark, root, run)
    parts = [p.quarantined(spark) for p in paths.values()]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select("topic", "partition", "offset", "reason", "value")


def quarantine_replay(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """What becomes of records that arrived before their schema was registered.

    The streams know the first version of each schema and quarantine the rest;
    then all versions are registered and the quarantine is decoded again. One row
    per record that was quarantined: recovered or kept.
    """
    run = run or S.new_run_dir(spark, "quarantine-replay")
    tables = tuple(s.name for s in ALL_TABLES)
    first = Registry.from_table(read_table(spark, root, "schema_versions").where("version = 1"))
    paths = ingest_tables(spark, root, run, tables, resolve_by="header", reg=first)
    return replay_tables(spark, registry(spark, root), paths)


def replay_tables(spark: SparkSession, reg: Registry, paths: dict[str, IngestPaths]) -> DataFrame:
    """Decode the quarantine of each table again; one row per record tried, with its outcome."""
    with ThreadPoolExecutor(len(paths)) as pool:
        tried = list(pool.map(lambda t: replay_quarantine(spark, reg, t, topic_of(t), paths[t]), paths))
    outcome = F.when(F.col("disposition") == WRITTEN, "recovered").otherwise("kept").alias("outcome")
    place = [F.col("record_partition").alias("partition"), F.col("record_offset").alias("offset")]
    parts = [t.select("topic", *place, outcome, "op", F.col("source_lsn").alias("lsn"), "event_ts_ms") for t in tried]
    return reduce(DataFrame.unionByName, parts)


def quarantine_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the quarantine: every undecodable non-null record."""
    parts = [quarantined(decode_topic(spark, root, s.name)) for s in ALL_TABLES]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: record count, offset span and gaps, tombstones."""
    recs = read_table(spark, root, "topic_records")
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.countDistinct("offset")).alias("gaps"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Row fields each value-schema version adds or removes against the last."""
    from pyspark.sql import Window

    reg = read_table(spark, root, "schema_versions").filter(F.col("subject").endswith("-value"))
    top = F.from_json("schema", "struct<fields: array<struct<name: string, type: string>>>")
    before = F.filter(top["fields"], lambda f: f["name"] == F.lit("before"))[0]["type"]
    branches = F.from_json(before, "array<string>")
    record_json = F.coalesce(F.filter(branches, lambda b: F.ltrim(b).startswith("{"))[0], before)
    names = F.transform(F.from_json(record_json, "struct<fields: array<struct<name: string>>>")["fields"], lambda f: f["name"])
    df = reg.select("subject", "version", "id", names.alias("names"))
    w = Window.partitionBy("subject").orderBy("version")
    prev = F.lag("names").over(w)
    joined = lambda a: F.array_join(F.array_sort(a), ",")
    return df.select(
        "subject",
        "version",
        "id",
        F.size("names").alias("fields"),
        F.when(prev.isNull(), F.lit("")).otherwise(joined(F.array_except("names", prev))).alias("added"),
        F.when(prev.isNull(), F.lit("")).otherwise(joined(F.array_except(prev, "names"))).alias("removed"),
    )
