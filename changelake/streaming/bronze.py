"""Bronze ingest: topic records to append-only change rows, exactly once.

One streaming plan per table: subscribe to the table's topic from the
earliest offset, drop tombstones, check the frame, decode the body, shape
the envelope into flat bronze columns and append them with the Parquet file
sink. The sink's log makes each micro-batch's files visible atomically, so
a restart from the checkpoint neither loses nor repeats records, and files
others write into the folder are not read back. Each body is decoded once;
undecodable records land in the same table under a quarantine partition,
with their reason, instead of stopping the stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import session as S
from ..operators.bronze import Registry, decode_records, envelope_columns
from ..operators.changes import drop_tombstones
from ..sources.snapshots import read_snapshot, write_snapshot
from ..specs import TOPIC_RECORD_SCHEMA


def change_stream_source(
    spark: SparkSession,
    topic: str,
    kafka_servers: str | None = None,
    landing: str | None = None,
    max_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Records of one topic as a stream with the message-bus record schema.

    With ``kafka_servers`` this subscribes to the topic from the earliest
    offset (``maxOffsetsPerTrigger`` = ``max_per_trigger``). Without, it
    reads topic records landed as Parquet files in ``landing``
    (``maxFilesPerTrigger`` = ``max_per_trigger``) and keeps the topic's rows.
    """
    if kafka_servers:
        r = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return r.load()
    if not landing:
        raise ValueError("give kafka_servers or a landing folder")
    r = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_per_trigger))
    return r.parquet(landing).filter(F.col("topic") == F.lit(topic))


WRITTEN, QUARANTINED = "written", "quarantined"
QUARANTINE_FIELDS = ("topic", "partition", "offset", "reason", "value")
_PLACE = ["record_partition", "record_offset"]


@dataclass
class IngestPaths:
    """Folders of one table's ingest: the bronze table and its checkpoint.

    The bronze table is one file-sink folder partitioned by ``disposition``:
    decoded change rows under ``written``, undecodable records (topic,
    partition, offset, reason, value) under ``quarantined``. Reading it
    through the sink log and filtering the partition gives either part.
    Records that :func:`replay_quarantine` could decode later are a snapshot
    inside the folder, each with its place in the topic: they count as written
    and no longer as quarantined. Files written under older schema versions
    read as null in columns added later.
    """

    root: str
    table: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{self.table}"

    @property
    def quarantine(self) -> str:
        return f"{self.bronze}/disposition={QUARANTINED}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/{self.table}"

    @property
    def recovered(self) -> str:
        return f"{self.bronze}/_recovered"

    def _read(self, spark: SparkSession, disposition: str) -> DataFrame:
        return spark.read.option("mergeSchema", "true").parquet(self.bronze).filter(F.col("disposition") == F.lit(disposition))

    def recovered_rows(self, spark: SparkSession) -> DataFrame | None:
        """Rows decoded from the quarantine, with their place in the topic; None before the first."""
        return read_snapshot(spark, self.recovered) if S.path_exists(spark, self.recovered) else None

    def rows(self, spark: SparkSession) -> DataFrame:
        """Decoded change rows, in bronze columns."""
        df = self._read(spark, WRITTEN)
        df = df.select(*[c for c in df.columns if c != "disposition" and not c.startswith("quarantine_")])
        late = self.recovered_rows(spark)
        if late is None:
            return df
        return df.unionByName(late.drop(*[c for c in _PLACE if c not in df.columns]), allowMissingColumns=True)

    def quarantined(self, spark: SparkSession, delivery_time: bool = False) -> DataFrame:
        """Records that could not be decoded, with the first failed check and, if asked for, their ``timestamp``."""
        time = [F.col("kafka_ts").alias("timestamp")] if delivery_time else []
        df = self._read(spark, QUARANTINED).select(*[F.col(f"quarantine_{c}").alias(c) for c in QUARANTINE_FIELDS], *time)
        late = self.recovered_rows(spark)
        if late is None:
            return df
        return df.join(late.select(*[F.col(c).alias(c.removeprefix("record_")) for c in _PLACE]), ["partition", "offset"], "left_anti").select(*df.columns)


def bronze_rows(
    records: DataFrame,
    registry: Registry,
    table: str,
    topic: str,
    resolve: str = "latest",
    drop_fields: tuple[str, ...] = (),
    position: bool = False,
) -> DataFrame:
    """One topic's records decoded once into bronze rows with a disposition.

    Good records carry the bronze columns; undecodable ones carry the
    ``quarantine_*`` columns instead. Tombstones are dropped first.
    """
    subject = f"{topic}-value"
    row_names = [n for n, _ in registry.row_fields(subject) if n not in drop_fields]
    decoded = decode_records(drop_tombstones(records), registry, subject, resolve=resolve)
    bad = F.col("reason").isNotNull()
    quarantine = [F.when(bad, F.col(c)).alias(f"quarantine_{c}") for c in QUARANTINE_FIELDS]
    disposition = F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(WRITTEN)).alias("disposition")
    return decoded.select(*envelope_columns(row_names, table, position), *quarantine, disposition)


def bronze_ingest(
    records: DataFrame,
    registry: Registry,
    table: str,
    topic: str,
    paths: IngestPaths,
    resolve: str = "latest",
    drop_fields: tuple[str, ...] = (),
    available_now: bool = True,
    quarantine: bool = True,
    position: bool = False,
) -> list[StreamingQuery]:
    """Start the bronze stream for one table.

    ``table`` is required: it names the folders and tags every row. Each
    body is decoded once; good rows and quarantined records go through the
    same file sink, partitioned by disposition, so both are exactly-once and
    a bad record never stops the stream. ``available_now`` drains what is
    available and stops; otherwise the query runs until stopped.
    """
    if not table:
        raise ValueError("a table name is required")
    out = bronze_rows(records, registry, table, topic, resolve, drop_fields, position)
    if not quarantine:
        out = out.filter(F.col("disposition") == F.lit(WRITTEN))
    return [append_stream(out, paths.bronze, paths.checkpoint, available_now, partition_by=("disposition",))]


def replay_quarantine(spark: SparkSession, registry: Registry, table: str, topic: str, paths: IngestPaths, resolve: str = "header") -> DataFrame:
    """Decode one table's quarantined records again, and move those that now decode to its bronze rows.

    Run it once schemas have been registered that the stream did not know. The
    stream may go on meanwhile. A record's offset tells whether it has moved, and
    all moves of a run show at once, so a run that fails or is repeated neither
    loses nor repeats a record. Returns the records tried, in bronze columns with
    ``topic``, ``record_partition``, ``record_offset`` and ``disposition``.
    """
    waiting = paths.quarantined(spark, delivery_time=True)
    tried = bronze_rows(waiting, registry, table, topic, resolve, position=True).checkpoint()
    found = tried.where(F.col("disposition") == WRITTEN)
    found = found.drop("disposition", *[f"quarantine_{c}" for c in QUARANTINE_FIELDS])
    if not found.isEmpty():
        before = paths.recovered_rows(spark)
        write_snapshot(spark, found if before is None else before.unionByName(found, allowMissingColumns=True), paths.recovered)
    return tried.withColumn("topic", F.lit(topic))


def append_stream(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True, partition_by: tuple[str, ...] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet folder through the file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every bounded query has drained its input and stopped."""
    for q in queries:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
