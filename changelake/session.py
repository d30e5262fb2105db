"""Session settings and run folders.

Jobs that write (snapshots, streams, exports) place their output under the
shared folder the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (broadcast only what is actually small) and splits skewed
# shuffle partitions; timestamps are written as microseconds so Parquet
# filters on them push down; the session clock is UTC. Streaming state (one
# row per key for live current state) lives in RocksDB, off the JVM heap,
# with changelog checkpoints so a micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the jobs expect on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output "
            "or pass explicit paths"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/changelake/{label}-{uuid.uuid4().hex[:12]}"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_CREATED: set[str] = set()


def mark_created(path: str) -> str:
    """Record that this process wrote ``path`` in the current run."""
    _CREATED.add(path.rstrip("/"))
    return path


def created_here(path: str) -> bool:
    return path.rstrip("/") in _CREATED


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def delete_own_path(spark: SparkSession, path: str) -> bool:
    """Delete a folder this process created earlier in the same run.

    Any other path is left alone; returns whether it was deleted.
    """
    if not created_here(path):
        return False
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    _CREATED.discard(path.rstrip("/"))
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file (a pointer or marker) through Hadoop.

    The text is written beside the file and renamed over it, so a reader finds
    the old text or the new one, never part of it.
    """
    fs, p = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    target = fs.makeQualified(p)
    beside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(beside, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(beside, target, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python in tasks (the Avro codec, streaming batch handlers)
    need ``changelake`` on the workers. Where it is not installed there, the
    package is zipped, written once per session under the shared root and
    registered with ``addPyFile``, which ships it to every executor.
    """
    import hashlib
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    path = f"{shared_root(spark)}/changelake/pyfiles/changelake-{hashlib.sha1(data).hexdigest()[:12]}.zip"
    if not path_exists(spark, path):
        fs, p = filesystem(spark, path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
