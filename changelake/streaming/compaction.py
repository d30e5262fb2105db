"""Compaction beside a running stream.

The files and the log of a streaming sink are left alone. Each start of the
stream writes a new generation, a partition of the sink's folder. Compaction
copies closed generations into a snapshot of few large files and notes there how
far it reaches; readers take that snapshot and the later generations, so every
row is found once whether or not the stream goes on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import session as S
from ..sources.snapshots import read_snapshot, write_snapshot
from .bronze import append_stream

GENERATION, THROUGH = "generation", "through_generation"


@dataclass
class CompactedSink:
    """A streaming sink in ``folder`` and its compacted rows beside it."""

    spark: SparkSession
    folder: str

    @property
    def compacted(self) -> str:
        return f"{self.folder}-compacted"

    @property
    def _marker(self) -> str:
        return f"{self.folder}-{GENERATION}"

    def _newest(self) -> int:
        return int(S.read_text(self.spark, self._marker) or 0)

    def start(self, rows: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start or resume the stream, in a generation of its own."""
        generation = self._newest() + 1
        S.write_text(self.spark, self._marker, str(generation))
        return append_stream(rows.withColumn(GENERATION, F.lit(generation)), self.folder, checkpoint, available_now, (GENERATION,))

    def _parts(self) -> tuple[DataFrame | None, DataFrame]:
        """Compacted rows, if any, and the rows of later generations."""
        live = self.spark.read.parquet(self.folder)
        if not S.path_exists(self.spark, self.compacted):
            return None, live
        old = read_snapshot(self.spark, self.compacted)
        last = old.select(THROUGH).first()
        return old.drop(THROUGH), live.where(F.col(GENERATION) > (last[0] if last else 0))

    def compact(self, stopped: bool = False) -> None:
        """Fold closed generations into the snapshot, in files of the session's advisory partition size.

        The newest generation is closed only if the caller knows that the stream
        is ``stopped``; otherwise it stays for a later run.
        """
        through = self._newest() - (0 if stopped else 1)
        old, live = self._parts()
        rows = live.where(F.col(GENERATION) <= through).drop(GENERATION)
        rows = rows if old is None else old.unionByName(rows, allowMissingColumns=True)
        write_snapshot(self.spark, rows.hint("rebalance").withColumn(THROUGH, F.lit(through)), self.compacted)

    def read(self) -> DataFrame:
        """Every row the stream has written, once."""
        old, live = self._parts()
        live = live.drop(GENERATION)
        return live if old is None else old.unionByName(live, allowMissingColumns=True)
