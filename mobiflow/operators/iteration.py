"""Materialising the state of iterative graph jobs.

Loop state that the next round reads again is cut every few rounds: it is written to the
shared work folder and read back. A lazily chained state would refer to
its predecessors several times per round, so its plan would grow
exponentially; stored state also lets a lost executor's data be re-read
instead of recomputed from the first round. Between cuts, state and
per-round change sets are persisted and counted, one action per frame.

State isn't cut with ``checkpoint``: a checkpointed frame keeps the size that was estimated for its plan.
A join's estimate is the product of its inputs', so over the rounds these numbers would get millions
of digits and fill the driver's memory. Files have a known size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mobiflow.session import scratch_path
from mobiflow.sources.files import Fs


class Rounds:
    def __init__(self, spark: SparkSession, label: str, checkpoint_every: int = 3):
        self.spark = spark
        self.label = label
        self.checkpoint_every = max(1, checkpoint_every)
        self.count = 0
        self._held: list[DataFrame] = []
        self._files: list[tuple[DataFrame, str]] = []

    def tick(self) -> int:
        self.count += 1
        return self.count

    def keep(self, df: DataFrame, checkpoint: bool | None = None) -> DataFrame:
        """Materialise ``df`` (persist and count, or cut) and return the stored frame."""
        if checkpoint is None:
            checkpoint = self.due()
        if checkpoint:
            return self.cut(df)
        stored = df.persist(StorageLevel.MEMORY_AND_DISK)
        stored.count()
        self._held.append(stored)
        return stored

    def keep_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise ``df`` like :meth:`keep` and return it with its row count.

        Change sets feed the next round's frontier, so they are cut on the
        same schedule as the state: a frame that is only persisted still
        carries the plans of all earlier rounds, and planning it would grow
        with every round.
        """
        if self.due():
            stored = self.cut(df)
            return stored, stored.count()
        stored = df.persist(StorageLevel.MEMORY_AND_DISK)
        n = stored.count()
        self._held.append(stored)
        return stored, n

    def due(self) -> bool:
        """Whether this round's state is cut rather than kept lazily."""
        return self.count % self.checkpoint_every == 0

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder of the shared work folder and return the frame read from it (lineage cut)."""
        stored, path = self._write(df)
        self._files.append((stored, path))
        return stored

    def result(self, df: DataFrame) -> DataFrame:
        """Cut ``df`` as the job's result, which stays when the rounds are released."""
        return self._write(df)[0]

    def _write(self, df: DataFrame) -> tuple[DataFrame, str]:
        path = scratch_path(self.spark, self.label.replace(" ", "-"))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, *frames: DataFrame) -> None:
        """Unpersist frames, and delete the files of cut ones, that later state no longer reads.

        Every persisted frame is matched against each new plan, so keeping the
        frames of all earlier rounds would make each round slower than the last.
        """
        for df in frames:
            if any(df is h for h in self._held):
                df.unpersist()
                self._held = [h for h in self._held if h is not df]
        self._delete([path for stored, path in self._files if any(stored is df for df in frames)])

    def _delete(self, paths: list[str]) -> None:
        for path in paths:
            Fs(self.spark, path).delete(path)
        self._files = [f for f in self._files if f[1] not in paths]

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held.clear()
        self._delete([path for _, path in self._files])
