"""An append-only Parquet table with one folder per named batch.

A batch is committed once its marker exists, and appends are idempotent for recent batch names. A
job or stream can therefore stop at any point and retry its last batch without losing or duplicating
rows, and readers never see a partial batch. Old commit markers move to an archive that writers do
not list. Only one writer at a time is supported.
"""

import re
from collections.abc import Iterator
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from textkin import storage
from textkin.operators import skew

# Number of commit markers retained before archiving, and of batches per archive partition.
RECENT_MARKERS = 256

_SNAPSHOT = "snapshot"


class Batch(NamedTuple):
    """A committed batch, identified by its sequence number and writer-assigned name.

    A snapshot takes the number of the last batch it covers and encodes the first one's in its name.
    """

    number: int
    name: str

    @property
    def folder(self) -> str:
        return f"{self.number:09d}-{self.name}"

    @property
    def is_snapshot(self) -> bool:
        return self.name.partition(".")[0] == _SNAPSHOT

    @property
    def first(self) -> int:
        return (
            int(self.name.partition(".")[2] or 0) if self.is_snapshot else self.number
        )

    @property
    def order(self) -> tuple:
        return self.number, self.is_snapshot, -self.first


class BatchLog:
    """A fixed-schema log that tags each row with the ``batch_no`` it was written in."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, batch_no long"
        self._markers = f"{path}/_written"

    def names(self) -> list[str]:
        """Return the names of recently appended batches, oldest first."""
        return [
            batch.name for batch in self._listed(self._markers) if not batch.is_snapshot
        ]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write a batch unless a recent one has the same name, and return the stored rows."""
        if name == _SNAPSHOT or not re.fullmatch(r"[\w-]+", name):
            raise ValueError(f"{name!r} cannot name a batch")
        recent = self._listed(self._markers)
        if existing := [batch for batch in recent if batch.name == name]:
            return self.read(existing)
        batch = Batch(recent[-1].number + 1 if recent else 0, name)
        self._write(batch, df)
        for old_batch in recent[:-RECENT_MARKERS]:
            archive = self._archive(old_batch.number // RECENT_MARKERS)
            storage.make_folder(self.spark, archive)
            storage.move(
                self.spark,
                f"{self._markers}/{old_batch.folder}",
                f"{archive}/{old_batch.folder}",
            )
        return self.read([batch])

    def snapshot(self, df: DataFrame, batches: list[Batch] | None = None) -> None:
        """Write a snapshot that supersedes the latest live ``batches`` (all of them by default).

        Subsequent reads skip the superseded batch folders.
        """
        batches = self.live() if batches is None else batches
        if len(batches) > 1:
            self._write(
                Batch(batches[-1].number, f"{_SNAPSHOT}.{batches[0].first}"), df
            )

    def worth_folding(self, max_batches: int) -> list[Batch]:
        """Select the latest batches to compact if more than ``max_batches`` are live.

        A batch is skipped while it is larger than all later ones combined. Each row is therefore
        rewritten only O(log n) times, and a small change never rewrites a large table.
        """
        live_batches = self.live()
        if len(live_batches) <= max(max_batches, 1):
            return []
        sizes = [
            storage.get_size_bytes(self.spark, f"{self.path}/{batch.folder}")
            for batch in live_batches
        ]
        start = 0
        while start < len(live_batches) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return live_batches[start:]

    def batch(self, name: str) -> DataFrame:
        """Read a recent batch by name."""
        return self.read(
            [batch for batch in self._listed(self._markers) if batch.name == name]
        )

    def history(self) -> Iterator[Batch]:
        """Yield all batches and snapshots, newest first, listing archive partitions lazily."""
        recent = self._listed(self._markers)
        yield from reversed(recent)
        for partition in (
            range(recent[0].number // RECENT_MARKERS, -1, -1) if recent else ()
        ):
            archived = self._listed(self._archive(partition))
            yield from (
                batch for batch in reversed(archived) if batch.order < recent[0].order
            )

    def live(self, before: str | None = None) -> list[Batch]:
        """Return the batches not superseded by a snapshot, oldest first.

        If ``before`` names a recent batch, use the state of the log just before it was committed.
        """
        history = self.history()
        if before is not None and before in self.names():
            history = dropwhile(lambda batch: batch.name != before, history)
            next(history)
        live_batches: list[Batch] = []
        for batch in history:
            if not live_batches or batch.number < live_batches[-1].first:
                live_batches.append(batch)
                if batch.first == 0:
                    break
        return live_batches[::-1]

    def read(self, batches: list[Batch] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all live batches."""
        batches = self.live() if batches is None else batches
        if not batches:
            return storage.create_empty_table(self.spark, self._schema)
        folders = [f"{self.path}/{batch.folder}" for batch in batches]
        return self.spark.read.schema(self._schema).parquet(*folders)

    def latest(self, key: str, batches: list[Batch] | None = None) -> DataFrame:
        """Like ``read``, but return only the latest row for each key."""
        batches = self.live() if batches is None else batches
        return self.unreplaced(self.read(batches), key, batches)

    def latest_in_place(self, key: str) -> DataFrame:
        """Like ``latest``, but optimized for wide rows.

        For a large table, a Bloom filter limits the shuffle to rows that may be superseded.
        """
        batches = self.live()
        broadcast_threshold = skew.get_broadcast_threshold(self.spark)
        if (
            len(batches) < 2
            or storage.get_size_bytes(self.spark, self.path) < broadcast_threshold
        ):
            return self.latest(key, batches)
        df = self.read(batches)
        version_expr = f"struct({key}, batch_no)"
        superseded = df.select(key, "batch_no").join(
            *self._replacements(key, batches), "left_semi"
        )
        superseded = storage.checkpoint(superseded)
        current, maybe_superseded = skew.split_by_bloom_filter(
            df, version_expr, superseded.selectExpr(version_expr)
        )
        false_positives = maybe_superseded.join(
            superseded.hint("merge"), superseded.columns, "left_anti"
        )
        return current.unionByName(false_positives)

    def unreplaced(
        self, df: DataFrame, key: str, batches: list[Batch] | None = None
    ) -> DataFrame:
        """Drop rows whose key appears in a later batch. ``df`` must come from ``batches``."""
        return df.join(*self._replacements(key, batches), "left_anti")

    def _replacements(
        self, key: str, batches: list[Batch] | None
    ) -> tuple[DataFrame, Column]:
        batches = self.live() if batches is None else batches
        later_writes = self.read(batches[1:]).selectExpr(
            f"{key} AS written_key", "batch_no AS written_in"
        )
        return later_writes, expr(f"{key} = written_key AND batch_no < written_in")

    def _archive(self, partition: int) -> str:
        return f"{self.path}/_archived/{partition}"

    def _listed(self, folder: str) -> list[Batch]:
        markers = (
            name.split("-", 1) for name in storage.list_child_names(self.spark, folder)
        )
        batches = (Batch(int(number), name) for number, name in markers)
        return sorted(batches, key=lambda batch: batch.order)

    def _write(self, batch: Batch, df: DataFrame) -> None:
        batch_df = df.withColumn("batch_no", lit(batch.number).cast("long"))
        storage.overwrite(
            batch_df, f"{self.path}/{batch.folder}", "parquet", **storage.FOR_TEXTS
        )
        storage.make_folder(self.spark, f"{self._markers}/{batch.folder}")
