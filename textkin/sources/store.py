"""A document store holding the current text per filename. Filenames are keys, never paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    max_by,
    struct,
)

from textkin.operators import skew
from textkin.sources.batch_log import BatchLog
from textkin.storage import checkpoint

# A version is an array of numbers, compared lexicographically within a clock such as log offsets
# or wall-clock time. Each row stores the latest version per clock and the clock that set its text.
_SCHEMA = (
    "filename string, text string, clock string, versions map<string, array<long>>"
)


class DocumentStore:
    """An incremental store that writes only changed documents and never shuffles the rest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = BatchLog(spark, path, _SCHEMA)

    def exists(self) -> bool:
        """Return whether anything has been written to this store."""
        return bool(self.log.names())

    def seed(self, corpus: DataFrame) -> "DocumentStore":
        """Initialize the store from ``filename, text`` rows. No-op if it already exists."""
        if not self.exists():
            self._append("seed", corpus.select("filename", "text"))
        return self

    def current(self) -> DataFrame:
        """Return a snapshot of ``filename, text, clock, version``, unaffected by later writes."""
        latest = self.log.latest_in_place("filename")
        return latest.selectExpr(
            "filename", "text", "clock", "versions[clock] AS version"
        )

    def named(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Look up documents by ``filename``, with their current columns in a ``stored`` struct."""
        history = skew.semi_join(self.log.read(), documents.select("filename"))
        latest = max_by(struct(*columns), "batch_no")
        return history.groupBy("filename").agg(latest.alias("stored"))

    def upsert(
        self, batch_name: str, updates: DataFrame, clock: str = "time"
    ) -> DataFrame:
        """Upsert the latest ``filename, text, version`` rows and return those that were written.

        Within a clock the highest version wins, so updates can be batched arbitrarily, arrive out
        of order or be replayed. Versions from different clocks are not comparable: an update that
        is newer on its own clock always overwrites the stored text.
        """
        latest_updates = updates.groupBy("filename").agg(
            max_by("text", "version").alias("text"), F.max("version").alias("version")
        )
        stored_versions = coalesce("stored.versions", create_map())
        other_clocks = map_filter(stored_versions, lambda key, _: key != clock)
        versions = map_concat(other_clocks, create_map(lit(clock), "version")).alias(
            "versions"
        )
        return self._append(
            batch_name,
            latest_updates.join(self.named(updates, "versions"), "filename", "left")
            .filter(
                stored_versions[clock].isNull()
                | (stored_versions[clock] < col("version"))
            )
            .select("filename", "text", lit(clock).alias("clock"), versions),
        )

    def replace(self, batch_name: str, documents: DataFrame) -> DataFrame:
        """Upsert ``filename, text`` rows regardless of version and return those that changed.

        Filenames must be unique in the input.
        """
        documents = documents.select("filename", "text")
        existing = self.named(documents, "text", "versions")
        if not skew.is_scan_balanced(documents):
            return self._append(
                batch_name, _find_changed_documents(documents, existing)
            )
        # Rows with new filenames need no comparison, so they are written without a shuffle.
        existing = checkpoint(existing)
        new, maybe_existing = skew.split_by_bloom_filter(
            documents, "filename", existing.select("filename")
        )
        changed = _find_changed_documents(maybe_existing, existing.hint("merge"))
        return self._append(
            batch_name, changed.unionByName(new.filter("text IS NOT NULL"), True)
        )

    def tidy(self, max_batches: int = 100) -> None:
        """Compact small, recent batches into one if the store has more than ``max_batches``."""
        if batches := self.log.worth_folding(max_batches):
            self.log.snapshot(
                _sort_within_partitions(self.log.latest("filename", batches)), batches
            )

    def compact(self) -> None:
        """Rewrite the whole store as one batch."""
        self.log.snapshot(_sort_within_partitions(self.log.latest("filename")))

    def _append(self, batch_name: str, df: DataFrame) -> DataFrame:
        return self.log.append(batch_name, _sort_within_partitions(df))


def _find_changed_documents(documents: DataFrame, existing: DataFrame) -> DataFrame:
    return (
        documents.join(existing, "filename", "left")
        .filter(~col("text").eqNullSafe(col("stored.text")))
        .select("filename", "text", "stored.versions")
    )


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    """Sort each partition by filename so lookups can skip data using Parquet statistics."""
    return df.sortWithinPartitions("filename")
