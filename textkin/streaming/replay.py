"""Replay recorded tables through a consumer, for backfills and restart testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    least,
    lit,
    percentile_approx,
    row_number,
    unix_date,
)

from textkin import storage
from textkin.functions.formats import utc_date
from textkin.operators.messages import deduplicate_messages
from textkin.session import run_concurrently
from textkin.settings import require_positive
from textkin.sources.topics import Topic
from textkin.streaming.consumer import Consumer


def batch_by_day(timestamp_col: str) -> Column:
    """Return a batch ID column that assigns one batch per UTC date."""
    return unix_date(utc_date(col(timestamp_col)))


def batch_evenly(rows: DataFrame, order_col: Column, portions: int = 3) -> Column:
    """Assign rows to ``portions`` batches of roughly equal size by a numeric ``order_col``."""
    require_positive(portions=portions)
    quantiles = [i / portions for i in range(1, portions + 1)]
    upper_bounds = rows.agg(percentile_approx(order_col, quantiles)).first()[0] or []
    return sum(((order_col > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))


def defer_duplicates(batch_id_col: Column, key: str, last: int) -> Column:
    """Defer each key's duplicates to the next batch, capping the batch ID at ``last``."""
    is_duplicate = row_number().over(Window.partitionBy(key).orderBy(key)) > 1
    return least(batch_id_col + is_duplicate.cast("int"), lit(last))


class _ReplaySource:
    """Stages rows in one folder per batch and feeds them to an initially empty file stream."""

    def __init__(self, rows: DataFrame, batch_id_col: Column) -> None:
        self.spark = rows.sparkSession
        self.schema = rows.schema
        folder = storage.create_temp_folder(self.spark, "replay")
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        batched_df = rows.withColumn("delivery", batch_id_col)
        batched_df.write.parquet(
            self._waiting, partitionBy="delivery", **storage.FOR_TEXTS
        )
        names = storage.list_child_names(self.spark, self._waiting)
        self.deliveries = sorted(
            int(name.partition("=")[2]) for name in names if "=" in name
        )

    def stream(self) -> DataFrame:
        storage.make_folder(self.spark, self._inbox)
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self._inbox, recursiveFileLookup=True)

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self._waiting}/delivery={batch_id}"
        )

    def deliver(self, batch_id: int) -> None:
        if batch_id in self.deliveries:
            partition_dir = f"delivery={batch_id}"
            storage.move(
                self.spark,
                f"{self._waiting}/{partition_dir}",
                f"{self._inbox}/{partition_dir}",
            )


def _choose_state_partitions(rows: DataFrame) -> int | None:
    """Return one partition per core for small inputs, where more only add overhead, else None."""
    return (
        None
        if storage.is_large(rows)
        else rows.sparkSession.sparkContext.defaultParallelism
    )


def replay(rows: DataFrame, batch_id_col: Column, consumer: Consumer) -> DataFrame:
    """Stream the rows in ascending ``batch_id_col`` order and return the consumer's result.

    Each batch ID becomes exactly one micro-batch, regardless of its file count: the consumer starts
    once all the files are in place, stops after processing them, and restarts for the next batch.
    """
    return replay_tables([(rows, batch_id_col)], lambda stream_df: stream_df, consumer)


def replay_tables(
    tables: Sequence[tuple[DataFrame, Column]],
    combine: Callable[..., DataFrame],
    consumer: Consumer,
) -> DataFrame:
    """Replay several tables as in ``replay``, merging their streams into one with ``combine``."""
    staging_tasks = (partial(_ReplaySource, *table) for table in tables)
    sources = run_concurrently(tables[0][0].sparkSession, *staging_tasks)
    stream_df = combine(*(source.stream() for source in sources))
    for batch_id in sorted(
        {staged_id for source in sources for staged_id in source.deliveries}
    ):
        for source in sources:
            source.deliver(batch_id)
        consumer.start(
            stream_df, state_partitions=_choose_state_partitions(tables[0][0])
        ).awaitTermination()
    return consumer.result()


def replay_live(
    messages_df: DataFrame,
    batch_id_col: Column,
    topic: Topic,
    consumer: Consumer,
    every: str,
) -> DataFrame:
    """Publish recorded messages to a topic that a consumer reads on a processing-time trigger."""
    source = _ReplaySource(messages_df, batch_id_col)
    query = consumer.start(
        topic.follow(consumer.spark), every, _choose_state_partitions(messages_df)
    )
    try:
        for batch_id in source.deliveries:
            topic.publish(
                deduplicate_messages(source.read(batch_id)).orderBy("msg_offset")
            )
            query.processAllAvailable()
    finally:
        query.stop()
    return consumer.result()
