"""Publish and consume JSON messages through a Kafka topic or a folder of JSON Lines files.

Both publish a ``value`` column, without keys, and both are read as ``msg_offset, sent_at, value``.
"""

import logging
import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    decode,
    encode,
    lit,
    posexplode,
    regexp_extract,
    replace,
    shiftrightunsigned,
    split,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from textkin import storage

log = logging.getLogger(__name__)

_MAX_KAFKA_PARTITIONS = 10_000

_MAX_LINES_PER_FILE = 10_000
_MAX_FILES_PER_BATCH = 10_000_000

# Batch directories are named <batch number>-<timestamp>-<max files written by one task>.
_BATCH_DIR_PATTERN = r"(\d{6,8})-(\d{1,15})-(\d{1,8})"
_PART_FILE_PATTERN = r"part-(\d{5,8})-[0-9a-f-]{36}-c(\d{3,8})\.txt"

_MAX_ERROR_CHARS = 500


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``msg_offset, sent_at, value``.

    Offsets are unique across the topic but ordered only within a partition, so topic-wide
    last-write-wins semantics hold only for a single-partition topic.
    """
    offset = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(
        offset.alias("msg_offset"), col("timestamp").alias("sent_at"), "value"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = "documents"
    starting_offsets: str = "latest"

    def publish(self, messages: DataFrame) -> None:
        """Send each ``value`` to the topic."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("value").write.format("kafka").options(**options).save()

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records. A restarted consumer resumes where it stopped."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by JSON Lines files: one numbered subfolder per batch, plus external files.

    ``bookmark`` is the path of a small per-consumer file that stores the starting position. If it
    is set, consumption starts at the latest offset as of the first ``follow`` call. Otherwise it
    starts at the earliest offset.
    """

    path: str
    bookmark: str | None = None

    def publish(self, messages: DataFrame) -> None:
        """Write each ``value`` as one line of a new batch, preserving row order.

        The batch is committed atomically. Line breaks are replaced with tabs, which JSON allows in
        exactly the same positions.
        """
        spark = messages.sparkSession
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        line = col("value").cast("string")
        for line_break in "\r\n":
            line = replace(line, lit(line_break), lit("\t"))
        messages.select(line).write.option(
            "maxRecordsPerFile", _MAX_LINES_PER_FILE
        ).text(staging_path)

        parts = _parse_numeric_groups(
            _PART_FILE_PATTERN, storage.list_child_names(spark, staging_path)
        )
        num_tasks, stride = (
            1 + max((part[i] for part in parts), default=0) for i in (0, 1)
        )
        if num_tasks * stride > _MAX_FILES_PER_BATCH:
            raise ValueError(
                "too many messages for one delivery; publish them in portions"
            )
        batch_no, last_sent_ms = self._next_delivery(spark)
        sent_ms = max(last_sent_ms, storage.modified_at(spark, staging_path))
        storage.move(
            spark, staging_path, f"{self.path}/{batch_no:06d}-{sent_ms}-{stride}"
        )

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream all lines, each with a unique offset and a ``version`` for ordering.

        Offsets of published lines are ordered by batch, task, file and line. For files from
        external producers, offsets start at a negative hash of the path, and the modification time
        orders them relative to the batches. These files must appear atomically, e.g. by a rename.
        """
        storage.make_folder(spark, self.path)
        files = spark.readStream.text(
            self.path, wholetext=True, recursiveFileLookup=True
        )
        path = col("_metadata.file_path")
        batch_no, sent_ms, stride, task_no, file_no = (
            regexp_extract(
                path, f"/{_BATCH_DIR_PATTERN}/{_PART_FILE_PATTERN}$", group
            ).try_cast("long")
            for group in range(1, 6)
        )
        published_offset = (
            batch_no * _MAX_FILES_PER_BATCH + task_no * stride + file_no
        ) * _MAX_LINES_PER_FILE
        external_offset = shiftrightunsigned(xxhash64(path), 2) - (2**63 - 1)
        sent_ms = coalesce(sent_ms, unix_millis("_metadata.file_modification_time"))
        if self.bookmark:
            start_batch_no, start_ms = self._subscription(spark)
            files = files.filter(
                coalesce(batch_no >= start_batch_no, sent_ms >= start_ms)
            )
        # Latin-1 maps each byte to one character, so splitting preserves invalid UTF-8 bytes.
        lines = split(decode(col("value").cast("binary"), "ISO-8859-1"), "\n")
        offset = col("first_offset") + col("line_no")
        return (
            files.select(
                coalesce(published_offset, external_offset).alias("first_offset"),
                sent_ms.alias("sent"),
                posexplode(lines).alias("line_no", "line"),
            )
            .filter(col("line") != "")
            .select(
                offset.alias("msg_offset"),
                timestamp_millis("sent").alias("sent_at"),
                encode("line", "ISO-8859-1").alias("value"),
                array("sent", offset).alias("version"),
            )
        )

    def _next_delivery(self, spark: SparkSession) -> tuple[int, int]:
        """Return the next batch number and the timestamp of the last batch."""
        batches = _parse_numeric_groups(
            _BATCH_DIR_PATTERN, storage.list_child_names(spark, self.path)
        )
        last_batch_no, last_sent_ms, _ = max(batches, default=(-1, 0, 0))
        return last_batch_no + 1, last_sent_ms

    def _subscription(self, spark: SparkSession) -> tuple[int, int]:
        """Return the consumer's starting batch and timestamp, creating the bookmark if needed."""
        if not storage.exists(spark, self.bookmark):
            storage.write_text_file(
                spark, self.bookmark, str(self._next_delivery(spark)[0])
            )
        start_batch_no = int(storage.read_text_file(spark, self.bookmark))
        return start_batch_no, storage.modified_at(spark, self.bookmark)


Topic = KafkaTopic | FolderTopic


def _parse_numeric_groups(pattern: str, names: list[str]) -> list[tuple[int, ...]]:
    matches = (re.fullmatch(pattern, name) for name in names)
    return [tuple(map(int, match.groups())) for match in matches if match]


def open_topic(
    address: str, start: str | None = None, consumer_folder: str | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port/name``, or a folder topic for other addresses.

    ``start`` is ``earliest`` or ``latest``; it defaults to ``latest`` for Kafka and ``earliest``
    for a folder. A folder topic that starts at ``latest`` keeps its bookmark in
    ``consumer_folder``.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(
            address, f"{consumer_folder}/bookmark" if start == "latest" else None
        )
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        servers, name or KafkaTopic.name, start or KafkaTopic.starting_offsets
    )


def try_publish(topic: Topic, messages: DataFrame) -> str | None:
    """Publish messages, returning the error message on failure or ``None`` on success."""
    try:
        topic.publish(messages)
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.error("could not publish to %s: %s", topic, error)
        return " ".join(str(error).split())[:_MAX_ERROR_CHARS]
    return None
