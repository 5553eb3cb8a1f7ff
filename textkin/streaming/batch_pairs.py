"""Consumers that find loosely similar documents within each micro-batch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from textkin import storage
from textkin.functions.formats import utc_date
from textkin.operators import messages, word_sets
from textkin.operators.results import score_order, with_report_lines
from textkin.session import run_concurrently
from textkin.settings import WordSetSettings
from textkin.sources.batch_log import BatchLog
from textkin.sources.pair_csv import PAIRS_FILE, write_pairs
from textkin.streaming.consumer import BatchConsumer

STREAM_WORD_SETS = WordSetSettings(tables=3)

LINES_FILE = "pairs.txt"

# Pairs may far outnumber a batch's messages, so they are sorted in partitions that fit in memory.
PAIRS_PER_TASK = 250_000

_SCORE_SEPARATOR = ": "
_PAIR_COLUMNS = ["offset1", "offset2", "doc1", "doc2", "similarity"]
_SCHEMA = "batch_date date, offset1 long, offset2 long, doc1 string, doc2 string, similarity double"


class BatchMatcher(BatchConsumer):
    """Appends each batch's similar pairs to the ``pairs`` table, by descending similarity.

    Pairs never span batches, and redelivered messages are dropped. ``batch_date`` is the UTC
    date of the batch's latest message.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: WordSetSettings = STREAM_WORD_SETS,
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.pairs = BatchLog(spark, f"{folder}/pairs", _SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = messages.accept_messages(messages.parse_messages(stream_df))
        return messages.deduplicate_messages(
            accepted_df.select("msg_offset", "sent_at", "doc_id", "text")
        )

    def handle(self, batch_name: str, batch_df: DataFrame) -> None:
        doc_count, batch_date = batch_df.agg(
            count("*"), utc_date(F.max("sent_at"))
        ).first()
        if doc_count < 2:
            return
        pairs_df = word_sets.find_similar_parts(batch_df, "msg_offset", self.settings)
        pairs_df = pairs_df.withColumnsRenamed(
            {"position1": "offset1", "position2": "offset2"}
        )
        pairs_df = storage.stored(
            pairs_df.select(lit(batch_date).alias("batch_date"), *_PAIR_COLUMNS)
        )
        if num_partitions := math.ceil(pairs_df.count() / PAIRS_PER_TASK):
            sort_cols = score_order(descending=True)
            self.keep(
                batch_name,
                pairs_df.repartitionByRange(
                    num_partitions, *sort_cols
                ).sortWithinPartitions(*sort_cols),
            )

    def keep(self, batch_name: str, pairs_df: DataFrame) -> None:
        """Write a batch's sorted pairs. Only called for batches with at least one pair."""
        self.pairs.append(batch_name, pairs_df)

    def result(self) -> DataFrame:
        """Return ``batch_date, offset1, offset2, doc1, doc2, similarity`` for all batches."""
        return self.pairs.read().drop("batch_no")


class LatestResultsPublisher(BatchMatcher):
    """A ``BatchMatcher`` that also publishes the latest batch containing pairs.

    The output files are ``pairs.csv`` and ``pairs.txt``. A restart reprocesses at most the last
    batch, so older results are never republished.
    """

    def keep(self, batch_name: str, pairs_df: DataFrame) -> None:
        pairs_df = pairs_df.persist()
        lines_df = with_report_lines(pairs_df, _SCORE_SEPARATOR).select("line")
        try:
            self.pairs.append(batch_name, pairs_df)
            run_concurrently(
                self.spark,
                lambda: write_pairs(pairs_df, f"{self.folder}/{PAIRS_FILE}"),
                lambda: storage.overwrite(
                    lines_df, f"{self.folder}/{LINES_FILE}", "text"
                ),
            )
        finally:
            pairs_df.unpersist()

    def result(self) -> DataFrame:
        """Return the published pairs, each with its report ``line``."""
        latest_df = self.pairs.read(self.pairs.live()[-1:])
        return with_report_lines(latest_df.drop("batch_no"), _SCORE_SEPARATOR)
