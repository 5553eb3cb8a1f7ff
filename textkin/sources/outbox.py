"""Track the publish status of uploaded documents so that unsent messages can be retried."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from textkin.operators import skew, uploads
from textkin.sources.batch_log import BatchLog
from textkin.sources.topics import Topic, try_publish
from textkin.storage import stored

_ITEM_KEYS = ["request_id", "item_no"]
_STATE_COLUMNS = ["filename", "version", "streamed", "publish_error", "outcome"]
_SCHEMA = (
    "request_id long, item_no int, filename string, version array<long>, "
    "streamed boolean, publish_error string, outcome string, value string"
)


class Outbox:
    """An outbox that records each message before publishing it, for at-least-once delivery.

    An item's ``outcome`` is ``skipped`` if it was never saved and ``sent`` if it was published.
    Otherwise it stays ``unsent`` until it is ``resent`` or marked ``superseded`` by a later upload
    with the same filename.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = BatchLog(spark, path, _SCHEMA)

    def send(self, items: DataFrame, topic: Topic) -> str | None:
        """Publish validated items that are not yet in the outbox; return the error, if any."""
        seen_keys = skew.semi_join(self.log.read(), items.select("request_id")).select(
            *_ITEM_KEYS
        )
        items = items.filter("status != 'rejected'").join(
            seen_keys, _ITEM_KEYS, "left_anti"
        )
        recorded = self._record(
            items.select(*_ITEM_KEYS, "filename", uploads.version(), uploads.message()),
            streamed=lit(False),
            outcome=when(col("filename").isNotNull(), "unsent").otherwise("skipped"),
        )
        unsent = recorded.filter("outcome = 'unsent'")
        error = try_publish(topic, unsent.orderBy("version"))
        if error:
            self._record(unsent.drop("value"), publish_error=lit(error))
        else:
            self._record(unsent.drop("value"), streamed=lit(True), outcome=lit("sent"))
        return error

    def resend(self, topic: Topic) -> str | None:
        """Retry unsent items not superseded by a later upload; return the error, if any."""
        unsent = stored(self._states().filter("outcome = 'unsent'"))
        if unsent.isEmpty():
            return None
        file_history = skew.semi_join(self.log.read(), unsent.select("filename"))
        latest_messages = (
            file_history.filter("value IS NOT NULL")
            .groupBy("filename")
            .agg(
                F.max("version").alias("version"),
                max_by("value", "version").alias("value"),
            )
        )
        retry_candidates = stored(
            unsent.join(latest_messages, ["filename", "version"], "left")
        )
        error = try_publish(
            topic, retry_candidates.filter("value IS NOT NULL").orderBy("version")
        )
        if not error:
            outcome = when(col("value").isNull(), "superseded").otherwise("resent")
            self._record(retry_candidates.withColumn("outcome", outcome).drop("value"))
        return error

    def outcomes(self) -> DataFrame:
        """Return ``request_id, item_no, filename, streamed, publish_error, outcome`` per item.

        ``streamed`` and ``publish_error`` describe the first publish attempt.
        """
        return self._states().drop("version")

    def _states(self) -> DataFrame:
        latest = max_by(struct(*_STATE_COLUMNS), "batch_no").alias("state")
        return (
            self.log.read()
            .groupBy(*_ITEM_KEYS)
            .agg(latest)
            .select(*_ITEM_KEYS, "state.*")
        )

    def _record(self, df: DataFrame, **column_updates) -> DataFrame:
        return self.log.append(uuid.uuid4().hex, df.withColumns(column_updates))
