"""Parse, validate and count document stream records: ``msg_offset, sent_at, value``.

These transformations use no joins, so they work on both batch and streaming DataFrames.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    inline,
    length,
    lit,
    when,
)

from textkin.functions.formats import HOUR, floor_time, name_stamp, utc_date
from textkin.functions.names import TXT_EXTENSION
from textkin.functions.strict_json import read_message
from textkin.functions.text import strip
from textkin.operators.documents import drop_blank_texts


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Drop redelivered messages. With no watermark, a stream keeps every offset in state."""
    return records.dropDuplicates(["msg_offset"])


def get_latest_date(records: DataFrame) -> date | None:
    """Return the UTC date of the latest record in a batch."""
    return records.agg(utc_date(F.max("sent_at"))).first()[0]


def parse_messages(records: DataFrame) -> DataFrame:
    """Add ``status``, plus the unmodified ``doc_id`` and ``text`` for ``ok`` records.

    The status is ``malformed`` if the payload is not a single UTF-8 JSON object, and ``no_text`` if
    the object has no string ``text`` field.
    """
    parsed = records.select("*", inline(array(read_message(col("value")))))
    has_text = col("text").isNotNull()
    status = (
        when(has_text, "ok").when(col("is_object"), "no_text").otherwise("malformed")
    )
    return parsed.select(
        *records.columns,
        status.alias("status"),
        when(has_text, col("doc_id")).alias("doc_id"),
        "text",
    )


def accept_messages(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``msg_offset, sent_at, doc_id, filename, text, id_generated`` for valid messages.

    Text is stripped and blank messages are dropped. A missing ID is generated from the message's
    timestamp and offset, so it is stable across redeliveries. ``extra_cols`` pass through unchanged.
    """
    id_generated = col("doc_id").isNull() | (col("doc_id") == "")
    fallback_id = format_string("doc_%s_%s", name_stamp(col("sent_at")), "msg_offset")
    doc_id = when(id_generated, fallback_id).otherwise(col("doc_id"))
    return drop_blank_texts(parsed).select(
        "msg_offset",
        "sent_at",
        doc_id.alias("doc_id"),
        concat(doc_id, lit(TXT_EXTENSION)).alias("filename"),
        "text",
        id_generated.alias("id_generated"),
        *extra_cols,
    )


def outcomes(parsed: DataFrame) -> DataFrame:
    """Classify each message, returning ``msg_offset, sent_at, outcome, chars`` without the text."""
    with_length = parsed.withColumn("chars", length(strip("text")))
    outcome = when(col("chars") > 0, "accepted").when(col("chars") == 0, "blank")
    return with_length.select(
        "msg_offset",
        "sent_at",
        outcome.otherwise(col("status")).alias("outcome"),
        "chars",
    )


def count_outcomes(df: DataFrame, *group_keys: Column) -> DataFrame:
    """Count ``messages, malformed, no_text, blank, accepted, chars`` overall or per group."""
    outcome_names = ("malformed", "no_text", "blank", "accepted")
    return df.groupBy(*group_keys).agg(
        count("*").alias("messages"),
        *(count_if(col("outcome") == name).alias(name) for name in outcome_names),
        coalesce(F.sum("chars"), lit(0)).alias("chars"),
    )


def count_hourly_outcomes(records: DataFrame) -> DataFrame:
    """Count outcomes per ``hour_start``, the UTC hour in which the messages were sent."""
    hour_start = floor_time(col("sent_at"), HOUR).alias("hour_start")
    return count_outcomes(
        deduplicate_messages(outcomes(parse_messages(records))), hour_start
    )
