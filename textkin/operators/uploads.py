"""Validate upload requests, and build their responses and the messages for saved documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from textkin.functions.formats import iso_stamp, name_stamp
from textkin.functions.names import TXT_EXTENSION, clean_filename, strip_txt_extension
from textkin.functions.strict_json import parse_upload
from textkin.functions.text import strip
from textkin.functions.versions import timestamped_version
from textkin.operators.skew import evaluate_once


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate ``request_id, received_at, payload`` requests, returning one row per document.

    ``status`` is ``saved``, ``skipped`` for a blank batch item, or ``rejected`` for a blank single
    upload or an empty batch; ``reason`` gives the cause. Saved rows include the stripped ``text``
    and a sanitized ``filename``. If ``given_name`` is unusable, a filename is derived from the
    request alone, so reruns are deterministic.
    """
    parsed = requests.withColumn("body", evaluate_once(parse_upload(col("payload"))))
    items = parsed.select(
        "request_id",
        "received_at",
        "body.is_batch",
        posexplode_outer("body.items").alias("at", "item"),
    ).withColumns(
        {
            "item_no": coalesce("at", lit(0)),
            "text": nullif(strip("item.text"), lit("")),
            "own_name": clean_filename(col("item.filename")),
        }
    )
    has_text = col("text").isNotNull()
    has_item = col("at").isNotNull()
    status = when(has_text, "saved").when(col("is_batch") & has_item, "skipped")
    generated_name = format_string(
        "api_%s_%d_%d" + TXT_EXTENSION,
        name_stamp(col("received_at")),
        "request_id",
        "item_no",
    )
    return items.select(
        "request_id",
        "item_no",
        "received_at",
        when(col("is_batch"), "batch").otherwise("single").alias("upload_mode"),
        status.otherwise("rejected").alias("status"),
        when(~has_item, "bad_documents").when(~has_text, "empty_text").alias("reason"),
        col("item.filename").alias("given_name"),
        when(has_text, coalesce("own_name", generated_name)).alias("filename"),
        when(has_text, col("own_name").isNull()).alias("name_generated"),
        "text",
    )


def saved(items: DataFrame) -> DataFrame:
    """Return the items that passed validation and should be stored."""
    return items.filter(col("status") == "saved")


def refused(items: DataFrame) -> DataFrame:
    """Return the items that were skipped or rejected, with the reason."""
    return items.filter(col("status") != "saved").drop(
        "filename", "name_generated", "text"
    )


def version() -> Column:
    """Return a version that orders uploads of a filename by time, request id and item number."""
    return timestamped_version("upload", "received_at", "request_id", "item_no")


def build_responses(items: DataFrame) -> DataFrame:
    """Build one response per request.

    Returns ``request_id, status_code, error, item_count, saved_count, skipped_count``.
    """
    status = col("status")
    error = F.max(when(status == "rejected", col("reason")))
    return items.groupBy("request_id").agg(
        when(error.isNull(), 200).otherwise(400).alias("status_code"),
        error.alias("error"),
        count_if(status != "rejected").alias("item_count"),
        count_if(status == "saved").alias("saved_count"),
        count_if(status == "skipped").alias("skipped_count"),
    )


def message() -> Column:
    """Return a ``value`` column with the JSON message for a saved item, or null otherwise."""
    doc_id = strip_txt_extension(col("filename")).alias("doc_id")
    body = struct(
        doc_id, "filename", "text", iso_stamp(col("received_at")).alias("timestamp")
    )
    return when(col("status") == "saved", to_json(body)).alias("value")


def build_messages(items: DataFrame) -> DataFrame:
    """Return the saved items with their ``doc_id``, timestamp (``stamp``) and JSON ``value``."""
    doc_id = strip_txt_extension(col("filename"))
    timestamp = iso_stamp(col("received_at"))
    return saved(items).select(
        "*", doc_id.alias("doc_id"), timestamp.alias("stamp"), message()
    )
