"""Sessionize messages across all documents into bursts separated by an inactivity gap.

There is no grouping key, so a session window would put the whole stream in one task. Instead, time
is bucketed into slots as long as the gap. A slot never contains two bursts and a day has a fixed
number of slots, so the data to sort is bounded by the time range rather than the message volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from textkin.functions.formats import SECOND, floor_time
from textkin.operators import skew
from textkin.storage import checkpoint

BURST_GAP_MICROS = 2 * SECOND

ACTIVITY_SCHEMA = "slot timestamp, doc_id string, first_at timestamp, last_at timestamp, messages long"

_SLOTS_PER_PARTITION = 43_200


def aggregate_slot_activity(
    messages: DataFrame, gap_micros: int = BURST_GAP_MICROS
) -> DataFrame:
    """Aggregate ``sent_at, doc_id`` messages to one row per slot and document.

    Results for separate parts of a stream can be combined with a plain union.
    """
    return messages.groupBy(
        floor_time(col("sent_at"), gap_micros).alias("slot"), "doc_id"
    ).agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        count("*").alias("messages"),
    )


def _assign_bursts(activity: DataFrame, gap_micros: int) -> DataFrame:
    """Return ``slot, burst``, where each burst is identified by its first slot."""
    slots = activity.groupBy("slot").agg(
        unix_micros(F.min("first_at")).alias("first"),
        unix_micros(F.max("last_at")).alias("last"),
    )
    previous_slots = slots.select(
        timestamp_micros(unix_micros("slot") + gap_micros).alias("slot"),
        col("last").alias("previous"),
    )
    is_burst_start = coalesce(col("first") - col("previous") >= gap_micros, lit(True))
    labelled_slots = checkpoint(
        slots.join(previous_slots, "slot", "left")
        .withColumn(
            "stretch", floor_time(col("slot"), gap_micros * _SLOTS_PER_PARTITION)
        )
        .select(
            "slot",
            "stretch",
            F.max(when(is_burst_start, col("slot")))
            .over(Window.partitionBy("stretch").orderBy("slot"))
            .alias("burst"),
        )
    )
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_bursts = labelled_slots.groupBy("stretch").agg(
        F.max(F.max("burst")).over(preceding_window).alias("carried")
    )
    return labelled_slots.join(carryover_bursts, "stretch").select(
        "slot", coalesce("burst", "carried").alias("burst")
    )


def merge_bursts(activity: DataFrame, gap_micros: int = BURST_GAP_MICROS) -> DataFrame:
    """Aggregate slot activity to ``first_at, last_at, flush_at, messages, documents`` per burst."""
    return (
        skew.lookup(activity, _assign_bursts(activity, gap_micros), "slot", "inner")
        .groupBy("burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            timestamp_micros(unix_micros(F.max("last_at")) + gap_micros).alias(
                "flush_at"
            ),
            F.sum("messages").alias("messages"),
            count_distinct("doc_id").alias("documents"),
        )
        .drop("burst")
    )
