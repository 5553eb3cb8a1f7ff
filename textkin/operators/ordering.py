"""Ranking, pagination and consecutive row numbering without sorting a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from textkin.settings import require_positive
from textkin.storage import checkpoint

SortOrder = Sequence[Column | str]

# Largest top-N computed in a single task. Positions beyond this use a distributed sort.
MAX_TOP_ROWS = 100_000


def slice_rows(
    rows: DataFrame, order_by: SortOrder, first: int, last: int
) -> DataFrame:
    """Return rows ``first`` to ``last`` inclusive, with a leading 1-based ``row_no`` column."""
    if last > MAX_TOP_ROWS:
        return number_rows(rows, order_by).filter(col("row_no").between(first, last))
    row_no = row_number().over(Window.orderBy(*order_by)).cast("long") + (first - 1)
    sliced_rows = rows.orderBy(*order_by).offset(first - 1).limit(last - first + 1)
    return sliced_rows.select(row_no.alias("row_no"), "*")


def rank_top_rows(
    rows: DataFrame, order_by: SortOrder, count: int, rank_col: str, start: int = 1
) -> DataFrame:
    """Return the first ``count`` rows, numbered from ``start`` in a leading ``rank_col`` column."""
    require_positive(count=count)
    rank = (col("row_no") + (start - 1)).cast("int")
    return slice_rows(rows, order_by, 1, count).select(
        rank.alias(rank_col), *rows.columns
    )


def paginate(
    rows: DataFrame, order_by: SortOrder, page: int, page_size: int
) -> DataFrame:
    """Return one page (1-based), prepending ``row_no`` and appending ``total_rows, total_pages``."""
    require_positive(page=page, page_size=page_size)
    return (
        slice_rows(rows, order_by, (page - 1) * page_size + 1, page * page_size)
        .withColumn("total_rows", rows.agg(F.count("*")).scalar())
        .withColumn("total_pages", ceil(col("total_rows") / page_size))
    )


def number_rows(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Number all rows consecutively from 1 in sort order, in a leading ``row_no`` column.

    Each sorted partition numbers its own rows, offset by the row count of the preceding partitions.
    The broadcast table of offsets has one row per partition.
    """
    # A unique tiebreaker lets the sort split a long run of equal rows across partitions. It is
    # checkpointed first so that retried tasks see the same IDs.
    rows_with_id = checkpoint(rows.withColumn("serial", monotonically_increasing_id()))
    sorted_rows = checkpoint(
        rows_with_id.orderBy(*order_by, "serial").withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    preceding_row_count = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    partition_offsets = (
        sorted_rows.groupBy("part")
        .agg(F.count("*").alias("rows"), F.min("serial").alias("first_serial"))
        .select("part", (preceding_row_count - col("first_serial") + 1).alias("shift"))
    )
    row_no = (col("serial") + col("shift")).alias("row_no")
    return sorted_rows.join(broadcast(partition_offsets), "part").select(
        row_no, *rows.columns
    )
