"""Build, write and read a run's text report: four counts, a blank line and the top pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    element_at,
    lit,
    posexplode,
    split,
)

from textkin import storage
from textkin.operators.ordering import rank_top_rows
from textkin.operators.results import score_order, with_report_lines

REPORT_FILE = "report.txt"
MAX_REPORT_PAIRS = 500

_HEADER_LINE_COUNT = 5


def build_report_lines(
    counts: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Build ``line_no, line`` rows from a run's single row of counts and its matched pairs."""
    # Header labels, keyed by count column.
    labels = {
        "documents": "Total documents: ",
        "buckets": "Total buckets: ",
        "candidates": "Candidate pairs: ",
        "matches": f"Matches above threshold ({threshold}): ",
    }
    header_lines = [
        concat(lit(label), col(name).cast("string")) for name, label in labels.items()
    ]
    header_lines.append(lit(""))
    header = counts.select(posexplode(array(*header_lines)).alias("at", "line"))
    top_pairs = rank_top_rows(
        pairs, score_order(), MAX_REPORT_PAIRS, "at", start=_HEADER_LINE_COUNT
    )
    body = with_report_lines(top_pairs).select("at", "line")
    return header.union(body).select((col("at") + 1).alias("line_no"), "line")


def write_report(lines: DataFrame, path: str) -> None:
    """Overwrite the report folder with a single text file of at most 505 lines."""
    sorted_lines = lines.repartition(1).sortWithinPartitions("line_no")
    storage.overwrite(sorted_lines.select("line"), path, "text")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report as ``line_no, line``. A missing path yields no rows."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], "line_no int, line string")
    # Document names can contain newlines, so split the body only at newlines that follow a score.
    parts = split("value", "\n", _HEADER_LINE_COUNT + 1)
    pair_lines = array_remove(split(element_at(parts, -1), r"(?<= : \d\.\d{4})\n"), "")
    lines = concat(F.slice(parts, 1, _HEADER_LINE_COUNT), pair_lines)
    report = spark.read.text(path, wholetext=True).select(
        posexplode(lines).alias("at", "line")
    )
    return report.select((col("at") + 1).alias("line_no"), "line")
