"""Read and write pairs as a folder of UTF-8 CSV parts with a ``doc1,doc2,similarity`` header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count

from textkin import storage
from textkin.functions.formats import parse_score
from textkin.sources.batch_log import BatchLog
from textkin.sources.tables import SCHEMAS

PAIRS_FILE = "pairs.csv"

ROWS_PER_PART = 1_000_000

# Above this size, it is worth checking whether the input can be split for parallel reads.
SPLIT_BYTES = 16 * 1024 * 1024

# RFC 4180 quoting, with whitespace in document names preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Overwrite the CSV output. Sort order is preserved if part files are read in name order."""
    output = pairs.select("doc1", "doc2", "similarity")
    storage.overwrite(output, path, "csv", maxRecordsPerFile=ROWS_PER_PART, **_DIALECT)


def parse_pair_cells(raw_pairs: DataFrame) -> DataFrame:
    """Keep rows with both document names and parse the score as a number, or null if invalid."""
    valid_pairs = raw_pairs.filter((col("doc1") != "") & (col("doc2") != ""))
    return valid_pairs.select(
        "doc1", "doc2", parse_score(col("similarity")).alias("similarity")
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc1, doc2, similarity`` from a CSV file or folder. A missing path yields no rows."""
    schema = SCHEMAS["saved_pairs"]
    if not storage.exists(spark, path):
        return parse_pair_cells(storage.create_empty_table(spark, schema))
    should_split = storage.get_size_bytes(
        spark, path
    ) > SPLIT_BYTES and _has_one_line_per_row(spark, path)
    return parse_pair_cells(
        spark.read.csv(path, schema, multiLine=not should_split, **_DIALECT)
    )


def _has_one_line_per_row(spark: SparkSession, path: str) -> bool:
    """Check whether the CSV is splittable by line. A multiline name leaves unbalanced quotes."""
    return (
        spark.read.text(path).filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty()
    )


def open_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read pairs like ``read_pairs``, from any job output format: CSV, Parquet or a batch log."""
    log = BatchLog(spark, path, "doc1 string, doc2 string, similarity double")
    if log.names():
        return log.read().drop("batch_no")
    if any(name.endswith(".parquet") for name in storage.list_child_names(spark, path)):
        doc_columns = (col(name).cast("string") for name in ("doc1", "doc2"))
        return spark.read.parquet(path).select(*doc_columns, "similarity")
    return read_pairs(spark, path)
