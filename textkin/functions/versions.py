"""Record versions that order writes across folder files, uploads and messages."""

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lit, timestamp_micros, unix_micros

# When timestamps tie, the writer listed later takes precedence.
WRITERS = ["folder", "upload", "message"]


def timestamped_version(
    writer: str, timestamp_col: str, *tiebreaker_cols: str
) -> Column:
    """Build ``version`` from the write timestamp, writer rank and writer-specific tiebreakers."""
    rank = lit(WRITERS.index(writer))
    return array(unix_micros(timestamp_col), rank, *tiebreaker_cols).alias("version")


def get_version_writer(version: Column) -> Column:
    """Extract the ``writer`` name from a timestamped version."""
    return get(lit(WRITERS), get(version, 1).cast("int")).alias("writer")


def written_at(version: Column) -> Column:
    """Extract the ``written_at`` timestamp from a timestamped version."""
    return timestamp_micros(get(version, 0)).alias("written_at")
