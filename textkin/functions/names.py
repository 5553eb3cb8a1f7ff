"""Column expressions for normalizing filenames and deriving document ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    nullif,
    regexp_replace,
    split,
    try_element_at,
    when,
)

from textkin.functions.text import strip

TXT_EXTENSION = ".txt"

_FOLDER_SEPARATOR = r"[/\\]"


def is_nested(path: Column) -> Column:
    """Check whether the path contains a directory separator (slash or backslash)."""
    return path.contains("/") | path.contains("\\")


def has_txt_extension(filename: Column) -> Column:
    """Check whether the filename ends in ``.txt`` (case-insensitive)."""
    return filename.rlike(r"(?i)\.txt\z")


def strip_txt_extension(filename: Column) -> Column:
    """Remove a trailing ``.txt`` (case-insensitive) to get the document id."""
    return regexp_replace(filename, r"(?i)\.txt\z", "")


def doc_id_from_path(path: Column) -> Column:
    """Return the basename without its lowercase ``.txt``; empty for any other extension."""
    basename = element_at(split(path, _FOLDER_SEPARATOR), -1)
    return when(path.endswith(TXT_EXTENSION), strip_txt_extension(basename)).otherwise(
        ""
    )


def clean_filename(given: Column) -> Column:
    """Return a client filename's trimmed basename, adding ``.txt`` if missing; null if empty."""
    segments = F.filter(
        split(given, _FOLDER_SEPARATOR), lambda segment: ~segment.isin("", ".")
    )
    basename = nullif(strip(try_element_at(segments, lit(-1))), lit(""))
    return when(has_txt_extension(basename), basename).otherwise(
        concat(basename, lit(TXT_EXTENSION))
    )
