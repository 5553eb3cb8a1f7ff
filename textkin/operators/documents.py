"""Filter, profile, search and paginate a corpus of ``filename, text`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lower, substring

from textkin.functions.names import strip_txt_extension
from textkin.functions.text import count_words, strip
from textkin.operators.ordering import paginate, slice_rows, rank_top_rows

PREVIEW_CHARS = 1_600


def filter_readable(corpus: DataFrame) -> DataFrame:
    """Return the readable rows, those with non-null ``text``."""
    return corpus.filter(col("text").isNotNull())


def drop_blank_texts(df: DataFrame) -> DataFrame:
    """Strip ``text`` and drop the rows where it is empty or null."""
    return df.withColumn("text", strip("text")).filter(col("text") != "")


def limit_by_name(df: DataFrame, name_col: str, limit: int | None) -> DataFrame:
    """Keep the first ``limit`` rows by unique name, or all for ``None``. Only names are sorted."""
    if limit is None:
        return df
    if limit < 0:
        raise ValueError(f"a limit cannot be negative, got {limit}")
    return df.join(
        slice_rows(df.select(name_col), [name_col], 1, limit), name_col, "left_semi"
    )


def get_first_documents(corpus: DataFrame, limit: int) -> DataFrame:
    """Return ``row_no, filename, text`` for the first ``limit`` files in filename order.

    Unreadable files are omitted but still count towards the limit and the row numbers.
    """
    return filter_readable(
        rank_top_rows(corpus.select("filename", "text"), ["filename"], limit, "row_no")
    )


def profile_documents(corpus: DataFrame) -> DataFrame:
    """Return the readable rows with ``text`` replaced by ``doc_id, chars, words, preview``."""
    profile_cols = [
        strip_txt_extension(col("filename")).alias("doc_id"),
        length("text").cast("long").alias("chars"),
        count_words("text").alias("words"),
        substring("text", 1, PREVIEW_CHARS).alias("preview"),
    ]
    text_idx = corpus.columns.index("text")
    return filter_readable(corpus).select(
        *corpus.columns[:text_idx], *profile_cols, *corpus.columns[text_idx + 1 :]
    )


def search(corpus: DataFrame, query: str) -> DataFrame:
    """Return readable rows whose filename (which includes the ID) contains ``query``, ignoring case."""
    return filter_readable(corpus).filter(
        lower("filename").contains(query.strip().lower())
    )


def browse_documents(
    corpus: DataFrame, query: str = "", page: int = 1, page_size: int = 6
) -> DataFrame:
    """Return one page of profiles for the documents matching ``query``, in filename order."""
    hits = search(corpus.select("filename", "text"), query)
    return profile_documents(paginate(hits, ["filename"], page, page_size))
