"""Measure changes between consecutive versions of a document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex, when

from textkin.functions.similarity import hash_elements, jaccard
from textkin.functions.text import text_shingles
from textkin.operators import skew
from textkin.operators.ordering import number_rows
from textkin.settings import MatchSettings
from textkin.storage import materialize


def compare_revisions(
    messages: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Compare each ``msg_offset, doc_id, text`` message with the previous one for the same id.

    Returns ``msg_offset, doc_id, version_no, previous_offset, similarity, change``, where
    ``change`` is ``same``, ``edited`` or ``replaced``. ``doc_id`` may be heavily skewed, so instead
    of using a window per id, messages are numbered globally and joined to their predecessor.
    """
    shingles = text_shingles("text", settings.shingle_size, settings.alphabet)
    versions = materialize(
        skew.repartition_if_needed(messages, "msg_offset").select(
            "msg_offset",
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            hash_elements(shingles).alias("elements"),
        )
    )
    sort_keys = ["doc_id", "msg_offset"]
    numbered = number_rows(versions.select(sort_keys), sort_keys)
    first_rows = numbered.groupBy("doc_id").agg(F.min("row_no").alias("first_row"))
    previous = numbered.select(
        (col("row_no") + 1).alias("row_no"),
        "doc_id",
        col("msg_offset").alias("msg_offset1"),
    )
    current = skew.lookup(numbered, first_rows, "doc_id").withColumnRenamed(
        "msg_offset", "msg_offset2"
    )
    contents = versions.drop("doc_id").hint("merge")
    change_type = (
        when(col("digest1") == col("digest2"), "same")
        .when(col("similarity") >= settings.threshold, "edited")
        .otherwise("replaced")
    )
    return (
        current.join(previous, ["row_no", "doc_id"])
        .join(skew.suffix_columns(contents, "1"), "msg_offset1")
        .join(skew.suffix_columns(contents, "2"), "msg_offset2")
        .withColumn("similarity", jaccard("elements1", "elements2"))
        .select(
            col("msg_offset2").alias("msg_offset"),
            "doc_id",
            (col("row_no") - col("first_row") + 1).alias("version_no"),
            col("msg_offset1").alias("previous_offset"),
            "similarity",
            change_type.alias("change"),
        )
    )
