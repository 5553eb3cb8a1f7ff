"""Generate synthetic documents from a template to seed a store or a stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod, xxhash64

# Topic sentences, indexed by topic code (0 to 4), and the template that combines two of them.
TOPICS = (
    "machine learning improves pattern recognition and predictive analytics",
    "artificial intelligence is transforming healthcare and business workflows",
    "football tactics depend on passing movement and defensive structure",
    "data engineering pipelines support reliable analytics and reporting",
    "natural language processing helps compare text documents at scale",
)
TEMPLATE = "Document %d discusses %s. It also references %s."


def generate_documents(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """Generate ``doc_no, doc_id, first_topic, second_topic, text`` rows.

    Each row is a deterministic function of the seed and the document number.
    """
    if count < 0:
        raise ValueError(f"count cannot be negative, got {count}")

    def sample_topic(salt: int) -> Column:
        hashed = xxhash64(lit(seed).cast("long"), "doc_no", lit(salt))
        return pmod(hashed, lit(len(TOPICS))).cast("int")

    sentences = lit(list(TOPICS))
    doc_topics = (
        spark.range(count)
        .toDF("doc_no")
        .select(
            "doc_no",
            format_string("doc_%06d", "doc_no").alias("doc_id"),
            sample_topic(1).alias("first_topic"),
            sample_topic(2).alias("second_topic"),
        )
    )
    first = sentences[col("first_topic")]
    second = sentences[col("second_topic")]
    return doc_topics.withColumn(
        "text", format_string(TEMPLATE, "doc_no", first, second)
    )
