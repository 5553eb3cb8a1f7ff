"""Five-stage pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, including any extra ones. Every stage accepts empty input and null or duplicate ids, and
treats null text as an empty string without modifying the value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from textkin.llm import pieces
from textkin.llm.contamination import drop_contaminated
from textkin.llm.inputs import load_piece_model, read_table, load_training_labels
from textkin.llm.secrets import CachedSecretScanner
from textkin.llm.simhash import drop_near_duplicates
from textkin.llm.toxicity import fit_toxicity
from textkin.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels = load_training_labels(spark, sf_dir, "toxic")
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels).drop_toxic(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Recompute ``n_chars``, if present, on redacted rows."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return CachedSecretScanner(spark).redact(docs, length_column=length_column)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id, ids, round_trip, n_tokens``.

    ``round_trip`` indicates whether the token ids decode to the original text.
    """
    encoded_df = pieces.encode(docs, load_piece_model(), verify=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
