"""Spark ML term frequency vectors, and a MinHash model over them that can be saved and reused."""

from pyspark.ml.feature import HashingTF, MinHashLSH, MinHashLSHModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    posexplode_outer,
    size,
    unwrap_udt,
)

from textkin.functions.text import content_words
from textkin.operators import skew
from textkin.settings import WordSetSettings, require_positive

NUM_FEATURES = 1 << 18


def build_term_vectors(
    documents: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return ``doc, features`` with hashed term frequencies, skipping documents with no words."""
    require_positive(slots=num_features)
    tokenized = skew.repartition_if_needed(documents, "doc").select(
        "doc", skew.evaluate_once(content_words("text")).alias("words")
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    )
    return hashing_tf.transform(tokenized.filter(size("words") > 0)).drop("words")


def explode_term_vectors(vectors: DataFrame) -> DataFrame:
    """Explode sparse vectors into ``doc, slot, term_count`` rows."""
    unpacked = vectors.select("doc", unwrap_udt("features").alias("vector")).select(
        "doc",
        col("vector.indices").alias("slot"),
        col("vector.values").alias("term_count"),
    )
    exploded = unpacked.select("doc", inline(arrays_zip("slot", "term_count")))
    return exploded.withColumn("term_count", col("term_count").cast("long"))


def fit_minhash_model(
    vectors: DataFrame, path: str, settings: WordSetSettings = WordSetSettings()
) -> MinHashLSHModel:
    """Fit a seeded MinHash LSH model, save it to ``path`` and return the reloaded model."""
    estimator = MinHashLSH(
        inputCol="features",
        outputCol="hashes",
        numHashTables=settings.tables,
        seed=settings.seed,
    )
    estimator.fit(vectors).save(path)
    return MinHashLSHModel.load(path)


def compute_table_hashes(model: MinHashLSHModel, vectors: DataFrame) -> DataFrame:
    """Return ``doc, table_no, hash_value`` for each document and each hash table in the model."""
    hashes = model.transform(vectors).select(
        "doc", posexplode_outer("hashes").alias("no", "hash")
    )
    return hashes.select(
        "doc",
        col("no").alias("table_no"),
        unwrap_udt("hash")["values"][0].cast("long").alias("hash_value"),
    )
