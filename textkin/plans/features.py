"""Feature extraction queries: tokens, shingles, signatures and vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    lower,
    posexplode,
    posexplode_outer,
    size,
)

from textkin.functions import minhash, text
from textkin.functions.stop_words import WORD_SET_STOP_WORDS
from textkin.operators import banding, skew, term_vectors
from textkin.plans import inputs
from textkin.storage import create_temp_folder


def _select_corpus_feature(
    spark: SparkSession, folder: str, name: str, feature: Column
) -> DataFrame:
    documents = skew.repartition_if_needed(
        inputs.read_corpus_documents(spark, folder), "doc"
    )
    return inputs.rename_doc_to_filename(documents.select("doc", feature.alias(name)))


def _format_tokens(tokens: DataFrame) -> DataFrame:
    token_count = size("tokens").cast("long").alias("token_count")
    return tokens.select(
        "filename", token_count, array_join("tokens", " ").alias("tokens")
    )


def normalize_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each document and tokenize it into runs of a-z."""
    return _format_tokens(
        _select_corpus_feature(spark, folder, "tokens", text.letter_tokens("text"))
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's tokens with stop words removed, as used for shingling."""
    return _format_tokens(
        _select_corpus_feature(spark, folder, "tokens", text.content_tokens("text"))
    )


def word_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and distinct two-word shingle."""
    return _select_corpus_feature(
        spark, folder, "shingle", explode(text.text_shingles("text"))
    )


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 50-value MD5 MinHash signature, in hexadecimal."""
    shingle_sets = inputs.rename_doc_to_filename(
        banding.shingle_rows(inputs.read_corpus_documents(spark, folder))
    )
    hash_values = shingle_sets.withColumn(
        "signature", minhash.md5_signature("strings")
    ).select("filename", posexplode_outer("signature").alias("hash_no", "hash_value"))
    return hash_values.withColumn("hash_value", lower(F.hex("hash_value")))


def lsh_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Build the LSH band index: every document's key in each of the ten bands."""
    band_rows = banding.band_rows(
        banding.compute_signatures(inputs.read_corpus_documents(spark, folder))
    )
    return inputs.rename_doc_to_filename(
        band_rows.select("doc", "band", F.hex("band_key").alias("band_key"))
    )


def token_set_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document, keeping digits and underscores, and apply the longer stop word list."""
    tokens = _select_corpus_feature(spark, folder, "tokens", text.word_tokens("text"))
    words = tokens.withColumn(
        "words", text.without_words("tokens", WORD_SET_STOP_WORDS)
    )
    return words.select(
        "filename",
        size("tokens").cast("long").alias("token_count"),
        size("words").cast("long").alias("word_count"),
        size(array_distinct("words")).cast("long").alias("set_size"),
        array_join("words", " ").alias("words"),
    )


def whitespace_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split the snippets on whitespace into one row per token, preserving punctuation."""
    tokens = posexplode(text.whitespace_tokens(col("text"))).alias("token_no", "token")
    return inputs.read_snippet_documents(spark, folder).select(
        col("doc").alias("snippet_id"), tokens
    )


def hashed_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's term frequencies over 262,144 hashed features."""
    vectors = term_vectors.build_term_vectors(
        inputs.read_corpus_documents(spark, folder)
    )
    return inputs.rename_doc_to_filename(term_vectors.explode_term_vectors(vectors))


def token_set_minhash_model(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each document's word set with a five-table MinHash model that was saved and reloaded."""
    vectors = term_vectors.build_term_vectors(
        inputs.read_corpus_documents(spark, folder)
    )
    model = term_vectors.fit_minhash_model(
        vectors, f"{create_temp_folder(spark, 'models')}/minhash"
    )
    return inputs.rename_doc_to_filename(
        term_vectors.compute_table_hashes(model, vectors)
    )
