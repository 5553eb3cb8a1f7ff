"""Predefined queries taking ``(spark, data_dir)``. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    expr,
    flatten,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from textkin.llm import pieces
from textkin.llm.contamination import find_overlaps
from textkin.llm.html_text import extract_main_text
from textkin.llm.inputs import (
    is_held_out,
    load_piece_model,
    read_table,
    load_training_labels,
)
from textkin.llm.licenses import BASE_PHRASES, scan_licenses
from textkin.llm.neighbours import nearest_neighbours
from textkin.llm.quality import fit_quality
from textkin.llm.secrets import BASE_RULES, CachedSecretScanner
from textkin.llm.simhash import simhash_groups
from textkin.llm.toxicity import fit_toxicity


def _to_predictions(
    scored: DataFrame, threshold: float, *extra_columns: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, classify it at a 0.3 threshold and count its bad lines."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, load_training_labels(spark, data_dir, "quality"))
    return _to_predictions(
        model.score(documents),
        0.3,
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming radius 2."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's common licence positions, licence labels and restriction score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _listed(flatten("base.labels")).alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, round-trip check result and token count."""
    encoded = pieces.encode(
        read_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a hash of those findings and all spans."""
    scanned = CachedSecretScanner(spark).scan(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        expr("aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start)").alias(
            "n_hit"
        ),
        size("items").cast("long").alias("n_items"),
        sha2(_listed(col("items").cast("array<string>")), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its classification at a 0.5 threshold."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, load_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(model.score(documents), 0.5)
