"""Jobs that build the results dashboard's tables and CSV export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from textkin.operators import results
from textkin.operators.documents import profile_documents
from textkin.operators.histogram import histogram
from textkin.operators.ordering import number_rows
from textkin.session import run_concurrently
from textkin.sources.pair_csv import write_pairs
from textkin.storage import write_table

EXPORT_FILE = "export.csv"
SCORE_BINS = 25
SCOPES = ("all", "high")


def refresh(
    pairs: DataFrame,
    corpus: DataFrame,
    output: str,
    threshold: float = 0.5,
    scope: str = "all",
) -> DataFrame:
    """Overwrite the dashboard tables and return the summary metrics.

    ``headline`` has a row for scope ``all`` and one for ``high``, the pairs at or above
    ``threshold``. ``score_histogram``, ``top_pairs``, ``graph_edges`` and ``graph_degrees`` cover
    the selected ``scope``, while ``document_profiles`` covers the whole corpus.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    scoped_pairs = (
        pairs if scope == "all" else results.filter_by_score(pairs, threshold)
    )

    def write(table_name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output}/{table_name}")

    def write_network() -> None:
        edges = write("graph_edges", results.build_network_edges(scoped_pairs))
        write("graph_degrees", results.compute_node_degrees(edges))

    def write_profiles_and_summary() -> DataFrame:
        profiles = write(
            "document_profiles", profile_documents(corpus.select("filename", "text"))
        )
        # Every readable text has a profile, so counting profiles avoids a second corpus scan.
        documents = profiles.select(lit("").alias("text"))
        scope_thresholds = {"all": None, "high": threshold}
        return write(
            "headline",
            results.compute_summary_metrics(pairs, documents, scope_thresholds),
        )

    summary, *_ = run_concurrently(
        pairs.sparkSession,
        write_profiles_and_summary,
        lambda: write(
            "score_histogram", histogram(scoped_pairs, "similarity", SCORE_BINS)
        ),
        lambda: write("top_pairs", results.top_pairs(scoped_pairs)),
        write_network,
    )
    return summary


def export(
    pairs: DataFrame,
    output: str,
    low: float = 0.0,
    high: float = 1.0,
    keyword: str = "",
    descending: bool = True,
) -> DataFrame:
    """Overwrite ``export.csv`` with the filtered, sorted pairs and return them with row numbers."""
    filtered_pairs = results.filter_by_keyword(
        results.filter_by_score(pairs, low, high), keyword
    )
    numbered_pairs = number_rows(filtered_pairs, results.score_order(descending))
    write_pairs(numbered_pairs, f"{output}/{EXPORT_FILE}")
    return numbered_pairs
