"""Dashboard queries: saved results, the similarity graph and the document browser."""

from pyspark.sql import DataFrame, SparkSession

from textkin.jobs import dashboard
from textkin.operators import documents, graph, results
from textkin.operators.histogram import histogram
from textkin.plans import inputs
from textkin.sources import pair_csv
from textkin.sources.tables import read_table
from textkin.storage import create_temp_folder


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard tables and return summary metrics. Missing inputs are treated as empty."""
    pairs = pair_csv.parse_pair_cells(
        read_table(spark, folder, "saved_pairs", missing_ok=True)
    )
    corpus = read_table(spark, folder, "corpus_docs", missing_ok=True)
    return dashboard.refresh(pairs, corpus, create_temp_folder(spark, "dashboard"))


def results_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the report and memo pairs that score 0.6 to 0.9, highest score first."""
    pairs = inputs.saved_pairs(spark, folder)
    path = create_temp_folder(spark, "export")
    return dashboard.export(
        pairs, path, low=0.6, high=0.9, keyword=" REPORT|memo-[0-9] "
    )


def scan_pair_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the saved results to CSV and read them back as typed rows."""
    path = create_temp_folder(spark, "results")
    pair_csv.write_pairs(read_table(spark, folder, "saved_pairs"), path)
    return pair_csv.read_pairs(spark, path)


def filter_pairs_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved pairs that are similar but not identical: scores from 0.8 to 0.99."""
    return results.filter_by_score(inputs.saved_pairs(spark, folder), 0.8, 0.99)


def filter_pairs_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved pairs where either document is a numbered version, such as ``memo.V2``."""
    return results.filter_by_keyword(inputs.saved_pairs(spark, folder), "[._]V[0-9]")


def sort_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all saved pairs by descending score."""
    return results.sort_pairs(inputs.saved_pairs(spark, folder))


def format_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved pair that has a score, with its formatted report line."""
    return results.with_report_lines(
        inputs.saved_pairs(spark, folder).filter("similarity IS NOT NULL")
    )


def explore_pairs_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of note pairs that score 0.5 to 1.0, lowest score first."""
    pairs = inputs.saved_pairs(spark, folder)
    return results.explore_pairs(
        pairs, 0.5, 1.0, keyword=" Notes.[(d] ", descending=False, page=2
    )


def similarity_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range of the saved scores, which is the explorer's default filter."""
    return results.compute_score_bounds(inputs.saved_pairs(spark, folder))


def match_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the saved scores."""
    return histogram(
        inputs.saved_pairs(spark, folder), "similarity", dashboard.SCORE_BINS
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven approximate percentiles of the saved scores."""
    return results.compute_score_percentiles(inputs.saved_pairs(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics for every value of the threshold slider."""
    return results.sweep_thresholds(inputs.saved_pairs(spark, folder))


def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 saved pairs by score, labelled for a chart."""
    return results.top_pairs(inputs.saved_pairs(spark, folder))


def ranked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 80 saved pairs by score, ranked for the flow view."""
    return results.rank_pairs(inputs.saved_pairs(spark, folder))


def connected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct partners of each document in the saved pairs."""
    return results.count_partners_per_document(inputs.saved_pairs(spark, folder))


def pair_document_details(spark: SparkSession, folder: str) -> DataFrame:
    """Add document sizes to each saved pair, flagging it if either document is no longer stored."""
    pairs = inputs.saved_pairs(spark, folder)
    return results.with_document_sizes(pairs, inputs.corpus(spark, folder))


def similarity_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the network view's edges from the top 140 saved pairs by score."""
    return results.build_network_edges(inputs.saved_pairs(spark, folder))


def similarity_graph_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree of each document in the network view."""
    return results.compute_node_degrees(similarity_graph_edges(spark, folder))


def similarity_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the full graph at thresholds 0.5, 0.7 and 0.9."""
    return graph.components_by_threshold(inputs.saved_pairs(spark, folder))


def similarity_graph_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's hop count from the highest-degree node in its component."""
    return graph.shortest_paths_from_centres(inputs.saved_pairs(spark, folder))


def first_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 documents by name, which a limited run would process."""
    return documents.get_first_documents(inputs.corpus(spark, folder), 20)


def drop_blank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the stored documents and drop blank ones, as ingestion would."""
    return documents.drop_blank_texts(inputs.corpus(spark, folder))


def document_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's id, character count, word count and preview."""
    return documents.profile_documents(inputs.corpus(spark, folder))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find second versions: documents with ``.v2`` in their name, case-insensitively."""
    matches = documents.search(inputs.corpus(spark, folder), " .V2 ")
    return documents.profile_documents(matches).select("filename", "doc_id")


def browse_documents_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of document profiles matching a search for reports."""
    return documents.browse_documents(inputs.corpus(spark, folder), " Report ", page=2)
