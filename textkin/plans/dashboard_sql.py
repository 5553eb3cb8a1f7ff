"""DuckDB SQL for the dashboard queries."""

from textkin.plans.inputs_sql import SAVED_PAIRS, WHITESPACE_CHARS, histogram, stripped

_PAIRS = f"WITH RECURSIVE pairs AS MATERIALIZED ({SAVED_PAIRS})"

_ORDER_BY_SCORE_DESC = "ORDER BY similarity DESC NULLS LAST, doc1, doc2"

_DISTINCT_DOC_COUNT = "coalesce(len(list_distinct(list(doc1) || list(doc2))), 0)"

_NETWORK = f"""{_PAIRS},
    edges AS MATERIALIZED (
        SELECT DISTINCT pct, least(doc1, doc2) AS node, greatest(doc1, doc2) AS other
        FROM pairs, (VALUES (50), (70), (90)) t(pct)
        WHERE doc1 != doc2 AND similarity >= pct / 100),
    arcs AS MATERIALIZED (FROM edges UNION ALL SELECT pct, other, node FROM edges),
    reach(pct, node, origin) AS (
        SELECT pct, node, node FROM arcs GROUP BY 1, 2 HAVING node < min(other)
        UNION
        SELECT pct, other, origin FROM reach JOIN arcs USING (pct, node) WHERE origin < other),
    grouped AS (
        SELECT pct, node, component, count(*) AS degree
        FROM (SELECT pct, node, min(origin) AS component FROM reach GROUP BY 1, 2)
        JOIN arcs USING (pct, node) GROUP BY 1, 2, 3)"""


def _either_name_matches(pattern: str) -> str:
    return f"(regexp_matches(lower(doc1), '{pattern}') OR regexp_matches(lower(doc2), '{pattern}'))"


SCAN_PAIR_RESULTS = SAVED_PAIRS

DASHBOARD_REFRESH_JOB = f"""{_PAIRS}
    SELECT scope, (SELECT count(text) FROM corpus_docs) AS total_docs, count(doc1) AS total_pairs,
           printf('%.4f', coalesce(avg(similarity), 0))::DOUBLE AS avg_similarity,
           printf('%.4f', coalesce(max(similarity), 0))::DOUBLE AS max_similarity,
           {_DISTINCT_DOC_COUNT} AS connected_docs
    FROM (VALUES ('all'), ('high')) t(scope) LEFT JOIN pairs ON scope = 'all' OR similarity >= 0.5
    GROUP BY scope"""

RESULTS_EXPORT_JOB = f"""{_PAIRS}
    SELECT row_number() OVER ({_ORDER_BY_SCORE_DESC}) AS row_no, * FROM pairs
    WHERE similarity BETWEEN 0.6 AND 0.9 AND {_either_name_matches("report|memo-[0-9]")}"""

FILTER_PAIRS_BY_SCORE = (
    f"{_PAIRS} SELECT * FROM pairs WHERE similarity BETWEEN 0.8 AND 0.99"
)

FILTER_PAIRS_BY_KEYWORD = (
    f"{_PAIRS} SELECT * FROM pairs WHERE {_either_name_matches('[._]v[0-9]')}"
)

SORT_PAIRS = f"{_PAIRS} SELECT * FROM pairs {_ORDER_BY_SCORE_DESC}"

FORMAT_PAIR_LINES = f"""{_PAIRS}
    SELECT *, printf('%s <-> %s : %.4f', doc1, doc2, similarity) AS line FROM pairs
    WHERE similarity IS NOT NULL"""

EXPLORE_PAIRS_PAGE = f"""{_PAIRS}
    SELECT row_number() OVER (ORDER BY similarity, doc1, doc2) AS row_no, *,
           count(*) OVER () AS total_rows, (count(*) OVER () + 9) // 10 AS total_pages
    FROM pairs WHERE similarity BETWEEN 0.5 AND 1 AND {_either_name_matches("notes.[(d]")}
    QUALIFY row_no BETWEEN 11 AND 20"""

SIMILARITY_BOUNDS = f"""{_PAIRS}
    SELECT coalesce(min(similarity), 0) AS min_similarity,
           coalesce(max(similarity), 1) AS max_similarity,
           greatest(min_similarity, 0) AS range_low, least(max_similarity, 1) AS range_high
    FROM pairs"""

MATCH_SCORE_HISTOGRAM = histogram(f"SELECT similarity FROM ({SAVED_PAIRS})", 25)

THRESHOLD_SWEEP = f"""{_PAIRS}
    SELECT t::INT AS threshold_pct, count(doc1) AS total_pairs, {_DISTINCT_DOC_COUNT} AS connected_docs,
           coalesce(avg(similarity), 0) AS avg_similarity
    FROM range(101) r(t) LEFT JOIN pairs ON similarity >= t / 100 GROUP BY t"""

TOP_PAIRS = f"{_PAIRS} SELECT *, doc1 || ' ↔ ' || doc2 AS label FROM pairs {_ORDER_BY_SCORE_DESC} LIMIT 20"

RANKED_PAIRS = f"""{_PAIRS}
    SELECT (row_number() OVER ({_ORDER_BY_SCORE_DESC}) - 1)::INT AS pair_index, * FROM pairs
    QUALIFY pair_index < 80"""

CONNECTED_DOCUMENTS = f"""{_PAIRS}
    SELECT doc1 AS doc, count(DISTINCT nullif(doc2, doc1)) AS partners
    FROM (SELECT doc1, doc2 FROM pairs UNION SELECT doc2, doc1 FROM pairs) GROUP BY 1"""

SIMILARITY_GRAPH_EDGES = f"""{_PAIRS}
    SELECT least(doc1, doc2) AS node1, greatest(doc1, doc2) AS node2, min(similarity) AS weight
    FROM (FROM pairs WHERE similarity IS NOT NULL {_ORDER_BY_SCORE_DESC} LIMIT 140) GROUP BY 1, 2"""

SIMILARITY_GRAPH_DEGREES = f"""
    SELECT node, count(*) AS degree
    FROM (SELECT unnest([node1, node2]) AS node FROM ({SIMILARITY_GRAPH_EDGES})) GROUP BY node"""

SIMILARITY_GRAPH_COMPONENTS = f"""{_NETWORK}
    SELECT pct AS threshold_pct, component AS component_id, count(*) AS nodes,
           (sum(degree) // 2)::BIGINT AS edges
    FROM grouped GROUP BY 1, 2"""

SIMILARITY_GRAPH_HOPS = f"""{_NETWORK},
    walk(node, centre, hops, via) USING KEY (node) AS (
        SELECT centre, centre, 0, NULL::VARCHAR
        FROM (SELECT first(node ORDER BY degree DESC, node) AS centre
              FROM grouped WHERE pct = 50 GROUP BY component)
        UNION ALL
        SELECT other, centre, hops + 1, min(walk.node) FROM walk JOIN arcs USING (node)
        WHERE pct = 50 AND other NOT IN (SELECT node FROM recurring.walk) GROUP BY 1, 2, 3)
    SELECT * FROM walk"""

FIRST_DOCUMENTS = """
    SELECT row_number() OVER (ORDER BY filename)::INT AS row_no, filename, text FROM corpus_docs
    QUALIFY row_no <= 20 AND text IS NOT NULL"""

DROP_BLANK_DOCUMENTS = f"""
    SELECT * FROM (SELECT filename, {stripped("text")} AS text FROM corpus_docs) WHERE text != ''"""

DOCUMENT_PROFILE = f"""
    SELECT filename, if(filename ILIKE '%.txt', left(filename, -4), filename) AS doc_id,
           length(text) AS chars, len(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')) AS words,
           left(text, 1600) AS preview
    FROM corpus_docs WHERE text IS NOT NULL"""

SEARCH_DOCUMENTS = f"""
    SELECT filename, doc_id FROM ({DOCUMENT_PROFILE})
    WHERE contains(lower(filename), '.v2') OR contains(lower(doc_id), '.v2')"""

BROWSE_DOCUMENTS_PAGE = f"""
    SELECT row_number() OVER (ORDER BY filename) AS row_no, *,
           count(*) OVER () AS total_rows, (count(*) OVER () + 5) // 6 AS total_pages
    FROM ({DOCUMENT_PROFILE}) WHERE contains(lower(filename), 'report')
    QUALIFY row_no BETWEEN 7 AND 12"""

PAIR_DOCUMENT_DETAILS = f"""{_PAIRS}, profiles AS ({DOCUMENT_PROFILE})
    SELECT pairs.*, a.chars AS chars1, a.words AS words1, b.chars AS chars2, b.words AS words2,
           a.filename IS NULL OR b.filename IS NULL AS stale
    FROM pairs LEFT JOIN profiles a ON a.filename = doc1
    LEFT JOIN profiles b ON b.filename = doc2"""
