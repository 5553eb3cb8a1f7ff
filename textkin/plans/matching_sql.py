"""DuckDB reference queries for the near-duplicate searches."""

from textkin.plans.inputs_sql import CORPUS_SEARCH, SAVED_UPLOADS, search, shingles

_LETTERS = r"[\pL\pM]+"

_TABLE_SEARCH = search("SELECT doc_id, text FROM documents")

_COUNTS = """
    SELECT (SELECT count(*) FROM sets) AS documents, (SELECT count(*) FROM buckets) AS buckets,
           (SELECT count(*) FROM candidates) AS candidates,
           (SELECT count(*) FROM matches) AS matches"""

_DOCS_WITH_LETTERS = f"""
    SELECT filename, text FROM corpus_docs WHERE len({shingles("text", pattern=_LETTERS)}) > 0"""

_STORE_AND_UPLOADS = f"""
    SELECT {{'upload': false, 'name': filename, 'request_id': 0::BIGINT, 'item_no': 0}}, text
    FROM corpus_docs
    UNION ALL
    SELECT {{'upload': true, 'name': '', 'request_id': request_id, 'item_no': item_no}}, text
    FROM ({SAVED_UPLOADS})"""

NEAR_DUPLICATE_PAIRS = f"{CORPUS_SEARCH} SELECT * FROM matches"

TABLE_NEAR_DUPLICATES = f"{_TABLE_SEARCH} SELECT * FROM matches"

UNICODE_NEAR_DUPLICATES = (
    f"{search(_DOCS_WITH_LETTERS, pattern=_LETTERS)} SELECT * FROM matches"
)

EXACT_SIMILARITY_JOIN = f"{CORPUS_SEARCH} SELECT doc1, doc2, similarity FROM true_pairs"

LSH_BUCKETS = f"""{CORPUS_SEARCH}
    SELECT band, min(doc) AS first_member, count(*) AS bucket_size,
           string_agg(doc, '/' ORDER BY doc) AS members
    FROM bands GROUP BY band, band_key"""

LSH_CANDIDATE_PAIRS = f"{CORPUS_SEARCH} SELECT * FROM candidates"

SCORE_CANDIDATE_PAIRS = f"{CORPUS_SEARCH} SELECT * FROM scored"

RUN_METRICS = f"{CORPUS_SEARCH} {_COUNTS}"

RUN_REPORT = f"""{CORPUS_SEARCH}
    SELECT unnest([1, 2, 3, 4, 5]) AS line_no,
           unnest(['Total documents: ' || documents, 'Total buckets: ' || buckets,
                   'Candidate pairs: ' || candidates,
                   'Matches above threshold (0.5): ' || matches, '']) AS line
    FROM ({_COUNTS})
    UNION ALL
    SELECT (5 + row_number() OVER (ORDER BY similarity DESC, doc1, doc2))::INT AS line_no,
           printf('%s <-> %s : %.4f', doc1, doc2, similarity)
    FROM matches QUALIFY line_no <= 505"""

NEAREST_DOCUMENTS = f"""{CORPUS_SEARCH}
    SELECT doc1 AS filename,
           row_number() OVER (PARTITION BY doc1 ORDER BY similarity DESC, doc2)::INT AS rank_no,
           doc2 AS neighbour, similarity
    FROM (FROM matches UNION ALL SELECT doc2, doc1, similarity FROM matches) QUALIFY rank_no <= 5"""

IDENTICAL_CONTENT_GROUPS = f"""{CORPUS_SEARCH}
    SELECT doc AS filename, min(doc) OVER copies AS group_id, count(*) OVER copies AS group_size,
           text = arg_min(text, doc) OVER copies AS same_text
    FROM sets WINDOW copies AS (PARTITION BY list_sort(s)) QUALIFY group_size > 1"""

DUPLICATE_CLUSTERS = f"""{CORPUS_SEARCH},
    arcs AS MATERIALIZED (SELECT doc1, doc2 FROM matches UNION SELECT doc2, doc1 FROM matches),
    reach(doc, origin) AS (
        SELECT doc, doc FROM sets UNION SELECT doc2, origin FROM reach JOIN arcs ON doc1 = doc)
    SELECT doc AS filename, min(origin) AS cluster_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reach GROUP BY doc"""

SOURCE_OVERLAP = f"""{_TABLE_SEARCH}
    SELECT least(coalesce(a.source, ''), coalesce(b.source, '')) AS source1,
           greatest(coalesce(a.source, ''), coalesce(b.source, '')) AS source2,
           count(*) AS matches, len(list_distinct(list(doc1) || list(doc2))) AS connected_docs,
           avg(similarity) AS avg_similarity
    FROM matches JOIN documents a ON a.doc_id = doc1 JOIN documents b ON b.doc_id = doc2
    GROUP BY 1, 2"""

SCREEN_UPLOADS = f"""{search(_STORE_AND_UPLOADS)}
    SELECT doc.request_id, doc.item_no, count(doc1) AS matches,
           first(doc1.name ORDER BY similarity DESC, doc1.name) AS best_match,
           max(similarity) AS best_similarity
    FROM sets LEFT JOIN (FROM matches WHERE NOT doc1.upload) ON doc2 = doc
    WHERE doc.upload GROUP BY 1, 2"""
