"""DuckDB SQL for the similarity search evaluation metrics."""

from textkin.plans.features_sql import REMOVE_STOP_WORDS
from textkin.plans.inputs_sql import (
    CORPUS,
    CORPUS_SEARCH,
    histogram,
    jaccard,
    search,
    words,
)

_REVIEWED_PAIRS = f"""{CORPUS_SEARCH},
    listed AS (
        SELECT review_id, doc1, doc2, is_copy, len(list_intersect(a.s, b.s)) AS shared_count,
               len(list_distinct(a.s || b.s)) AS union_count, {jaccard("a.s", "b.s")} AS similarity
        FROM pair_reviews JOIN sets a ON a.doc = doc1 JOIN sets b ON b.doc = doc2)"""

ALL_PAIRS_SCORE_HISTOGRAM = histogram(
    f"""{CORPUS_SEARCH}
    SELECT coalesce(similarity, 0)
    FROM sets a JOIN sets b ON a.doc < b.doc
    LEFT JOIN overlapping ON doc1 = a.doc AND doc2 = b.doc""",
    15,
)

BUCKET_SIZE_HISTOGRAM = histogram(
    f"{CORPUS_SEARCH} SELECT bucket_size FROM buckets", 15
)

TOKEN_COUNT_HISTOGRAM = histogram(f"SELECT token_count FROM ({REMOVE_STOP_WORDS})", 15)

COMMON_SHINGLES = f"""{CORPUS_SEARCH}
    SELECT row_number() OVER (ORDER BY count(*) DESC, shingle)::INT AS rank_no, shingle,
           count(*) AS doc_count, count(*) / (SELECT count(*) FROM sets) AS doc_share
    FROM held GROUP BY shingle QUALIFY rank_no <= 100"""

HOT_BUCKETS = f"""{CORPUS_SEARCH},
    sized AS (
        SELECT band, min(doc) AS first_member, count(*) AS bucket_size,
               count(*) * (count(*) - 1) // 2 AS bucket_pairs,
               count(DISTINCT list_sort(s)) AS distinct_sets
        FROM bands JOIN sets USING (doc) GROUP BY band, band_key)
    SELECT row_number() OVER (ORDER BY bucket_size DESC, band, first_member)::INT AS rank_no,
           band, first_member, bucket_size, bucket_pairs,
           bucket_pairs / greatest(sum(bucket_pairs) OVER (), 1) AS work_share, distinct_sets
    FROM sized QUALIFY rank_no <= 20"""

LSH_RECALL_CURVE = f"""{CORPUS_SEARCH}
    SELECT t::INT AS tenth, count(similarity) AS true_pairs, count(shared_bands) AS found_pairs,
           count(shared_bands) / nullif(count(similarity), 0) AS pair_recall,
           avg(1 - pow(1 - pow(similarity, 5), 10)) AS expected_recall
    FROM range(5, 11) r(t)
    LEFT JOIN (FROM true_pairs LEFT JOIN candidates USING (doc1, doc2))
           ON t = if(union_count = 0, 10, 10 * shared_count // union_count)
    GROUP BY t"""

BANDING_SWEEP = f"""{CORPUS_SEARCH},
    cuts(b, r) AS (VALUES (25, 2), (16, 3), (12, 4), (10, 5), (5, 10)),
    keyed AS (
        SELECT b, r, doc, hash_no // r AS band, string_agg(hash_value, '' ORDER BY hash_no) AS k
        FROM signatures, cuts WHERE hash_no < b * r GROUP BY 1, 2, 3, 4),
    proposed AS (
        SELECT DISTINCT b, r, x.doc AS doc1, y.doc AS doc2
        FROM keyed x JOIN keyed y USING (b, r, band, k) WHERE x.doc < y.doc)
    SELECT b AS bands, r AS band_rows, count(doc1) AS candidates, count(similarity) AS matches,
           count(similarity) / nullif(count(doc1), 0) AS pair_precision,
           count(similarity) / (SELECT nullif(count(*), 0) FROM true_pairs) AS pair_recall
    FROM cuts LEFT JOIN (FROM proposed LEFT JOIN true_pairs USING (doc1, doc2)) USING (b, r)
    GROUP BY b, r"""

SHINGLE_SIZE_SWEEP = " UNION ALL ".join(f"""SELECT * FROM ({search(CORPUS, size)}
    SELECT {size} AS shingle_size, (SELECT count(*) FROM candidates) AS candidates,
           count(*) AS matches,
           coalesce(len(list_distinct(list(doc1) || list(doc2))), 0) AS connected_docs,
           avg(similarity) AS avg_similarity
    FROM matches)""" for size in (1, 2, 3))

METHOD_AGREEMENT = f"""{CORPUS_SEARCH},
    worded AS MATERIALIZED (
        SELECT doc, len(w) AS size, unnest(w) AS word
        FROM (SELECT doc, list_distinct({words("text")}) AS w FROM sets)),
    by_words AS (
        SELECT a.doc AS doc1, b.doc AS doc2, count(*) / (a.size + b.size - count(*)) AS score
        FROM worded a JOIN worded b USING (word) WHERE a.doc < b.doc GROUP BY 1, 2, a.size, b.size)
    SELECT doc1, doc2, coalesce(similarity, 0) AS shingle_similarity,
           coalesce(score, 0) AS word_similarity,
           CASE WHEN word_similarity < 0.5 THEN 'shingles_only'
                WHEN shingle_similarity < 0.5 THEN 'words_only' ELSE 'both' END AS verdict
    FROM overlapping FULL JOIN by_words USING (doc1, doc2)
    WHERE similarity >= 0.5 OR score >= 0.5"""

JACCARD_SIMILARITY = f"""{_REVIEWED_PAIRS}
    SELECT review_id, shared_count, union_count, similarity
    FROM pair_reviews LEFT JOIN listed USING (review_id)"""

SIGNATURE_AGREEMENT = f"""{_REVIEWED_PAIRS},
    agreeing AS (
        SELECT review_id, similarity, count_if(a.hash_value = b.hash_value)::INT AS equal_values
        FROM listed JOIN signatures a ON a.doc = doc1
        JOIN signatures b ON b.doc = doc2 AND a.hash_no = b.hash_no GROUP BY 1, 2)
    SELECT review_id, equal_values, equal_values / 50 AS estimate, similarity
    FROM pair_reviews LEFT JOIN agreeing USING (review_id)"""

LEARN_MATCH_THRESHOLD = f"""{_REVIEWED_PAIRS},
    errors AS (
        SELECT t::INT AS threshold_pct, count(*) AS examples,
               count(*) FILTER (similarity >= t / 100 AND NOT is_copy) AS false_copies,
               count(*) FILTER (similarity < t / 100 AND is_copy) AS missed_copies
        FROM listed, range(101) r(t) WHERE is_copy IS NOT NULL GROUP BY t)
    SELECT *, (SELECT false_copies + missed_copies FROM errors WHERE threshold_pct = 50)
           AS default_errors
    FROM errors ORDER BY false_copies + missed_copies, threshold_pct LIMIT 1"""
