"""DuckDB equivalent of the training-data query that can be expressed entirely in SQL."""

BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT 'document' AS side, CAST(doc_id AS VARCHAR) AS id, text FROM documents
    UNION ALL
    SELECT 'item', CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM worded
    WHERE side = 'item' AND len(words) > 0
), item_runs AS (
    SELECT DISTINCT id AS item_id, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS run
    FROM items
), document_words AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded WHERE side = 'document'
), document_runs AS (
    SELECT id, place, size, array_to_string(ahead[1:size], ' ') AS run
    FROM (
        SELECT id, place, list(word) OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM document_words
    ) JOIN (SELECT DISTINCT size FROM items) ON size <= len(ahead)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS found
    FROM (
        SELECT id, item_id, unnest(range(place, place + size)) AS place
        FROM document_runs JOIN item_runs USING (run)
    )
    GROUP BY id
)
SELECT
    CAST(id AS BIGINT) AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    coalesce(n_hit, 0) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
"""
