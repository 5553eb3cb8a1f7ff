"""DuckDB reference queries for the final state of the streaming consumers."""

from textkin.plans.ingestion_sql import FOLDER_NEAR_DUPLICATES_JOB
from textkin.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    LATEST_UPLOADS,
    LOADED_FILES,
    PARSED_MESSAGES,
    SAVED_UPLOADS,
    accepted_messages,
    search,
    stripped,
)

# All versions of each document, from the corpus or the stream, with their arrival dates.
_VERSIONS = f"""
    SELECT {{'filename': filename, 'sent': false, 'msg_offset': 0::BIGINT,
             'day': DATE '0001-01-01'}}, text
    FROM corpus_docs
    UNION ALL
    SELECT {{'filename': filename, 'sent': true, 'msg_offset': msg_offset,
             'day': make_timestamp(epoch_us(sent_at))::DATE}}, text
    FROM ({ACCEPTED_MESSAGES})"""

_DEDUPLICATED_DELIVERIES = """(
    SELECT partition_no || '_' || record_offset AS msg_offset, min(arrived_at) AS sent_at,
           first(value ORDER BY arrived_at) AS value
    FROM topic_deliveries GROUP BY 1)"""

# All writes to the shared store. `place` is the sort key that orders the writes to each filename.
_WRITES = f"""
    SELECT filename, text, NULL AS writer, NULL::TIMESTAMPTZ AS written_at, []::BIGINT[] AS place
    FROM corpus_docs
    UNION ALL
    SELECT filename, text, 'folder', modified_at, [epoch_us(modified_at), 0]
    FROM ({LOADED_FILES}) JOIN raw_files ON path = filename
    UNION ALL
    SELECT filename, text, 'upload', received_at, [epoch_us(received_at), 1, request_id, item_no]
    FROM ({SAVED_UPLOADS})
    UNION ALL
    SELECT filename, text, 'message', sent_at,
           [epoch_us(sent_at), 2] || string_split(msg_offset, '_')::BIGINT[]
    FROM ({accepted_messages(_DEDUPLICATED_DELIVERIES)})"""

_DATED_WRITES = f"""
    SELECT {{'filename': filename, 'place': place,
             'day': make_timestamp(epoch_us(written_at))::DATE}}, text
    FROM ({_WRITES})"""

STREAM_DOCUMENTS_RESUME = f"""
    SELECT msg_offset, sent_at, doc_id, text FROM ({PARSED_MESSAGES}) WHERE status = 'ok'"""

STREAM_HOURLY_INTAKE = f"""
    SELECT to_timestamp(epoch_us(sent_at) // 3600000000 * 3600) AS hour_start, count(*) AS messages,
           count(*) FILTER (status = 'malformed') AS malformed,
           count(*) FILTER (status = 'no_text') AS no_text,
           count(*) FILTER (body = '') AS blank, count(*) FILTER (body != '') AS accepted,
           coalesce(sum(length(body)), 0)::BIGINT AS chars
    FROM (SELECT *, {stripped("text")} AS body FROM ({PARSED_MESSAGES})) GROUP BY 1"""

STREAM_FLUSH_BURSTS = f"""
    WITH gaps AS (
        SELECT sent_at, doc_id,
               epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (ORDER BY sent_at) AS gap
        FROM ({ACCEPTED_MESSAGES})),
    numbered AS (
        SELECT *, count(*) FILTER (gap >= 2000000) OVER (ORDER BY sent_at) AS burst FROM gaps)
    SELECT min(sent_at) AS first_at, max(sent_at) AS last_at,
           make_timestamptz(epoch_us(max(sent_at)) + 2000000) AS flush_at,
           count(*) AS messages, count(DISTINCT doc_id) AS documents
    FROM numbered GROUP BY burst"""

STREAM_INGEST_CORPUS = f"""
    SELECT * FROM (
        SELECT filename, text, msg_offset FROM ({ACCEPTED_MESSAGES})
        UNION ALL SELECT filename, text, NULL FROM corpus_docs)
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY msg_offset DESC NULLS LAST) = 1"""

STREAM_CORPUS_PAIRS = f"{search(STREAM_INGEST_CORPUS)} SELECT * FROM matches"

STREAM_PAIR_CHANGES = f"""{search(_VERSIONS)},
    days AS (SELECT DISTINCT doc.day AS batch_date FROM sets WHERE doc.sent),
    stores AS (
        SELECT batch_date, is_after, max(doc) AS doc
        FROM days, (VALUES (false), (true)) t(is_after), sets
        WHERE doc.day < batch_date OR (is_after AND doc.day = batch_date)
        GROUP BY 1, 2, doc.filename),
    standing AS (
        SELECT a.batch_date, doc1.filename AS doc1, doc2.filename AS doc2,
               max(similarity) FILTER (NOT a.is_after) AS old_similarity,
               max(similarity) FILTER (a.is_after) AS new_similarity
        FROM matches JOIN stores a ON a.doc = doc1
        JOIN stores b ON b.doc = doc2 AND a.batch_date = b.batch_date AND a.is_after = b.is_after
        GROUP BY 1, 2, 3)
    SELECT batch_date, doc1, doc2,
           CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed'
                ELSE 'rescored' END AS change, old_similarity, new_similarity
    FROM standing WHERE old_similarity IS DISTINCT FROM new_similarity"""

STREAM_DUPLICATE_ALERTS = f"""{search(_VERSIONS)}
    SELECT doc1.msg_offset, left(doc1.filename, -4) AS doc_id, doc2.filename AS matched_file,
           similarity
    FROM (FROM matches UNION ALL SELECT doc2, doc1, similarity FROM matches)
    WHERE doc1.sent AND NOT doc2.sent AND doc1.filename != doc2.filename"""

STREAM_FOLDER_PAIRS = f"""
    SELECT doc1, doc2, similarity, if(a.modified_at > b.modified_at, doc1, doc2) AS newer_doc,
           greatest(a.modified_at, b.modified_at) AS newer_at
    FROM ({FOLDER_NEAR_DUPLICATES_JOB})
    JOIN raw_files a ON a.path = doc1 JOIN raw_files b ON b.path = doc2"""

STREAM_UPLOADS_TO_PAIRS = f"{search(LATEST_UPLOADS)} SELECT * FROM matches"

STREAM_SHARED_STORE = f"""
    SELECT filename, text, writer, written_at FROM ({_WRITES})
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY place DESC) = 1"""

STORE_DASHBOARD_JOB = f"""{search(_DATED_WRITES)},
    days AS (SELECT DISTINCT doc.day AS refresh_date FROM sets WHERE doc.day IS NOT NULL),
    stores AS MATERIALIZED (
        SELECT refresh_date, max(doc) AS doc FROM days, sets
        WHERE coalesce(doc.day <= refresh_date, true) GROUP BY 1, doc.filename),
    standing AS (
        SELECT a.refresh_date, count(*) AS pairs, avg(similarity) AS mean, max(similarity) AS best,
               len(list_distinct(list(doc1.filename) || list(doc2.filename))) AS connected
        FROM matches JOIN stores a ON a.doc = doc1
        JOIN stores b ON b.doc = doc2 AND a.refresh_date = b.refresh_date GROUP BY 1)
    SELECT refresh_date, total_docs, coalesce(pairs, 0) AS total_pairs,
           printf('%.4f', coalesce(mean, 0))::DOUBLE AS avg_similarity,
           printf('%.4f', coalesce(best, 0))::DOUBLE AS max_similarity,
           coalesce(connected, 0) AS connected_docs
    FROM (SELECT refresh_date, count(*) AS total_docs FROM stores GROUP BY 1)
    LEFT JOIN standing USING (refresh_date)"""
