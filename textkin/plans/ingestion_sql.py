"""DuckDB SQL for folders, uploads and recorded messages."""

from textkin.plans.inputs_sql import (
    ACCEPTED_MESSAGES,
    LATEST_UPLOADS,
    LOADED_FILES,
    PARSED_MESSAGES,
    SAVED_UPLOADS,
    UPLOAD_ITEMS,
    jaccard,
    search,
    shingles,
)
from textkin.plans.matching_sql import NEAR_DUPLICATE_PAIRS

SCAN_TEXT_CORPUS = LOADED_FILES

SCAN_TEXT_LINES = rf"""
    SELECT filename AS path, left(filename, -4) AS doc_id,
           unnest(generate_series(1, len(lines))) AS line_no, rtrim(unnest(lines), chr(10)) AS line
    FROM (SELECT filename, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines
          FROM ({LOADED_FILES}))"""

FOLDER_SCAN_AUDIT = r"""
    SELECT path, regexp_extract(path, '([^/\\]*)\.txt$', 1) AS doc_id,
           CASE WHEN regexp_matches(path, '[/\\]') THEN 'nested'
                WHEN path NOT LIKE '%.txt' THEN 'other_ending'
                WHEN content IS NULL THEN 'unreadable' ELSE 'loaded' END AS status,
           octet_length(content) AS size_bytes,
           if(status = 'loaded', size_bytes - strlen(decode(content, 'ignore')), NULL)
           AS dropped_bytes
    FROM raw_files"""

FOLDER_NEAR_DUPLICATES_JOB = f"{search(LOADED_FILES)} SELECT * FROM matches"

FOLDER_IMPORT_MERGE = f"""
    SELECT filename, coalesce(f.text, c.text) AS text,
           CASE WHEN f.filename IS NULL THEN 'kept' WHEN c.filename IS NULL THEN 'inserted'
                WHEN f.text = c.text THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM corpus_docs c FULL JOIN ({LOADED_FILES}) f USING (filename)"""

INCREMENTAL_PAIRS_REFRESH = f"""
    SELECT doc1, doc2,
           CASE WHEN o.similarity IS NULL THEN 'added' WHEN n.similarity IS NULL THEN 'removed'
                ELSE 'rescored' END AS change,
           o.similarity AS old_similarity, n.similarity AS new_similarity
    FROM ({NEAR_DUPLICATE_PAIRS}) o
    FULL JOIN ({search(FOLDER_IMPORT_MERGE)} SELECT * FROM matches) n USING (doc1, doc2)
    WHERE o.similarity IS DISTINCT FROM n.similarity"""

UPLOAD_INGEST_JOB = f"""
    SELECT request_id, item_no, upload_mode, status, filename, text FROM ({UPLOAD_ITEMS})"""

UPLOAD_RESPONSES = f"""
    SELECT request_id, if(bool_or(status = 'rejected'), 400, 200) AS status_code,
           min(if(upload_mode = 'batch', 'bad_documents', 'empty_text'))
               FILTER (status = 'rejected') AS error,
           count(*) FILTER (status != 'rejected') AS item_count,
           count(*) FILTER (status = 'saved') AS saved_count,
           count(*) FILTER (status = 'skipped') AS skipped_count
    FROM ({UPLOAD_ITEMS}) GROUP BY request_id"""

SANITIZE_FILENAMES = f"""
    SELECT request_id, item_no, given_name, filename, name_generated FROM ({SAVED_UPLOADS})"""

UPLOAD_STORE_UPSERT = f"""
    SELECT filename, coalesce(u.text, c.text) AS text, coalesce(uploads, 0) AS uploads,
           CASE WHEN c.filename IS NULL THEN 'inserted'
                WHEN u.text IS NULL OR u.text = c.text THEN 'unchanged' ELSE 'updated'
           END AS outcome
    FROM corpus_docs c FULL JOIN ({LATEST_UPLOADS}) u USING (filename)"""

PARSE_DOCUMENT_MESSAGES = (
    f"SELECT msg_offset, status, doc_id, text FROM ({PARSED_MESSAGES})"
)

ASSIGN_DOCUMENT_IDS = f"SELECT * EXCLUDE (sent_at) FROM ({ACCEPTED_MESSAGES})"

REVISION_SIMILARITY = f"""
    WITH versions AS MATERIALIZED (SELECT *, {shingles("text")} AS s FROM ({ACCEPTED_MESSAGES})),
    steps AS (
        SELECT *, row_number() OVER history AS version_no, lag(s) OVER history AS previous_s,
               lag(msg_offset) OVER history AS previous_offset,
               lag(text) OVER history AS previous_text
        FROM versions WINDOW history AS (PARTITION BY doc_id ORDER BY msg_offset))
    SELECT msg_offset, doc_id, version_no, previous_offset,
           {jaccard("s", "previous_s")} AS similarity,
           CASE WHEN text = previous_text THEN 'same' WHEN similarity >= 0.5 THEN 'edited'
                ELSE 'replaced' END AS change
    FROM steps WHERE version_no > 1"""
