"""DuckDB SQL for the inputs and definitions shared across queries.

The reference SQL is deliberately naive: it considers all pairs, uses strings instead of hashes and
does not collapse duplicates, so it shares no optimizations with the code that it validates.
"""

from textkin.functions.stop_words import SHINGLE_STOP_WORDS, WORD_SET_STOP_WORDS

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\pZ"


def stripped(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def lowered(text: str) -> str:
    """Return SQL that lowercases text, adding the dotted I and final sigma rules DuckDB omits."""
    final_sigma_expr = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma_expr}, 'İ', 'i' || chr(775)))"


def tokens(text: str, pattern: str = "[a-z]+", stop_words: tuple[str, ...] = ()) -> str:
    """Return SQL that tokenizes text and removes any stop words."""
    tokens_expr = f"regexp_extract_all({lowered(text)}, '{pattern}')"
    return (
        f"list_filter({tokens_expr}, lambda w: w NOT IN {stop_words})"
        if stop_words
        else tokens_expr
    )


def shingles(text: str, size: int = 2, pattern: str = "[a-z]+") -> str:
    """Return SQL for the list of distinct shingles in a text."""
    shifted_tokens = ", ".join(f"t[{i}:]" for i in range(1, size + 1))
    shingle_fields = ", ".join(f"run[{i}]" for i in range(1, size + 1))
    return f"""list_transform([{tokens(text, pattern, SHINGLE_STOP_WORDS)}], lambda t:
        list_distinct(list_transform(
            list_zip({shifted_tokens})[: greatest(len(t) - {size} + 1, 1)],
            lambda run: concat_ws(' ', {shingle_fields}))))[1]"""


def words(text: str) -> str:
    """Return SQL for the list of tokens used to build a text's word set."""
    return tokens(text, "[a-z0-9_]+", WORD_SET_STOP_WORDS)


def jaccard(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two lists."""
    return f"""CASE WHEN len({left}) + len({right}) = 0 THEN 1.0
        ELSE len(list_intersect({left}, {right})) / len(list_distinct({left} || {right})) END"""


def histogram(query: str, num_bins: int) -> str:
    """Return SQL for an equal-width histogram of a single-column query."""
    return f"""
    WITH xs(x) AS MATERIALIZED (FROM ({query}) t(x) WHERE x IS NOT NULL),
    span AS (
        SELECT (min(x) - if(min(x) = max(x), 0.5, 0))::DOUBLE AS lo,
               (max(x) + if(min(x) = max(x), 0.5, 0))::DOUBLE AS hi
        FROM xs HAVING count(*) > 0),
    filled AS (
        SELECT least(floor((x - lo) / (hi - lo) * {num_bins}), {num_bins - 1}) AS bin, count(*) AS n
        FROM xs, span GROUP BY 1)
    SELECT b::INT AS bin, lo + (hi - lo) * b / {num_bins} AS bin_low,
           lo + (hi - lo) * (b + 1) / {num_bins} AS bin_high, coalesce(n, 0) AS frequency
    FROM span, range({num_bins}) r(b) LEFT JOIN filled ON bin = b"""


def search(documents_query: str, shingle_size: int = 2, pattern: str = "[a-z]+") -> str:
    """Return the CTEs that derive ``matches`` from ``doc, text``. The caller appends a SELECT."""
    return f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc, text, {shingles("text", shingle_size, pattern)} AS s
        FROM ({documents_query}) t(doc, text) WHERE text IS NOT NULL),
    held AS (SELECT doc, len(s) AS size, unnest(s) AS shingle FROM sets),
    signatures AS MATERIALIZED (
        SELECT doc, i::INT AS hash_no,
               coalesce(min(md5('seed_' || i || '|' || shingle)), repeat('0', 32)) AS hash_value
        FROM sets LEFT JOIN held USING (doc), range(50) r(i) GROUP BY doc, i),
    bands AS MATERIALIZED (
        SELECT doc, hash_no // 5 AS band, string_agg(hash_value, '' ORDER BY hash_no) AS band_key
        FROM signatures GROUP BY 1, 2),
    buckets AS (
        SELECT band, band_key, min(doc) AS first_member, count(*) AS bucket_size
        FROM bands GROUP BY 1, 2),
    candidates AS (
        SELECT a.doc AS doc1, b.doc AS doc2, count(*)::INT AS shared_bands
        FROM bands a JOIN bands b USING (band, band_key) WHERE a.doc < b.doc GROUP BY 1, 2),
    scored AS (
        SELECT doc1, doc2, len(list_intersect(a.s, b.s)) AS shared_count,
               len(list_distinct(a.s || b.s)) AS union_count, {jaccard("a.s", "b.s")} AS similarity
        FROM candidates JOIN sets a ON a.doc = doc1 JOIN sets b ON b.doc = doc2),
    matches AS (SELECT doc1, doc2, similarity FROM scored WHERE similarity >= 0.5),
    overlapping AS (
        SELECT a.doc AS doc1, b.doc AS doc2, count(*) AS shared_count,
               a.size + b.size - count(*) AS union_count, shared_count / union_count AS similarity
        FROM held a JOIN held b USING (shingle) WHERE a.doc < b.doc GROUP BY 1, 2, a.size, b.size
        UNION ALL
        SELECT a.doc, b.doc, 0, 0, 1.0 FROM sets a, sets b
        WHERE a.doc < b.doc AND len(a.s) = 0 AND len(b.s) = 0),
    true_pairs AS (FROM overlapping WHERE similarity >= 0.5)"""


def _strict_json_object(text: str) -> str:
    """Return SQL to parse a JSON object, rejecting the NaN and trailing commas DuckDB allows."""
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {text}::JSON END"""


def _json_member(json_object: str, key: str) -> str:
    """Return SQL that extracts a JSON member, taking the last value if the key is duplicated."""
    return f"(SELECT arg_max(e.value, e.id) FROM json_each({json_object}) e WHERE e.key = '{key}')"


def _json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def filename_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp for use in generated filenames."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y%m%d_%H%M%S_%f')"


CORPUS = "SELECT filename, text FROM corpus_docs"

CORPUS_SEARCH = search(CORPUS)

SAVED_PAIRS = r"""
    SELECT doc1, doc2,
           CASE WHEN regexp_full_match(similarity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(similarity AS DOUBLE))
                THEN try_cast(similarity AS DOUBLE) END AS similarity
    FROM saved_pairs WHERE doc1 != '' AND doc2 != ''"""

LOADED_FILES = r"""
    SELECT path AS filename,
           regexp_replace(decode(content, 'ignore'), '\r\n?', chr(10), 'g') AS text
    FROM raw_files WHERE regexp_full_match(path, '[^/\\]*\.txt') AND content IS NOT NULL"""

UPLOAD_ITEMS = rf"""
    WITH bodies AS (
        SELECT request_id, received_at, coalesce({_strict_json_object("payload")}, '{{}}') AS body
        FROM upload_requests),
    modes AS (
        SELECT *, list_contains(json_keys(body), 'documents') AS is_batch,
               {_json_member("body", "documents")} AS listed FROM bodies),
    lists AS (
        SELECT *, CASE WHEN NOT is_batch THEN [body]
                       WHEN json_type(listed) = 'ARRAY' THEN listed -> '$[*]' ELSE [] END AS items
        FROM modes),
    numbered AS (SELECT *, unnest(range(greatest(len(items), 1)))::INT AS item_no FROM lists),
    members AS (
        SELECT request_id, item_no, received_at, is_batch, len(items) AS item_count,
               {_json_member("items[item_no + 1]", "text")} AS sent_text,
               {_json_member("items[item_no + 1]", "filename")} AS sent_name FROM numbered),
    cleaned AS (
        SELECT *, nullif({stripped(_json_string("sent_text"))}, '') AS text,
               {_json_string("sent_name")} AS given_name,
               list_filter(regexp_split_to_array(given_name, '[/\\]'),
                           lambda p: p NOT IN ('', '.'))[-1] AS piece FROM members),
    named AS (SELECT *, nullif({stripped("piece")}, '') AS own FROM cleaned)
    SELECT request_id, item_no, received_at, if(is_batch, 'batch', 'single') AS upload_mode,
           CASE WHEN text IS NOT NULL THEN 'saved'
                WHEN is_batch AND item_count > 0 THEN 'skipped' ELSE 'rejected' END AS status,
           given_name, own IS NULL AS name_generated, text,
           CASE WHEN text IS NULL THEN NULL
                WHEN own IS NULL
                THEN concat_ws('_', 'api', {filename_timestamp("received_at")}, request_id, item_no)
                     || '.txt'
                WHEN own ILIKE '%.txt' THEN own ELSE own || '.txt' END AS filename
    FROM named"""

SAVED_UPLOADS = f"SELECT * FROM ({UPLOAD_ITEMS}) WHERE status = 'saved'"

LATEST_UPLOADS = f"""
    SELECT filename, last(text ORDER BY received_at, request_id, item_no) AS text,
           count(*) AS uploads
    FROM ({SAVED_UPLOADS}) GROUP BY filename"""


def parsed_messages(records: str) -> str:
    """Return SQL that parses status, ID and text from ``msg_offset, sent_at, value`` records."""
    return rf"""
    WITH records AS (
        SELECT DISTINCT msg_offset, sent_at, try(decode(value)) AS raw FROM {records}),
    bodies AS (SELECT *, {_strict_json_object("raw")} AS body FROM records),
    members AS (
        SELECT *, {_json_member("body", "text")} AS sent_text, {_json_member("body", "doc_id")} AS sent_id
        FROM bodies)
    SELECT msg_offset, sent_at, {_json_string("sent_text")} AS text,
           CASE WHEN body IS NULL THEN 'malformed' WHEN text IS NULL THEN 'no_text' ELSE 'ok'
           END AS status,
           CASE WHEN text IS NULL THEN NULL
                WHEN regexp_full_match(sent_id::VARCHAR, '-?\d+') THEN sent_id::VARCHAR
                ELSE {_json_string("sent_id")} END AS doc_id
    FROM members"""


def accepted_messages(records: str) -> str:
    """Return SQL for valid, non-blank messages, with text stripped and filenames assigned."""
    return f"""
    SELECT msg_offset, sent_at, id AS doc_id, id || '.txt' AS filename, body AS text, id_generated
    FROM (
        SELECT *, {stripped("text")} AS body, coalesce(doc_id, '') = '' AS id_generated,
               if(id_generated, concat_ws('_', 'doc', {filename_timestamp("sent_at")}, msg_offset), doc_id)
               AS id
        FROM ({parsed_messages(records)}))
    WHERE body != ''"""


PARSED_MESSAGES = parsed_messages("doc_messages")

ACCEPTED_MESSAGES = accepted_messages("doc_messages")
