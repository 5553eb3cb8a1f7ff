"""DuckDB SQL for tokens, shingles and signatures."""

from textkin.functions.stop_words import SHINGLE_STOP_WORDS
from textkin.plans.inputs_sql import CORPUS_SEARCH, lowered, tokens, words


def _format_tokens_sql(tokens_expr: str) -> str:
    return f"""
    SELECT filename, len(t) AS token_count, array_to_string(t, ' ') AS tokens
    FROM (SELECT filename, {tokens_expr} AS t FROM corpus_docs WHERE text IS NOT NULL)"""


NORMALIZE_TOKENIZE = _format_tokens_sql(tokens("text"))

REMOVE_STOP_WORDS = _format_tokens_sql(tokens("text", stop_words=SHINGLE_STOP_WORDS))

WORD_SHINGLES = f"{CORPUS_SEARCH} SELECT doc AS filename, shingle FROM held"

MINHASH_SIGNATURES = (
    f"{CORPUS_SEARCH} SELECT doc AS filename, hash_no, hash_value FROM signatures"
)

TOKEN_SET_WORDS = f"""
    SELECT filename, len(t) AS token_count, len(w) AS word_count,
           len(list_distinct(w)) AS set_size, array_to_string(w, ' ') AS words
    FROM (SELECT filename, {tokens("text", "[a-z0-9_]+")} AS t, {words("text")} AS w
          FROM corpus_docs WHERE text IS NOT NULL)"""

WHITESPACE_TOKENIZE = rf"""
    WITH pieces AS (
        SELECT snippet_id, text, regexp_split_to_array({lowered("text")}, '[ \t-\r]') AS t
        FROM snippets),
    numbered AS (
        SELECT snippet_id, text, unnest(range(len(t)))::INT AS token_no, unnest(t) AS token
        FROM pieces)
    SELECT snippet_id, token_no, token FROM numbered
    QUALIFY text = ''
         OR token_no <= max(token_no) FILTER (token != '') OVER (PARTITION BY snippet_id)"""
