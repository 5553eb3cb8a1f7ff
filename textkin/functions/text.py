"""Column expressions for text decoding, tokenization and shingling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    call_function,
    decode,
    encode,
    expr,
    get,
    is_valid_utf8,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    when,
)

from textkin.functions.stop_words import SHINGLE_STOP_WORDS, WORD_SET_STOP_WORDS
from textkin.settings import require_positive

# Unicode whitespace and the four separator controls U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_TOKEN_PATTERNS = {"ascii": "[a-z]+", "unicode": r"[\p{L}\p{M}]+"}

# Well-formed UTF-8 multi-byte sequences (RFC 3629, section 4).
_MULTI_BYTE_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def bind(value: Column | str, name: str, sql_expr: str) -> Column:
    """Evaluate ``sql_expr`` with ``name`` bound to ``value``, computed only once per row."""
    return get(
        call_function("transform", array(value), expr(f"{name} -> {sql_expr}")), 0
    )


def decode_leniently(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping any that are not part of a well-formed sequence."""
    raw_text = content.cast("string")
    # Latin-1 maps each byte to one character, which lets a regular expression work on bytes.
    repaired = regexp_replace(
        decode(content, "ISO-8859-1"), rf"({_MULTI_BYTE_SEQUENCE})|[\x80-\xFF]", "$1"
    )
    return when(is_valid_utf8(raw_text), raw_text).otherwise(
        encode(repaired, "ISO-8859-1").cast("string")
    )


def normalize_line_breaks(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def count_words(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"[^\p{IsWhite_Space}\x1C-\x1F]+")).cast("long")


def letter_tokens(text: Column | str, alphabet: str = "ascii") -> Column:
    """Extract lowercase alphabetic tokens in order, treating other characters as delimiters."""
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERNS[alphabet]), 0)


def word_tokens(text: Column | str) -> Column:
    """Lowercase the text and extract tokens of a-z, digits and underscores, in order."""
    return regexp_extract_all(lower(text), lit("[a-z0-9_]+"), 0)


def whitespace_tokens(text: Column) -> Column:
    """Lowercase the text and split on each ASCII whitespace character, matching Spark ML.

    Empty tokens are kept unless trailing. An empty string yields one empty token.
    """
    trimmed = rtrim(text, lit(" \t\n\v\f\r"))
    is_whitespace_only = (trimmed == "") & (text != "")
    return when(is_whitespace_only, array()).otherwise(split(lower(trimmed), r"\s"))


def without_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove ``stop_words`` from the tokens, preserving order and duplicates."""
    if not all(word.isalnum() for word in stop_words):
        raise ValueError("stop words must consist of letters and digits")
    stop_words_sql = ", ".join(f"'{word}'" for word in stop_words)
    return call_function(
        "filter", tokens, expr(f"token -> token NOT IN ({stop_words_sql})")
    )


def content_tokens(text: Column | str, alphabet: str = "ascii") -> Column:
    """Return alphabetic tokens for shingling, with stop words removed."""
    return without_words(letter_tokens(text, alphabet), SHINGLE_STOP_WORDS)


def content_words(text: Column | str) -> Column:
    """Return word tokens for building word sets, with stop words removed."""
    return without_words(word_tokens(text), WORD_SET_STOP_WORDS)


def shingles(tokens: Column | str, size: int = 2) -> Column:
    """Return the distinct n-grams of ``size`` tokens, each joined by spaces.

    Fewer than ``size`` tokens yield one short shingle, and an empty array yields none.
    """
    require_positive(size=size)
    next_tokens_sql = "".join(
        f", ' ', words[at + {offset}]" for offset in range(1, size)
    )
    ngrams_sql = f"""CASE WHEN size(words) = 0 THEN words
        WHEN size(words) < {size} THEN array(array_join(words, ' '))
        ELSE transform(
            slice(words, 1, size(words) - {size - 1}), (opener, at) -> concat(opener{next_tokens_sql}))
        END"""
    return array_distinct(bind(tokens, "words", ngrams_sql))


def text_shingles(text: Column | str, size: int = 2, alphabet: str = "ascii") -> Column:
    """Tokenize the text and return its distinct shingles."""
    return shingles(content_tokens(text, alphabet), size)
