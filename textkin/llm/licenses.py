"""Detection of licence notices and identifier tags in text.

An Aho-Corasick automaton matches all notice phrases and tags in a single pass over a batch's words,
ignoring case, punctuation and line breaks. The expression following a tag is parsed and evaluated.
The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    flatten,
    lit,
    sort_array,
)

from textkin.llm import license_expressions as expressions
from textkin.llm.batches import Words, map_texts, sizes_to_offsets

# Names of the four most common licences, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The base phrases, plus other licence names and distinctive excerpts from licence texts.
PHRASES = {
    **BASE_PHRASES,
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache software license": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

# Tags that are followed by a colon and a licence expression.
TAGS = ("spdx license identifier", "license expression")

_AFTER_TAG = re.compile(rb"\w+[\"']?[ \t]*[:=][ \t\"']*([^\r\n]*)")
_NOTICE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCHEMA = (
    "n_words long, notices array<struct<"
    "word: long, phrase: string, expression: string, labels: array<string>, restriction: double>>"
)


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Return ``doc_id, n_words, notices, labels, score`` per row, including null and duplicate ids.

    ``notices`` lists every phrase or tag match, including overlaps, by its starting ``word`` index.
    ``labels`` holds their distinct licence families. ``score`` is their maximum restriction, from 0
    for a text with no notice (including empty or null text) to 1 for all rights reserved. Malformed
    expressions and unrecognised identifiers are labelled ``unknown``.
    """
    tokenized = Words(pa.array(phrases.keys(), pa.string()))
    if not tokenized.counts.all():
        raise ValueError("every phrase needs a word")
    normalized_phrases = tokenized.phrases(
        tokenized.first[:-1], tokenized.first[1:]
    ).to_pylist()
    label_by_phrase = dict(zip(normalized_phrases, phrases.values()))
    automaton = ahocorasick.Automaton()
    for phrase in (*label_by_phrase, *TAGS):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> list:
        words = Words(texts)
        notices = [[] for _ in range(len(texts))]
        # Iterate in reverse so that an expression can end where the next tag on its line starts.
        next_tag_start = len(words.data)
        for first, last, phrase in sorted(
            _find_phrase_spans(automaton, words), reverse=True
        ):
            text_idx = words.owner[first]
            if phrase in TAGS:
                stop = min(next_tag_start, words.text_offsets[text_idx + 1])
                if not (
                    match := _AFTER_TAG.match(words.data, words.starts[last], stop)
                ):
                    continue
                next_tag_start = words.starts[first]
                terms = _parse_tag_terms(match[1].decode())
            else:
                label = label_by_phrase[phrase]
                terms = None, [label], expressions.get_license_terms(label).restriction
            notices[text_idx].append((first - words.first[text_idx], phrase, *terms))
        return [
            words.counts,
            pa.array([matches[::-1] for matches in notices], pa.list_(_NOTICE)),
        ]

    return map_texts(documents, scan_batch, _SCHEMA).select(
        "*",
        sort_array(array_distinct(flatten("notices.labels"))).alias("labels"),
        coalesce(array_max("notices.restriction"), lit(0.0)).alias("score"),
    )


def _find_phrase_spans(
    automaton: ahocorasick.Automaton, words: Words
) -> Iterator[tuple[int, int, str]]:
    """Yield the first word index, last word index and phrase of each match within a single text."""
    [joined_words] = words.phrases(words.first[:1], words.first[-1:]).to_pylist()
    space_offsets = sizes_to_offsets(pc.utf8_length(words.values).to_numpy() + 1)
    for end, phrase in automaton.iter(f" {joined_words} "):
        last = int(np.searchsorted(space_offsets, end)) - 1
        first = last - phrase.count(" ")
        if words.owner[first] == words.owner[last]:
            yield first, last, phrase


def _parse_tag_terms(line: str) -> tuple[str, list[str], float]:
    tokens = list(expressions.tokenize_expression(line))
    # The tag itself may be in parentheses, so drop an unmatched trailing one.
    if tokens[-1:] == [")"] and tokens.count(")") > tokens.count("("):
        tokens.pop()
    try:
        terms = expressions.evaluate(expressions.to_postfix(tokens))
    except ValueError:
        terms = expressions.get_license_terms("unknown")
    return " ".join(tokens), sorted(terms.labels), terms.restriction
