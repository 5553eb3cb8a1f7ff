"""Query invariants that reference SQL alone cannot verify. Each check is named after its query."""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.support import brute_force
from tests.support.queries import SQL, assert_same_rows, run_sql
from textkin.plans.inputs_sql import ACCEPTED_MESSAGES, CORPUS_SEARCH, SAVED_UPLOADS
from textkin.sources.generator import TOPICS


def check_query_result(name, result, folder):
    """Check a result against the query's reference SQL and invariants; at least one must exist."""
    if name in SQL:
        assert_same_rows(result, run_sql(folder, SQL[name]))
    if name in globals() or name not in SQL:
        globals()[name](_to_tuples(result), folder)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _select(folder, text):
    return _to_tuples(run_sql(folder, text))


def _load_texts(folder, table="corpus_docs"):
    return dict(_select(folder, f"FROM {table} WHERE text IS NOT NULL"))


def _word_sets(texts):
    return {key: set(brute_force.words(text)) for key, text in texts.items()}


def _assert_precision_and_recall(actual, expected, recall_curve, recall_factor):
    """Assert that ``(left, right, score)`` rows are correct and unique, with sufficient recall."""
    by_pair = {(left, right): score for left, right, score in actual}
    assert len(by_pair) == len(actual)
    assert by_pair == {
        pair: pytest.approx(expected.get(pair), abs=1e-15) for pair in by_pair
    }
    assert {pair for pair, score in expected.items() if score == 1} <= set(by_pair)
    assert len(actual) >= recall_factor * sum(map(recall_curve, expected.values())) - 3


def _lsh_recall_curve(tables):
    return lambda score: 1 - (1 - score) ** tables


def fast_near_duplicates(rows, folder):
    expected = {
        (a, b): score for a, b, score in _select(folder, SQL["exact_similarity_join"])
    }
    _assert_precision_and_recall(
        rows, expected, lambda score: 1 - (1 - score**5) ** 10, 0.9
    )


def token_set_similarity_join(rows, folder):
    expected = brute_force.scores_above(_word_sets(_load_texts(folder)), 0.2)
    _assert_precision_and_recall(rows, expected, _lsh_recall_curve(5), 0.8)


def token_set_distance_join(rows, folder):
    sets = {
        n: brute_force.whitespace_set(text)
        for n, text in _load_texts(folder, "snippets").items()
    }
    assert sorted(rows) == sorted((b, a, distance) for a, b, distance in rows)
    self_pairs = sorted(row for row in rows if row[0] == row[1])
    assert self_pairs == [(n, n, 0.0) for n in sorted(sets) if sets[n]]
    actual = [(a, b, 1 - distance) for a, b, distance in rows if a < b]
    _assert_precision_and_recall(
        actual, brute_force.scores_above(sets, 0.4), _lsh_recall_curve(3), 0.8
    )


def token_set_lookup_join(rows, folder):
    snippets, corpus = (
        {
            key: brute_force.whitespace_set(text)
            for key, text in _load_texts(folder, table).items()
        }
        for table in ("snippets", "corpus_docs")
    )
    expected = {
        (snippet_id, name): score
        for snippet_id, snippet_tokens in snippets.items()
        for name, doc_tokens in corpus.items()
        if snippet_tokens
        and (score := brute_force.similarity(snippet_tokens, doc_tokens)) > 0.4
    }
    _assert_precision_and_recall(
        [(a, b, 1 - distance) for a, b, distance in rows],
        expected,
        _lsh_recall_curve(3),
        0.8,
    )


def folder_line_similarity_job(rows, folder):
    dedup_sql = f"SELECT doc_id, min(line_no), line FROM ({SQL['scan_text_lines']}) GROUP BY ALL"
    lines = {
        (doc_id, line_no): line for doc_id, line_no, line in _select(folder, dedup_sql)
    }
    scores = brute_force.scores_above(_word_sets(lines), 0.2)
    expected = {(a, b): score for (a, b), score in scores.items() if a[0] != b[0]}
    _assert_precision_and_recall(
        [(row[:2], row[2:4], row[4]) for row in rows],
        expected,
        _lsh_recall_curve(5),
        0.8,
    )


def _expected_pairs_per_day(folder):
    dedup_sql = f"""
        SELECT make_timestamp(epoch_us(sent_at))::DATE, doc_id, min(msg_offset), text
        FROM ({ACCEPTED_MESSAGES}) GROUP BY ALL"""
    texts_by_day = defaultdict(dict)
    for day, doc_id, offset, text in _select(folder, dedup_sql):
        texts_by_day[day][day, doc_id, offset] = text
    return {
        day: {
            (a, b): score
            for (a, b), score in brute_force.scores_above(
                _word_sets(texts), 0.2
            ).items()
            if a[1] != b[1]
        }
        for day, texts in texts_by_day.items()
    }


def _extract_stream_pairs(rows):
    return [
        ((row[0], row[3], row[1]), (row[0], row[4], row[2]), row[5]) for row in rows
    ]


def stream_microbatch_pairs(rows, folder):
    expected = {
        pair: s
        for pairs in _expected_pairs_per_day(folder).values()
        for pair, s in pairs.items()
    }
    _assert_precision_and_recall(
        _extract_stream_pairs(rows), expected, _lsh_recall_curve(3), 0.7
    )


def stream_latest_results(rows, folder):
    published_days = {row[0] for row in rows}
    assert len(published_days) <= 1
    for day, expected in _expected_pairs_per_day(folder).items():
        if all(day >= published_day for published_day in published_days):
            actual = _extract_stream_pairs(rows) if day in published_days else []
            _assert_precision_and_recall(actual, expected, _lsh_recall_curve(3), 0.5)
    assert [row[6] for row in rows] == [
        "{} <-> {}: {:.4f}".format(*row[3:6]) for row in rows
    ]


def stream_live_topic(rows, folder):
    def normalize_ids(*ids):
        """Sort the ids, masking generated ones as they embed the topic's timestamps and offsets."""
        return sorted(
            re.sub(r"^doc_\d{8}_\d{6}_\d{6}_\d+$", "generated", doc_id)
            for doc_id in ids
        )

    expected = Counter(
        (*normalize_ids(left[1], right[1]), score)
        for pairs in _expected_pairs_per_day(folder).values()
        for (left, right), score in pairs.items()
    )
    actual = Counter((*normalize_ids(*row[2:4]), row[4]) for row in rows)
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(row[2] < row[3] for row in rows)
    assert actual <= expected
    assert all(score < 1 for _, _, score in expected - actual)
    assert (
        len(rows)
        >= 0.7 * sum(_lsh_recall_curve(3)(score) for _, _, score in expected.elements())
        - 3
    )


def sort_pairs(rows, _):
    assert rows == sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[:2])
    )


def lsh_bands(rows, folder):
    expected = {
        (doc, band): key
        for doc, band, key in _select(folder, f"{CORPUS_SEARCH} FROM bands")
    }
    assert sorted(row[:2] for row in rows) == sorted(expected)
    key_pairs = {(key, (band, expected[doc, band])) for doc, band, key in rows}
    assert (
        len(key_pairs)
        == len(dict(key_pairs))
        == len({sql_key for _, sql_key in key_pairs})
    )


def hashed_term_frequencies(rows, folder):
    counts = Counter(
        (name, brute_force.murmur3(word.encode()) % 2**18)
        for name, text in _load_texts(folder).items()
        for word in brute_force.words(text)
    )
    assert sorted(rows) == sorted((*key, count) for key, count in counts.items())


def token_set_minhash_model(rows, folder):
    sets = {
        name: words for name, words in _word_sets(_load_texts(folder)).items() if words
    }
    assert sorted(row[:2] for row in rows) == [
        (name, n) for name in sorted(sets) for n in range(5)
    ]
    signatures = defaultdict(set)
    for name, table, value in rows:
        signatures[name].add((table, value))
    estimates = [
        (score, len(signatures[a] & signatures[b]) / 5)
        for (a, b), score in brute_force.pairwise_similarities(sets).items()
    ]
    assert all(estimate == 1 for score, estimate in estimates if score == 1)
    assert (
        fmean([estimate for score, estimate in estimates if score == 0] or [0]) < 0.01
    )
    assert (
        abs(
            fmean(
                [estimate - score for score, estimate in estimates if score > 0.2]
                or [0]
            )
        )
        < 0.2
    )


def evaluation_job(rows, folder):
    [(num_docs, _, num_candidates, _)] = _select(folder, SQL["run_metrics"])
    expected = (
        [(num_docs, math.comb(num_docs, 2), num_candidates)] if num_docs > 1 else []
    )
    assert [row[:3] for row in rows] == expected
    assert all(min(row[3:]) > 0 for row in rows)


def approx_corpus_counts(rows, folder):
    texts = list(_load_texts(folder).values())
    values_by_measure = {
        "texts": texts,
        "tokens": [token for text in texts for token in brute_force.tokens(text)],
        "shingles": [
            shingle for text in texts for shingle in brute_force.shingle_set(text)
        ],
    }
    assert sorted(rows) == [
        (measure, len(values), pytest.approx(len(set(values)), rel=0.03))
        for measure, values in sorted(values_by_measure.items())
    ]


def approx_score_quantiles(rows, folder):
    pairs = _select(folder, SQL["scan_pair_results"])
    values = sorted(score for _, _, score in pairs if score is not None)
    assert [(pct, count) for pct, _, count in rows] == [
        (pct, len(values)) for pct in (1, 10, 25, 50, 75, 90, 99)
    ]
    for pct, score, count in rows:
        assert score in values or (score is None and not values)
        tolerance = 0.001 * count + 1
        min_rank = bisect_left(values, score) + 1
        max_rank = bisect_right(values, score)
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def upload_publish_messages(rows, folder):
    uploads_sql = f"""
        SELECT request_id, item_no, filename, text, make_timestamp(epoch_us(received_at))
        FROM ({SAVED_UPLOADS})"""
    assert sorted(row[:6] for row in rows) == sorted(
        (request_id, item_no, filename[:-4], filename, text, received_at.isoformat())
        for request_id, item_no, filename, text, received_at in _select(
            folder, uploads_sql
        )
    )
    for row in rows:
        assert json.loads(row[6]) == dict(
            zip(("doc_id", "filename", "text", "timestamp"), row[2:])
        )


def generate_corpus(rows, folder):
    [(count,)] = _select(folder, "SELECT count(*) FROM corpus_docs")
    assert sorted(row[:2] for row in rows) == [
        (n, f"doc_{n:06d}") for n in range(count)
    ]
    for doc_no, _, primary_topic, secondary_topic, text in rows:
        prefix, suffix = text.split(". It also references ")
        assert prefix == f"Document {doc_no} discusses {TOPICS[primary_topic]}"
        assert suffix == TOPICS[secondary_topic] + "."
    pair_counts = Counter(row[2] * 5 + row[3] for row in rows)
    assert all(
        abs(pair_counts[code] - count / 25) <= math.sqrt(count) + 2
        for code in range(25)
    )
