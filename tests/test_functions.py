"""Test the column expressions against hand-computed values and their Python equivalents."""

import hashlib
import json
import random
import sys
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from tests.support import brute_force
from tests.support.awkward_rows import TEXTS, random_text
from textkin.functions import (
    formats,
    md5,
    minhash,
    names,
    similarity,
    strict_json,
    text,
)
from textkin.functions.stop_words import SHINGLE_STOP_WORDS


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression for each input value."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate


def test_tokens_are_alphabetic_and_exclude_stop_words(apply):
    sentence = (
        "Document similarity with MinHash and LSH detects near-duplicate documents!!!"
    )
    assert len(set(SHINGLE_STOP_WORDS)) == 102
    assert apply(text.content_tokens, [sentence, "!!! 123 ###", None]) == [
        "document similarity minhash lsh detects near duplicate documents".split(),
        [],
        None,
    ]


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (1, [["x", "y", "z"], ["x", "y"], ["x"], [], None]),
        (2, [["x y", "y x", "y z"], ["x y"], ["x"], [], None]),
        (3, [["x y x", "y x y", "x y z"], ["x y"], ["x"], [], None]),
    ],
)
def test_shingles_are_distinct_and_short_texts_yield_one_shingle(apply, size, expected):
    tokens = [list("xyxyz"), ["x", "y"], ["x"], [], None]
    assert apply(lambda x: text.shingles(x, size), tokens, "array<string>") == expected


def test_word_and_whitespace_tokens_match_spark_ml(spark):
    samples = [*filter(None, TEXTS), "", " a  b ", "Don't mine_craft 4 YOU", "A\tb\v\f"]
    df = spark.createDataFrame([(sample,) for sample in samples], "text string")
    df = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+").transform(
        df
    )
    df = StopWordsRemover(inputCol="tokens", outputCol="words").transform(df)
    df = Tokenizer(inputCol="text", outputCol="pieces").transform(df)
    actual_df = df.select(
        text.content_words("text"), text.whitespace_tokens(col("text"))
    )
    assert actual_df.collect() == df.select("words", "pieces").collect()


def test_whitespace_handling_matches_python(apply):
    spaces = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
    assert text.WHITE_SPACE == spaces
    samples = [
        f"{space}a{space}{space}b\N{ZERO WIDTH SPACE}{space}" for space in spaces
    ] + [spaces]
    assert apply(text.strip, samples) == [sample.strip() for sample in samples]
    assert apply(text.count_words, samples) == [
        len(sample.split()) for sample in samples
    ]


def test_lenient_decoding_drops_exactly_the_invalid_bytes(apply):
    # Synthetic malformed text: random sequences of bytes at the boundaries of the UTF-8 ranges.
    boundary_bytes = bytes.fromhex("00417f808f909fa0bdbfc0c1c2dfe0e1edeeeff0f1f4f5ff")
    rng = random.Random(1)
    samples = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(12))) for _ in range(3_000)
    ]
    decoded = apply(text.decode_leniently, samples, "binary")
    assert decoded == [sample.decode(errors="ignore") for sample in samples]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.binary(max_size=12), min_size=1),
    st.lists(st.binary(max_size=70), min_size=1),
)
def test_batched_md5_matches_hashlib(prefixes, strings):
    strings += [b"x" * length for length in range(40, 60)]
    for prefix, digests in zip(
        prefixes, md5.prefixed_digests(prefixes, pa.array(strings))
    ):
        expected = b"".join(hashlib.md5(prefix + string).digest() for string in strings)
        assert digests.T.astype(">u4").tobytes() == expected


def test_min_digests_breaks_ties_on_later_words():
    digests = np.array(
        [[1, 1, 1, 2], [5, 4, 4, 0], [0, 9, 9, 0], [0, 8, 7, 0]], np.uint32
    )
    actual = minhash.min_digests(
        digests, np.array([3, 0, 1, 2, 3, 0, 1]), np.array([1, 4, 2])
    )
    assert actual.tolist() == [[2, 0, 0, 0], [1, 4, 9, 7], [1, 4, 9, 8]]


def test_signatures_match_reference_across_slices(apply, monkeypatch):
    monkeypatch.setattr(minhash, "_MD5_SLICE", 50)
    monkeypatch.setattr(md5, "_WIDTH", 16)
    sets = [
        sorted(brute_force.shingle_set(random_text(n, n % 7 * 9))) for n in range(40)
    ] + [["ünï"]]
    signatures = apply(
        lambda x: minhash.md5_signature(x, 102), [*sets, None], "array<string>"
    )
    assert signatures == [
        *(brute_force.signature(shingles, 102) for shingles in sets),
        None,
    ]


def test_known_signature_value(apply):
    [signature] = apply(minhash.md5_signature, [["minhash"]], "array<string>")
    assert (len(signature), signature[0].hex()) == (
        50,
        "3ddf2728a48a8cd87c6ef79215964173",
    )


def test_band_keys_distinguish_bands_and_ignore_trailing_values(apply):
    signatures = [
        [bytes([n]) * 16 for n in values] for values in (b"ababx", b"ababy", b"baabx")
    ]
    keys = apply(lambda x: minhash.band_keys(x, 5, 2, 2), signatures, "array<binary>")
    first, second, third = keys
    assert first == second
    assert first[0] != first[1]
    assert (third[0] == first[0], third[1] == first[1]) == (False, True)


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_fast_band_keys_collide_at_theoretical_rate(apply, rows):
    rng = random.Random(2)
    elements = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    overlapping_sets = [elements[:30], elements[10:]]
    keys = apply(
        lambda x: minhash.fast_band_keys(x, 4_000, rows, 7),
        overlapping_sets,
        "array<long>",
    )
    first, second = keys
    assert len(set(first)) == 4_000
    assert np.mean(np.equal(first, second)) == pytest.approx(0.5**rows, abs=0.025)


def test_jaccard(apply):
    pairs = [("ab", "ab"), ("ab", "bc"), ("", ""), ("a", "")]
    pairs = [[list(side) for side in pair] for pair in pairs] + [[["a"], None]]
    scores = apply(
        lambda x: similarity.jaccard(x[0], x[1]), pairs, "array<array<string>>"
    )
    assert scores == [1.0, 1 / 3, 1.0, 0.0, None]


def test_fingerprints_ignore_order_and_distinguish_different_sets(apply):
    sets = [["a", "b"], ["b", "a"], ["a b"], ["ab"], ["", "a", "b"], [""], []]
    first, *others = apply(similarity.fingerprint, sets, "array<string>")
    assert first == others[0]
    assert len(set(others)) == len(others)


def test_slider_step_is_exact_at_every_position(apply):
    scores = [
        float(np.nextafter(n / 100, side))
        for n in range(101)
        for side in (-1, n / 100, 2)
    ]
    scores += [1e300, -1e300]
    expected = [
        max((n for n in range(101) if score >= n / 100), default=None)
        for score in scores
    ]
    assert apply(similarity.slider_step, [*scores, None], "double") == [*expected, None]


def test_four_decimals_matches_python_rounding(apply):
    scores = [n / 20_000 for n in range(20_001)] + [1234.5]
    assert apply(formats.four_decimals, scores, "double") == [
        f"{score:.4f}" for score in scores
    ]


def test_timestamps_are_formatted_in_utc_regardless_of_session_time_zone(apply):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        datetime(2026, 11, 1, 4, 0, 0, 250, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ]
    expected_for_filenames = [
        f"{timestamp:%Y%m%d_%H%M%S_%f}" for timestamp in timestamps
    ]
    assert apply(formats.name_stamp, timestamps, "timestamp") == expected_for_filenames
    expected_iso = [
        timestamp.replace(tzinfo=None).isoformat() for timestamp in timestamps
    ]
    assert apply(formats.iso_stamp, timestamps, "timestamp") == expected_iso


def test_clean_filename_sanitises_paths_and_is_idempotent(apply):
    raw_names = [
        "../x/a",
        "A.TXT",
        "a.md",
        "c:\\d\\ e ",
        "f/./",
        "a.txt\n",
        " ",
        "",
        None,
    ]
    cleaned = [
        "a.txt",
        "A.TXT",
        "a.md.txt",
        "e.txt",
        "f.txt",
        "a.txt",
        None,
        None,
        None,
    ]
    assert apply(names.clean_filename, raw_names) == cleaned
    assert apply(names.clean_filename, cleaned) == cleaned


def test_pathological_json_does_not_fail_the_batch(apply):
    # Synthetic malformed messages.
    values = [
        '{"text": "half \\ud800 pair"}',
        "[" * 100_000,
        '{"doc_id": %s}' % ("9" * 5_000),
    ]
    assert apply(strict_json.read_message, values) == [
        (True, None, "half \N{REPLACEMENT CHARACTER} pair"),
        (False, None, None),
        (True, "9" * 5_000, None),
    ]


def test_read_message_matches_strict_json_parser(apply):
    def parse_strict(value):
        try:
            body = json.loads(value, parse_constant=int)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            return False, None, None
        doc_id = body.get("doc_id")
        text = body.get("text")
        doc_id = str(doc_id) if type(doc_id) in (int, str) else None
        return True, doc_id, text if isinstance(text, str) else None

    # Generate synthetic messages, then corrupt most of them at a single position.
    rng, values = random.Random(1), []
    keys = ['"text"', '"doc_id"', '"te\\u0078t"', '"@text"', '"end"']
    literals = (
        r"""7 -0 1e2 true null "" "7" "@" "a\\" "\"\n" {"text":"x"} ["é"] NaN""".split()
    )
    fuzz_tokens = [
        "",
        "",
        '"',
        "\\",
        ",",
        "\t",
        "}",
        "]",
        "'",
        ',{"end":0}]',
        ",{}",
        "0",
        "/**/",
    ]
    for _ in range(3_000):
        pairs = (
            f"{rng.choice(keys)}:{rng.choice(literals)}"
            for _ in range(rng.randrange(4))
        )
        value = "{" + ",".join(pairs) + "}"
        position = rng.choice([len(value), rng.randrange(len(value))])
        values.append(value[:position] + rng.choice(fuzz_tokens) + value[position:])
    assert apply(strict_json.read_message, values) == list(map(parse_strict, values))
