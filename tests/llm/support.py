"""DataFrame builders, edge-case rows and reference implementations for the operator tests."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql.functions import lit

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key keys score label labels ids words fingerprint blob row salt blocks findings spans "
    "data masked component_id n_words items point cell rank"
).split() + ["odd.name with `marks`"]

# Covers null and duplicate ids; null, blank and very long texts; and exact duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "this row comes twice"),
    (9004, "this row comes twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (9006, "\x00 ÄÖÜ İß 日本語 😀   é"),
    (9007, " ".join(f"long{n % 977}x{n % 13}" for n in range(120_000))),
    (9008, "z" * 20_000),
    (9009, "line\n" * 5_000),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, **types):
    """Create a three-partition DataFrame with extra null columns to expose name collisions."""
    schema = pa.schema(types or {"doc_id": pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_cols = (
        lit(None).cast("string").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in types
    )
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_cols)


def create_labels_df(spark, rows):
    """Create a DataFrame from ``(doc_id, label)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def to_multiset(rows):
    """Return the rows as a multiset, converting nested lists to hashable tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` synthetic words with few duplicates."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def alphanumeric_words(text):
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def simhash(text, length=3):
    """Compute the unsigned SimHash fingerprint of a text, one bit at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    shingles = Counter(" ".join(words[start : start + length]) for start in starts)
    hashes = [
        (xxhash.xxh64_intdigest(s.encode(), 42), count) for s, count in shingles.items()
    ]
    bit_counts = (
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(starts)
    )


def brute_force_components(fingerprints, radius):
    """Map each distinct fingerprint to a representative of its connected component."""
    components = {}
    for root in set(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        for current in frontier:
            for candidate in fingerprints:
                if (
                    candidate not in components
                    and (current ^ candidate).bit_count() <= radius
                ):
                    components[candidate] = root
                    frontier.append(candidate)
    return components


def find_base_secrets(text):
    """Return ``(kind, start, end)`` for each match of the three base rules, sorted by start."""
    assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assign_regex, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])
