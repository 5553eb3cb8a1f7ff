"""Validated settings for shingle-based and word-set similarity."""

from dataclasses import dataclass

ALPHABETS = ("ascii", "unicode")
HASH_FAMILIES = ("md5", "fast")


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every keyword argument is a positive integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, got {value!r}"
            )


def require_banding(num_hashes: int, num_bands: int, rows_per_band: int) -> None:
    """Raise ``ValueError`` unless all sizes are positive and the bands fit in the signature."""
    require_positive(num_hashes=num_hashes, bands=num_bands, rows=rows_per_band)
    if num_bands * rows_per_band > num_hashes:
        raise ValueError(
            f"{num_bands} bands of {rows_per_band} rows do not fit in {num_hashes} hashes"
        )


def require_score(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is in the range [0, 1]."""
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"{name} must lie between 0 and 1, got {value!r}")


@dataclass(frozen=True)
class MatchSettings:
    """Settings for near-duplicate detection: word shingles, MinHash LSH and a Jaccard threshold.

    Attributes:
        shingle_size: Number of consecutive tokens per shingle.
        num_hashes: Signature length. Values beyond ``bands * rows`` are not used for banding.
        bands: Number of LSH bands. Documents that collide in any band form a candidate pair.
        rows: Number of signature values per band.
        threshold: Minimum exact similarity for a match, inclusive.
        alphabet: ``"ascii"`` tokenizes runs of a-z; ``"unicode"``, runs of any letters and marks.
        hash_family: ``"md5"`` gives signatures that any tool can reproduce; ``"fast"`` has the
            same recall at a fraction of the cost, but produces different candidates.
        seed: Seed for the fast hash family.
        match_empty: Whether documents without tokens match each other with similarity 1.0.
    """

    shingle_size: int = 2
    num_hashes: int = 50
    bands: int = 10
    rows: int = 5
    threshold: float = 0.5
    alphabet: str = "ascii"
    hash_family: str = "md5"
    seed: int = 42
    match_empty: bool = True

    def __post_init__(self) -> None:
        require_positive(shingle_size=self.shingle_size)
        require_banding(self.num_hashes, self.bands, self.rows)
        require_score("threshold", self.threshold)
        if self.alphabet not in ALPHABETS:
            raise ValueError(
                f"alphabet must be one of {ALPHABETS}, got {self.alphabet!r}"
            )
        if self.hash_family not in HASH_FAMILIES:
            raise ValueError(
                f"hash_family must be one of {HASH_FAMILIES}, got {self.hash_family!r}"
            )


@dataclass(frozen=True)
class WordSetSettings:
    """Settings for finding loosely similar texts by their word (unigram) sets.

    Attributes:
        above: Similarity threshold, exclusive.
        tables: Recall guarantee, as an equivalent number of single-hash LSH tables. A pair with
            similarity ``s`` is found with probability at least ``1 - (1 - s) ** tables``.
        seed: Seed for the hash functions.
        rows: Number of hashes per band. Higher values need more bands for the same recall, but
            produce fewer false-positive candidates. The default suits up to a few million texts;
            see ``recommend_rows_per_band``.
    """

    above: float = 0.2
    tables: int = 5
    seed: int = 42
    rows: int = 3

    def __post_init__(self) -> None:
        require_positive(tables=self.tables, rows=self.rows)
        if not 0.0 <= self.above < 1.0:
            raise ValueError(
                f"above must be at least 0 and below 1, got {self.above!r}"
            )
        if self.above == 0.0 and self.rows != 1:
            raise ValueError(
                "with above=0 only bands of one row keep the promised recall"
            )
