"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its odds depend on its own features and those of the previous
and next lines, and a label change between adjacent lines has a learned transition cost. The
forward-backward algorithm gives each line's probability of being good, and the document score is
the length-weighted mean of these probabilities.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count, xxhash64

from textkin.llm.batches import (
    NOT_SPACE,
    Words,
    lists_from_offsets,
    map_texts,
    sizes_to_offsets,
)
from textkin.llm.fitting import sample_labelled_documents, minimise

# Character classes whose byte frequencies are line features. All other bytes count as symbols.
_CHAR_CLASSES = {
    "letter": ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capital": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": b" \t\r",
    "stop": b".?",
    "pause": b",;:'\"()-",
    "shout": b"!",
    "divider": b"|/\\<>[]{}",
}
_CHAR_CLASS_NAMES = [*_CHAR_CLASSES, "symbol"]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_SHAPE_FEATURES = [
    "length",
    "word_length",
    "stutter",
    "repeats",
    "opens",
    "closes",
    "blank",
    "present",
]
FEATURES = (*_CHAR_CLASS_NAMES, *_SHAPE_FEATURES)

# Clipping limit: larger log odds are effectively certain and would overflow the odds products.
_MAX_LOG_ODDS = 100.0


def line_features(lines: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` for each line. They are non-lexical, so transfer across languages."""
    words = Words(lines, NOT_SPACE)
    num_lines = len(lines)
    line_lengths = np.diff(words.text_offsets)
    char_classes = np.frombuffer(
        (words.data + b" ").translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    bin_indices = (
        np.repeat(np.arange(num_lines) * len(_CHAR_CLASS_NAMES), line_lengths)
        + char_classes[:-1]
    )
    class_freqs = np.bincount(
        bin_indices, minlength=num_lines * len(_CHAR_CLASS_NAMES)
    ).reshape(num_lines, -1)

    def adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        duplicate_counts = np.bincount(
            words.owner[1:][keys[1:] == keys[:-1]], minlength=num_lines
        )
        return duplicate_counts / np.maximum(words.counts, 1)

    keys = words.owner << 32 | words.values.dictionary_encode().indices.to_numpy()
    has_words = words.counts > 0
    shape_features = {
        "length": np.log1p(line_lengths) / 5,
        "word_length": np.log1p(line_lengths / np.maximum(words.counts, 1)) / 2,
        "stutter": adjacent_duplicate_ratio(keys),
        "repeats": adjacent_duplicate_ratio(np.sort(keys)),
        "opens": has_words
        & (char_classes[words.text_offsets[:-1]] == _CHAR_CLASS_NAMES.index("capital")),
        "closes": has_words
        & (char_classes[words.text_offsets[1:] - 1] == _CHAR_CLASS_NAMES.index("stop")),
        "blank": ~has_words,
        "present": np.ones(num_lines),
    }
    class_freqs = np.sqrt(class_freqs / np.maximum(line_lengths, 1)[:, None])
    return np.column_stack(
        [class_freqs, *(shape_features[name] for name in _SHAPE_FEATURES)]
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lines and each text's offset into them. An empty text yields one empty line."""
    split = pc.split_pattern(texts, "\n")
    return pc.ascii_rtrim(split.flatten(), "\r"), sizes_to_offsets(
        split.value_lengths().to_numpy()
    )


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that belong to the same text as the previous line."""
    is_continuation = np.ones(offsets[-1], bool)
    is_continuation[offsets[:-1]] = False
    return is_continuation


def _log_odds(
    features: np.ndarray, is_continuation: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    own_effect, effect_on_next, effect_on_previous = weights @ features.T
    return (
        own_effect
        + np.roll(effect_on_next, 1) * is_continuation
        + np.roll(effect_on_previous * is_continuation, -1)
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute prefix products of 2 x 2 matrices along the last axis, each up to a scale factor."""

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return result / result.sum(axis=(0, 1))

    products = matrices.copy()
    if matrices.shape[-1] > 1:
        products[..., 1::2] = _prefix_products(
            multiply(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = multiply(products[..., 1:-1:2], matrices[..., 2::2])
    return products


def forward_backward(
    log_odds: np.ndarray, switch_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the per-line marginals and the log partition function.

    Returns each line's probability of being good, the probability that its label differs from the
    previous line's, and log Z. A switch cost of zero breaks the chain, so one pass can process any
    number of texts.
    """
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    switch_factors = np.exp(-np.clip(switch_costs, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    potentials = np.array(
        [[np.ones_like(odds), switch_factors * odds], [switch_factors, odds]]
    )
    forward = _prefix_products(potentials).sum(axis=0)
    backward = _prefix_products(potentials.transpose(1, 0, 2)[..., ::-1]).sum(axis=0)[
        :, ::-1
    ]

    uniform = np.full((2, 1), 0.5)
    forward_pairs = (
        np.hstack([uniform, (forward / forward.sum(axis=0))[:, :-1]])[:, None]
        * potentials
    )
    pair_marginals = forward_pairs * np.hstack([backward[:, 1:], uniform])
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_z = (
        np.log(forward_pairs.sum(axis=(0, 1))).sum()
        + (log_odds - _MAX_LOG_ODDS).clip(0).sum()
    )
    return (
        pair_marginals[:, 1].sum(axis=0),
        pair_marginals[0, 1] + pair_marginals[1, 0],
        log_z,
    )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted line-quality CRF.

    The three rows of ``weights`` give the effect of a line's ``FEATURES`` on that line, the next
    line and the previous line.
    """

    weights: np.ndarray
    switch_cost: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return document and line quality probabilities as ``doc_id, score, line_scores``.

        Every input row produces one output row, even if its id is null or duplicated. Lines are
        weighted by character count including the newline, so an empty or null text gets the score
        of a single empty line.
        """
        return map_texts(
            documents, self._scores, "score double, line_scores array<float>"
        )

    def _scores(self, texts: pa.Array) -> list:
        lines, offsets = _split_lines(texts)
        is_continuation = _continuation_mask(offsets)
        log_odds = _log_odds(line_features(lines), is_continuation, self.weights)
        good_probs, _, _ = forward_backward(
            log_odds, self.switch_cost * is_continuation
        )
        line_lengths = pc.utf8_length(lines).to_numpy() + 1.0
        doc_scores = np.add.reduceat(
            good_probs * line_lengths, offsets[:-1]
        ) / np.add.reduceat(line_lengths, offsets[:-1])
        return [
            doc_scores.round(10),
            lists_from_offsets(good_probs.astype(np.float32), offsets),
        ]


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 0.02,
) -> QualityModel:
    """Fit the CRF to ``doc_id, label`` rows, where 1 is good. Lines inherit their document's label.

    The training sample has at most ``max_documents`` whole documents and ``max_lines`` lines in
    total. The L2 ``penalty`` keeps the switch cost finite, so low-quality lines within good text
    are still detected. With no labelled documents, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> list:
        lines, offsets = _split_lines(texts)
        return [
            lists_from_offsets(
                line_features(lines).astype(np.float32).ravel(), offsets * len(FEATURES)
            )
        ]

    sample = sample_labelled_documents(documents, labels, max_documents)
    sample = _limit_total_lines(sample.withColumn("draw", xxhash64("text")), max_lines)
    features_df = map_texts(
        sample, extract_features, "features array<float>", keep=("draw", "label")
    )
    _, doc_labels, features = features_df.toArrow().sort_by("draw").columns
    if not len(doc_labels):
        return QualityModel(np.zeros((3, len(FEATURES))), 0.0)
    line_counts = pc.list_value_length(features).to_numpy() // len(FEATURES)
    features = (
        pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES)).astype(float)
    )
    return _fit(
        features,
        sizes_to_offsets(line_counts),
        np.repeat(doc_labels.to_numpy(), line_counts),
        penalty,
    )


def _limit_total_lines(sample: DataFrame, max_lines: int) -> DataFrame:
    """Keep the documents with the lowest ``draw`` values, up to ``max_lines`` lines in total."""
    sample = sample.withColumn("lines", regexp_count("text", lit("\n")) + 1)
    sample = sample.filter(col("lines") <= max_lines // 2)
    sample_keys, line_counts = (
        sample.select("draw", "lines").toArrow().sort_by("draw").columns
    )
    cutoff = int(np.searchsorted(np.cumsum(line_counts.to_numpy()), max_lines, "right"))
    return (
        sample
        if cutoff == len(sample_keys)
        else sample.filter(col("draw") < sample_keys[cutoff].as_py())
    )


def _fit(
    features: np.ndarray, offsets: np.ndarray, is_good: np.ndarray, penalty: float
) -> QualityModel:
    is_continuation = _continuation_mask(offsets)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _log_odds(features, is_continuation, params[1:].reshape(3, -1))
        good_probs, switch_probs, log_z = forward_backward(
            log_odds, params[0] * is_continuation
        )
        residuals = good_probs - is_good
        residuals = np.array(
            [
                residuals,
                np.roll(residuals * is_continuation, -1),
                np.roll(residuals, 1) * is_continuation,
            ]
        )
        gradient = np.append(-switch_probs[is_continuation].sum(), residuals @ features)
        return (
            log_z - log_odds @ is_good + penalty / 2 * params @ params,
            gradient + penalty * params,
        )

    params = minimise(loss_and_gradient, 1 + 3 * len(FEATURES))
    return QualityModel(params[1:].reshape(3, -1), float(params[0]))
