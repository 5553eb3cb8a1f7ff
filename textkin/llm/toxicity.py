"""Toxicity scoring by logistic regression with counterfactual logit pairing (Garg et al. 2019).

Abuse often targets identity groups, so a naive classifier learns that mentioning one is toxic. Each
labelled sentence with an identity term is therefore paired with variants about other groups, and
the loss penalises any difference between their scores. This shifts the weight onto the abusive
terms themselves. Features are words and their stems, learned from the labels in any language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, sqrt, xxhash64

from textkin.llm.batches import (
    CHUNK_BYTES,
    Words,
    limit_arrow_batch_size,
    iter_chunk_slices,
    lists_from_offsets,
    map_texts,
    release_memory,
    sanitize_text,
)
from textkin.llm.fitting import sample_labelled_documents, minimise
from textkin.llm.identities import IDENTITY_TERMS, IdentitySwapper
from textkin.storage import stored

STEM_LENGTHS = (3, 4, 5, 6, 7)

# A term is selected if the lower confidence bound of its lift at this z-score exceeds this minimum.
_STANDARD_ERRORS, _LEAST_LIFT = 3.0, 1.5

# Log odds of toxicity before training. Negative because most texts are not toxic.
_PRIOR_LOG_ODDS = -2.0

# Penalty on negative weights. Without it, enough harmless words could cancel out any abuse.
_NEGATIVE_WEIGHT_PENALTY = 50.0

# Non-ASCII punctuation and whitespace.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_SPARSE_ROW_SCHEMA = "terms array<int>, values array<float>"


def _words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Tokenize texts and return the words, their dictionary codes and the distinct words' terms.

    Terms are concatenated blocks with one entry per distinct word: the lowercased words first,
    then one block for each stem length.
    """
    words = Words(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " "))
    encoded = words.values.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary).cast(pa.string()).dictionary_encode()
    distinct = lowercased.dictionary
    stems = (
        pc.if_else(
            pc.greater_equal(pc.utf8_length(distinct), size),
            pc.utf8_replace_slice(
                pc.utf8_slice_codeunits(distinct, 0, size), size, size, "*"
            ),
            None,
        )
        for size in STEM_LENGTHS
    )
    codes = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]
    return words, codes, pa.concat_arrays([distinct, *stems])


def _aggregate_sparse_rows(
    rows: np.ndarray, terms: np.ndarray, values: np.ndarray, num_rows: int
) -> list[pa.Array]:
    """Convert sparse COO entries to per-row lists of terms and values, summing duplicates."""
    keys, inverse = np.unique(rows << 32 | terms, return_inverse=True)
    sums = np.bincount(inverse, values, len(keys)).astype(np.float32)
    keys = keys[np.abs(sums) > 1e-6]
    sums = sums[np.abs(sums) > 1e-6]
    offsets = np.searchsorted(keys >> 32, np.arange(num_rows + 1))
    return [
        lists_from_offsets(keys.astype(np.int32), offsets),
        lists_from_offsets(sums, offsets),
    ]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The words and stems (such as ``wretch*``) used as features, each with a scale factor."""

    terms: list[str]
    scales: np.ndarray

    def features(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO features ``rows, terms, values`` and a length feature for each text.

        Word frequency is sublinear and capped, so a single repeated word cannot dominate the score.
        """
        words, codes, terms = _words(texts)
        term_lookup = (
            pc.index_in(terms, pa.array(self.terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        term_lookup = term_lookup.reshape(1 + len(STEM_LENGTHS), -1)
        is_known = (term_lookup >= 0).any(axis=0)[codes]
        doc_word_pairs, counts = np.unique(
            words.owner[is_known] << 32 | codes[is_known], return_counts=True
        )
        pair_terms = term_lookup[:, doc_word_pairs & 0xFFFFFFFF].T
        pair_indices = np.nonzero(pair_terms >= 0)[0]
        term_ids = pair_terms[pair_terms >= 0]
        values = np.sqrt(np.minimum(counts, 3))[pair_indices] * self.scales[term_ids]
        return (
            doc_word_pairs[pair_indices] >> 32,
            term_ids,
            values,
            np.sqrt(words.counts / 1000),
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A logistic regression model with per-term weights, a text length weight and a bias."""

    vocabulary: Vocabulary
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, score``, where the score is the probability that the whole text is toxic.

        Each input row produces one output row, even if its id is null or duplicated. Null texts
        and texts without words are scored from the bias alone.
        """
        return map_texts(documents, lambda texts: [self._scores(texts)], "score double")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, with all columns. Requires no shuffle."""

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_chunk_slices(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                scores[chunk] = self._scores(texts[chunk])
            release_memory()
            return pa.array(scores)

        limit_arrow_batch_size(documents.sparkSession)
        return documents.filter(score_udf(sanitize_text(documents["text"])) < threshold)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        rows, terms, values, lengths = self.vocabulary.features(texts)
        weighted_sums = np.bincount(rows, values * self.weights[terms], len(texts))
        return _sigmoid(self.bias + self.length_weight * lengths + weighted_sums).round(
            12
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 4096,
    max_swaps: int = 100_000,
    penalty: float = 0.2,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to ``doc_id, label`` rows, where 1 is toxic.

    Training samples at most ``max_documents`` whole texts. Spark selects the ``max_terms`` most
    predictive terms and the ``max_swaps`` most frequent feature differences from identity swaps;
    only these features are collected to the driver. ``penalty`` is the L2 regularization strength,
    and ``fairness`` weights each counterfactual pair's squared difference in log odds. If there
    are no toxic labels, no text scores as toxic.
    """
    sample = sample_labelled_documents(documents, labels, max_documents)
    vocabulary = _select_toxic_terms(sample, max_terms)

    def extract_features(texts: pa.Array) -> list:
        *coo_arrays, lengths = vocabulary.features(texts)
        return [lengths, *_aggregate_sparse_rows(*coo_arrays, len(texts))]

    passthrough = [xxhash64("text").alias("draw"), "label"]
    examples = (
        map_texts(
            sample,
            extract_features,
            f"length double, {_SPARSE_ROW_SCHEMA}",
            passthrough,
        )
        .toArrow()
        .sort_by("draw")
    )
    swaps = _counterfactual_differences(
        sample, vocabulary, IdentitySwapper(identity_terms)
    )
    swaps = swaps.orderBy(desc("count"), "terms", "values").limit(max_swaps).toArrow()
    return _fit(vocabulary, examples, swaps, penalty, fairness)


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> Vocabulary:
    """Select the terms significantly associated with toxicity, each scaled by its log lift."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), 4 * CHUNK_BYTES
            ):
                yield from _count_terms(*batch[chunk].columns).to_batches()

    counts = stored(
        sample.mapInArrow(count_partition_terms, "term string, uses long, toxic double")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
    )
    total_count, toxic_count = (
        total or 0 for total in counts.agg(F.sum("uses"), F.sum("toxic")).first()
    )
    lower_bound = _wilson_lower_bound(col("toxic"), col("uses"))
    lift = (
        lower_bound
        / (1 - lower_bound)
        * (total_count - toxic_count + 1)
        / (toxic_count + 1)
    )
    candidates = counts.select("term", lift.alias("lift")).filter(
        col("lift") > _LEAST_LIFT
    )
    terms, lifts = (
        candidates.orderBy(desc("lift"), "term").limit(max_terms).toArrow().columns
    )
    return Vocabulary(terms.to_pylist(), np.log(lifts.to_numpy()))


def _count_terms(texts: pa.Array, labels: pa.Array) -> pa.Table:
    """Return ``term, uses, toxic`` counts, counting each distinct word once per text."""
    words, codes, terms = _words(texts)
    doc_word_pairs = np.sort(words.owner << 32 | codes)
    doc_word_pairs = doc_word_pairs[np.diff(doc_word_pairs, prepend=-1) != 0]
    terms_per_word = 1 + len(STEM_LENGTHS)
    total_counts = np.tile(np.bincount(doc_word_pairs & 0xFFFFFFFF), terms_per_word)
    toxic_counts = np.tile(
        np.bincount(
            doc_word_pairs & 0xFFFFFFFF, labels.to_numpy()[doc_word_pairs >> 32]
        ),
        terms_per_word,
    )
    table = pa.table(
        {"term": terms, "uses": total_counts, "toxic": toxic_counts.astype(float)}
    ).drop_null()
    table = table.group_by("term", use_threads=False).aggregate(
        [("uses", "sum"), ("toxic", "sum")]
    )
    return table.rename_columns({"uses_sum": "uses", "toxic_sum": "toxic"})


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _STANDARD_ERRORS
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _counterfactual_differences(
    sample: DataFrame, vocabulary: Vocabulary, swapper: IdentitySwapper
) -> DataFrame:
    """Return ``terms, values, count``: the feature differences of counterfactual sentence pairs."""

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        for pairs in batched(
            chain.from_iterable(map(swapper.counterfactuals, texts)), 256
        ):
            sentences = pa.array(chain.from_iterable(pairs), pa.string())
            rows, terms, values, _ = vocabulary.features(sentences)
            differences = _aggregate_sparse_rows(
                rows // 2, terms, np.where(rows % 2, -values, values), len(pairs)
            )
            yield pa.record_batch(differences, ["terms", "values"])

    return (
        sample.mapInArrow(compute_differences, _SPARSE_ROW_SCHEMA)
        .groupBy("terms", "values")
        .count()
    )


class _SparseRows:
    """A sparse matrix built from per-row lists of ``terms`` and ``values``."""

    def __init__(self, table: pa.Table, width: int):
        self.height, self.width = len(table), width
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        self.rows = np.repeat(np.arange(self.height), sizes)
        self.terms = pc.list_flatten(table["terms"]).to_numpy().astype(np.int64)
        self.values = pc.list_flatten(table["values"]).to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.height)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, self.values * weights[self.rows], self.width)


def _fit(
    vocabulary: Vocabulary,
    examples: pa.Table,
    swaps: pa.Table,
    penalty: float,
    fairness: float,
) -> ToxicityModel:
    num_terms = len(vocabulary.terms)
    features = _SparseRows(examples, num_terms)
    differences = _SparseRows(swaps, num_terms)
    labels = examples["label"].to_numpy()
    lengths = examples["length"].to_numpy()
    swap_weights = fairness * swaps["count"].to_numpy()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            _PRIOR_LOG_ODDS
            + params[0]
            + params[1] * lengths
            + features.times(params[2:])
        )
        errors = _sigmoid(log_odds) - labels
        logit_gaps = differences.times(params[2:])
        negative_weights = np.minimum(params[2:], 0)
        loss = np.logaddexp(0, log_odds).sum() - log_odds @ labels
        loss += (
            swap_weights @ logit_gaps**2
            + _NEGATIVE_WEIGHT_PENALTY * negative_weights @ negative_weights
        )
        term_gradient = (
            features.transposed_times(errors)
            + 2 * _NEGATIVE_WEIGHT_PENALTY * negative_weights
        )
        term_gradient += differences.transposed_times(2 * swap_weights * logit_gaps)
        gradient = np.concatenate([[errors.sum(), errors @ lengths], term_gradient])
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    params = minimise(loss_and_gradient, 2 + num_terms)
    return ToxicityModel(
        vocabulary, params[2:], float(params[1]), _PRIOR_LOG_ODDS + float(params[0])
    )
