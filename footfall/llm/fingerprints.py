"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

For every sample, each term draws r and c from Gamma(2, 1) and b from Uniform(0, 1), independently of the document. A
term with weight w has level t = floor(ln w / r + b) and cost c / exp(r (t - b + 1)). The sample is the minimum-cost
term and its level. Two documents match on a sample with probability sum(min(w, w')) / sum(max(w, w')), their
generalised Jaccard similarity. Fingerprinting is a projection: it needs no shuffle, collect or broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.arrays import GOLDEN_GAMMA, Ragged, unique_counts, mix64
from footfall.llm.text import hash_shingles, split_by_size, sanitize_text

NUM_SAMPLES = 128
TERM_BATCH_SIZE = 2048


def fingerprint(
    text: Column | str, width: int = 5, samples: int = NUM_SAMPLES
) -> Column:
    """Compute the fingerprint of a full text from its `width`-word shingles, weighted by their counts.

    The result has four hex digits per sample. Identical texts, including duplicate rows, have identical fingerprints.
    Null, empty and blank texts produce all zeros. A text shorter than `width` words is treated as a single term. Cost
    ties go to the smaller hash. As a column expression, it works on empty input and causes no column name collisions.
    """
    seeds = sample_seeds(samples)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        batches = (
            hash_shingles(texts[batch_slice], width)
            for batch_slice in split_by_size(pc.binary_length(texts))
        )
        return pa.array(
            [
                minhash_signature(*unique_counts(shingles), seeds)
                for batch in batches
                for shingles in batch
            ],
            pa.string(),
        )

    # Unlike `map_texts`, this lets all fingerprint columns in a projection share one Python worker.
    return F.arrow_udf(compute_signatures, "string")(sanitize_text(text))


def weighted_fingerprint(weights: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Compute the fingerprint of a map from terms to real-valued weights, such as TF-IDF.

    Null, non-finite and non-positive weights are ignored. A null map is treated as empty.
    """
    seeds = sample_seeds(samples)
    valid_weights = F.map_filter(
        weights, lambda _, weight: (weight > 0) & (weight < float("inf"))
    )

    def compute_signatures(terms: pa.Array, term_weights: pa.Array) -> pa.Array:
        rows = zip(Ragged.from_arrow(terms), Ragged.from_arrow(term_weights))
        return pa.array(
            [
                minhash_signature(hashes.view(np.uint64), row_weights, seeds)
                for hashes, row_weights in rows
            ],
            pa.string(),
        )

    hashed_terms = F.transform(F.map_keys(valid_weights), lambda term: F.xxhash64(term))
    return F.arrow_udf(compute_signatures, "string")(
        hashed_terms, F.map_values(valid_weights).cast("array<double>")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples, or null if a fingerprint is null or empty or their lengths differ."""

    def estimate_similarity(
        left_sig: str | None, right_sig: str | None
    ) -> float | None:
        if not left_sig or not right_sig or len(left_sig) != len(right_sig):
            return None
        matches = np.frombuffer(left_sig.encode(), np.uint32) == np.frombuffer(
            right_sig.encode(), np.uint32
        )
        return np.count_nonzero(matches) / len(matches)

    def compare(left_sigs: pa.Array, right_sigs: pa.Array) -> pa.Array:
        return pa.array(
            map(estimate_similarity, left_sigs.to_pylist(), right_sigs.to_pylist()),
            pa.float64(),
        )

    return F.arrow_udf(compare, "double")(left, right)


def sample_seeds(samples: int) -> np.ndarray:
    """Return a column vector with one odd 64-bit seed per sample."""
    return (
        mix64(np.arange(1, samples + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)
    )[:, None]


def minhash_signature(terms: np.ndarray, weights: np.ndarray, seeds: np.ndarray) -> str:
    """Return the hex-encoded signature of a document's distinct term hashes. Cost ties go to the first term."""
    min_costs = np.full(len(seeds), np.inf)
    best_samples = np.zeros(len(seeds), np.uint64)
    for start in range(0, len(terms), TERM_BATCH_SIZE):
        batch_slice = slice(start, start + TERM_BATCH_SIZE)
        costs, samples = min_cost_samples(
            *_candidate_terms(terms[batch_slice], weights[batch_slice], seeds), seeds
        )
        best_samples = np.where(costs < min_costs, samples, best_samples)
        min_costs = np.minimum(costs, min_costs)
    return (best_samples >> 48).astype(">u2").tobytes().hex()


def draw_variates(
    terms: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw the independent variates r, c and b, with one row per sample and one column per term.

    The sum of two exponential variates is Gamma(2, 1), and the ratio of either to the sum is uniform and independent of
    the sum. Three exponentials therefore yield all three variates, and the cost at weight 1 is the first exponential.
    """
    bits = mix64(terms ^ seeds)
    exp1 = -np.log1p((_first_draw_bits(terms, seeds) + 0.5) * -(2.0**-32))
    exp2, exp3 = (
        -np.log((half + 0.5) * 2.0**-32)
        for half in (bits >> 32, bits.astype(np.uint32))
    )
    c = exp1 + exp2
    r = np.log(c / exp1) + exp3
    return r, c, exp3 / r


def min_cost_samples(
    terms: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each sample's row of terms, return the minimum log-cost and the hash of the corresponding term and level."""
    r, c, b = draw_variates(terms, seeds)
    levels = np.floor(np.log(weights) / r + b)
    costs = np.log(c) - r * (levels - b + 1)
    min_indices = np.arange(len(seeds)), costs.argmin(axis=1)
    return costs[min_indices], mix64(
        terms[min_indices]
        + seeds[:, 0]
        + levels[min_indices].astype(np.int64).view(np.uint64)
    )


def _candidate_terms(
    terms: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's candidate terms and weights, keeping only the weight-1 term with the smallest first draw.

    Terms with any other weight are always candidates.
    """
    is_unit_weight = weights == 1
    weighted_terms = np.broadcast_to(
        terms[~is_unit_weight],
        (len(seeds), len(terms) - np.count_nonzero(is_unit_weight)),
    )
    if not is_unit_weight.any():
        return weighted_terms, weights
    best_unit_terms = terms[is_unit_weight][
        _first_draw_bits(terms[is_unit_weight], seeds).argmin(axis=1, keepdims=True)
    ]
    return np.concatenate([weighted_terms, best_unit_terms], axis=1), np.append(
        weights[~is_unit_weight], 1
    )


def _first_draw_bits(terms: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return terms.astype(np.uint32) * seeds.astype(np.uint32)
