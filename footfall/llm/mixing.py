"""Resample a corpus to target domain weights when domain labels are probabilistic.

Document i has n[i] tokens and domain probabilities p[i]. Sampled at rate r[i], it contributes r[i] n[i] p[i] to the
expected token totals. The rates minimise the squared distance between these totals and the targets, bounded by 0 and a
maximum rate. They are fitted by accelerated projected gradient descent (Beck and Teboulle, 2009) from a uniform initial
rate. The distance is weighted by the inverse of sum(n p p'), which gives a step size of 1 and weights rare and common
domains equally.

Each step is a single pass over a narrow table and returns one total per domain. A document's gradient depends only on
its own probabilities and those totals, so any task can recompute its rate from the step history. Rates are never
stored, joined or collected, and text is never shuffled, so a dominant domain or source causes no skew.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, to_struct_array
from footfall.llm.domains import DomainClassifier
from footfall.llm.frames import (
    checkpoint_to_table,
    unique_column_name,
    with_struct_fields,
)
from footfall.llm.text import map_texts

# Pseudoinverse cutoff: ignore directions in which the probabilities vary less than this fraction of the maximum.
MIN_VARIATION = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as the initial rate `start` and each step's momentum and update direction.

    `wanted` and `expected` are the target and expected token counts per domain.
    """

    classifier: DomainClassifier
    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...]
    wanted: np.ndarray
    expected: np.ndarray

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute the sampling rate for each row of `posteriors` by replaying the gradient descent steps."""
        rates = prev = np.full(len(posteriors), self.start)
        for momentum, direction in self.steps:
            rates, prev = (
                np.clip(
                    rates + momentum * (rates - prev) + posteriors @ direction,
                    0,
                    self.max_rate,
                ),
                rates,
            )
        return rates


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 0.001,
    max_steps: int = 200,
    keep: str | None = None,
) -> Mixture:
    """Fit sampling rates that split a budget of `tokens` words across domains by `weights`, using every row's `text`.

    The budget defaults to the largest that needs no upsampling, which exactly exhausts the scarcest domain. Fitting
    converges when no total misses its target by more than `tolerance` times the budget. If the targets are infeasible,
    it stops when the totals plateau or after `max_steps`; compare `expected` with `wanted` to detect this.

    If `keep` names a domain, its target is all of its tokens, and the other weights only cap their domains' shares of
    the output. A domain within its cap is not downsampled and causes no downsampling of other domains.
    """
    shares = np.array([weights.get(domain, 0) for domain in classifier.domains], float)
    if (
        set(weights) - set(classifier.domains)
        or not (shares >= 0).all()
        or not shares.sum() > 0
    ):
        raise ValueError(
            "Weights must name the classifier's domains, not be negative, and not all be zero."
        )
    if keep is not None and (tokens is not None or not weights.get(keep)):
        raise ValueError(
            "The domain to keep needs a weight, and sets the budget in place of `tokens`."
        )
    shares /= shares.sum()

    classified = checkpoint_to_table(
        with_struct_fields(
            docs.select("text"), _classification_column(classifier)
        ).drop("text")
    )
    gram = _sum_over_batches(
        classified, len(shares), lambda counts, p: (p.T * counts) @ p
    ).reshape(len(shares), -1)
    available = gram.sum(axis=1)
    if keep is None:
        if tokens is None:
            tokens = min(
                (
                    count / share
                    for count, share in zip(available, shares)
                    if count and share
                ),
                default=0.0,
            )
        targets = tokens * shares
        groups = np.eye(len(shares))
    else:
        targets = _cap_domain_tokens(available, shares, classifier.domains.index(keep))
        # Group the fully retained domains, so tiny probabilities for a rare one do not distort the others' rates.
        tokens = targets.sum()
        downsampled = targets < available
        groups = np.vstack([~downsampled, np.eye(len(shares))[downsampled]])
    gram_inv = (
        groups.T
        @ np.linalg.pinv(groups @ gram @ groups.T, MIN_VARIATION, hermitian=True)
        @ groups
    )
    initial_rate = min(tokens / max(available.sum(), 1), max_rate)
    mixture = Mixture(
        classifier, initial_rate, max_rate, (), targets, initial_rate * available
    )

    residual = mixture.wanted - mixture.expected
    prev_residual = 0
    momentum_steps = 0
    while (
        np.abs(residual).max() > tolerance * tokens and len(mixture.steps) < max_steps
    ):
        momentum = momentum_steps / (momentum_steps + 3)
        direction = gram_inv @ (residual + momentum * (residual - prev_residual))
        mixture = _with_expected_tokens(
            replace(mixture, steps=(*mixture.steps, (momentum, direction))), classified
        )
        residual, prev_residual = mixture.wanted - mixture.expected, residual
        if np.abs(residual - prev_residual).max() <= tolerance * tokens / 10:
            break
        momentum_steps = (
            momentum_steps + 1
            if residual @ gram_inv @ residual < prev_residual @ gram_inv @ prev_residual
            else 0
        )
    return mixture


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add the columns `n_tokens`, `posteriors` (in domain order), `rate` and `copies` (the sampled row count).

    `copies` is the rate stochastically rounded using a hash of the seed, `doc_id` and `text`, so retries are
    deterministic. Documents with equal probabilities get equal rates, and duplicate rows get equal `copies`. Null or
    empty text has no tokens and rate 0. Empty input gives empty output. Other columns are preserved, unless they share
    a name with a new column.
    """
    with_rates = with_struct_fields(
        docs, _classification_column(mixture.classifier, mixture)
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
    )
    return with_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus, emitting each row unchanged as many times as `assign_rates` specifies."""
    row_col = unique_column_name(docs, "row")
    with_rates = assign_rates(
        docs.select(F.struct("*").alias(row_col), "doc_id", "text"), mixture, seed
    )
    return with_rates.select(
        row_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select(f"{row_col}.*")


def _cap_domain_tokens(
    available: np.ndarray, shares: np.ndarray, keep_index: int
) -> np.ndarray:
    """Return the largest token counts at which no domain except `keep_index` exceeds its share of the total."""
    targets = available
    downsampled = np.zeros(len(shares), bool)
    # Downsampling one domain lowers the total, which can push another over its cap.
    for _ in shares:
        downsampled |= available > shares * targets.sum()
        downsampled[keep_index] = False
        targets = np.where(
            downsampled,
            shares * available[~downsampled].sum() / shares[~downsampled].sum(),
            available,
        )
    return targets


def _classification_column(
    classifier: DomainClassifier, mixture: Mixture | None = None
) -> Column:
    """Build a struct column of `n_tokens`, `posteriors` and `rate`. Without a mixture, any text with tokens has rate 1."""

    def classify(texts: pa.Array) -> pa.Array:
        counts, posteriors = classifier.classify(texts)
        rates = (mixture.rates(posteriors) if mixture else 1.0) * (counts > 0)
        return to_struct_array(
            n_tokens=counts, posteriors=Ragged.of(posteriors).to_arrow(), rate=rates
        )

    return map_texts(classify, "n_tokens long, posteriors array<double>, rate double")


def _with_expected_tokens(mixture: Mixture, df: DataFrame) -> Mixture:
    totals = _sum_over_batches(
        df, len(mixture.wanted), lambda counts, p: (counts * mixture.rates(p)) @ p
    )
    return replace(mixture, expected=totals)


def _sum_over_batches(
    df: DataFrame,
    num_domains: int,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `batch_fn(token_counts, posteriors)` over all batches and return the flattened result."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(-1, num_domains)
            )
            values = batch_fn(batch["n_tokens"].to_numpy(), posteriors).ravel()
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    totals = batch_fn(np.zeros(0), np.zeros((0, num_domains))).ravel()
    for cell, total in (
        df.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        totals[cell] = total
    return totals
