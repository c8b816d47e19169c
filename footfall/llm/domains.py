"""A text classifier that predicts domain probabilities, trained on labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, unique_counts, to_struct_array
from footfall.llm.frames import hashed_sample, deduplicate_by_id, checkpoint_to_table
from footfall.llm.learning import minimize_adam, softmax
from footfall.llm.text import (
    map_texts,
    rebatch_by_text_size,
    to_utf8_bytes,
    sanitize_text,
    hash_words,
)

BYTE_FEATURE_SCALE = 8
# Feature selection threshold: a word's document frequency in some domain must exceed the expected value by more than
# this many standard deviations.
MIN_EXCESS_DOCS = 2
# Matches a run of characters other than letters, combining marks, digits and whitespace.
SYMBOL_PATTERN = r"[^\pL\pM\pN\s]+"


@dataclass(frozen=True)
class DomainClassifier:
    """A softmax regression on binary bag-of-words features (with vocabulary `words`) and byte frequencies."""

    domains: list[str]
    words: np.ndarray
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its class probabilities, in the order of `domains`."""
        byte_features = _byte_features(texts).astype(np.float64)
        word_ids = _word_features(texts, self.words)
        return hash_words(texts).sizes, _predict_proba(
            word_ids, byte_features, self.weights
        )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, domains: list[str], sample_size: int = 8000
) -> DomainClassifier:
    """Train a classifier for `domains` on `labels` (`doc_id`, `domain`) and the full `text` of the labelled documents.

    Training uses a hash-based sample of at most `sample_size` labelled documents, which also bounds the size of the
    only broadcast. Labels that are null, not in `domains` or match no document are ignored. Duplicate IDs are reduced
    to their maximum label and text. A domain with no examples gets probability 0; if there are no examples at all, the
    probabilities are uniform.
    """
    valid_labels = labels.filter(F.col("domain").isin(domains)).select(
        "doc_id", "domain"
    )
    matched_labels = deduplicate_by_id(valid_labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        checkpoint_to_table(hashed_sample(matched_labels, sample_size, "doc_id"))
    )
    texts = deduplicate_by_id(
        docs.select("doc_id", sanitize_text()).join(
            sampled_labels, "doc_id", "left_semi"
        )
    )
    train_df = checkpoint_to_table(texts.join(sampled_labels, "doc_id"))

    domain_counts = dict(train_df.groupBy("domain").count().collect())
    vocab = (
        _select_vocabulary(train_df, domain_counts)
        if domain_counts
        else np.zeros(0, np.uint64)
    )
    weights = np.zeros((len(vocab) + 256 + 1, len(domains)))
    if domain_counts:
        word_ids, byte_features, targets = _collect_training_data(
            train_df, vocab, domains
        )
        weights += _fit_weights(
            word_ids, len(vocab), byte_features, targets, steps=300, penalty=0.1
        )
        weights[-1, ~targets.any(axis=0)] = -np.inf
    return DomainClassifier(domains, vocab, weights)


def _select_vocabulary(
    train_df: DataFrame, domain_counts: dict[str, int]
) -> np.ndarray:
    """Return the hashes of words whose document frequency z-score exceeds `MIN_EXCESS_DOCS` in any domain."""

    def explode_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Ragged.of(
                [unique_counts(row)[0] for row in _hash_words(batch["text"])]
            )
            yield pa.record_batch(
                {
                    "word": words.values.view(np.int64),
                    "domain": batch["domain"].take(words.owners),
                }
            )

    def score_domain(domain: str) -> Column:
        expected = F.count("*") * domain_counts[domain] / sum(domain_counts.values())
        z_score = (F.count_if(F.col("domain") == domain) - expected) / F.sqrt(
            expected + 1
        )
        return F.struct(F.lit(domain).alias("domain"), z_score.alias("score"))

    doc_words = train_df.mapInArrow(explode_distinct_words, "word long, domain string")
    scores = (
        doc_words.groupBy("word")
        .agg(F.array(*map(score_domain, domain_counts)).alias("scores"))
        .select("word", F.inline("scores"))
    )
    selected_words = scores.filter(F.col("score") > MIN_EXCESS_DOCS).select("word")
    return np.unique(selected_words.toArrow()["word"].to_numpy().view(np.uint64))


def _collect_training_data(
    train_df: DataFrame, vocab: np.ndarray, domains: list[str]
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Collect word IDs, byte features and one-hot labels to the driver. The raw text stays on the executors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            held=_word_features(texts, vocab).to_arrow(),
            shares=Ragged.of(_byte_features(texts)).to_arrow(),
        )

    features = map_texts(
        extract_features, "held array<int>, shares array<float>"
    ).alias("features")
    table = train_df.select("doc_id", "domain", features).toArrow().sort_by("doc_id")
    word_ids, byte_features = table["features"].combine_chunks().flatten()
    targets = np.equal.outer(table["domain"].to_numpy(), np.array(domains, object))
    return (
        Ragged.from_arrow(word_ids),
        byte_features.flatten().to_numpy().reshape(len(table), -1).astype(np.float64),
        targets,
    )


def _fit_weights(
    word_ids: Ragged,
    vocab_size: int,
    byte_features: np.ndarray,
    targets: np.ndarray,
    steps: int,
    penalty: float,
) -> np.ndarray:
    """Fit the regression weights, scaling each word feature by its log odds ratio (Wang and Manning, 2012).

    With this scaling, the L2 penalty shrinks a rare word unique to one domain less than the many words that are
    overrepresented by chance.
    """
    row_indices = word_ids.owners

    def sum_by_word(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(word_ids.values, column[row_indices], vocab_size)
                for column in values.T
            ]
        )

    prior = (targets.sum(axis=0) + 1) / (len(targets) + 2)
    in_domain_counts = sum_by_word(targets)
    out_of_domain_counts = (
        in_domain_counts.sum(axis=1, keepdims=True) - in_domain_counts
    )
    scales = np.ones((vocab_size + byte_features.shape[1] + 1, targets.shape[1]))
    scales[:vocab_size] = np.maximum(
        np.log1p(in_domain_counts / prior)
        - np.log1p(out_of_domain_counts / (1 - prior)),
        0,
    )
    weights = np.zeros_like(scales)

    def compute_gradients() -> list[np.ndarray]:
        errors = _predict_proba(word_ids, byte_features, scales * weights) - targets
        feature_gradients = scales[:-1] * np.vstack(
            [sum_by_word(errors), byte_features.T @ errors]
        )
        return [
            np.vstack([feature_gradients + penalty * weights[:-1], errors.sum(axis=0)])
        ]

    minimize_adam([weights], compute_gradients, steps, rate=0.3)
    return scales * weights


def _predict_proba(
    word_ids: Ragged, byte_features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return class probabilities per text. `weights` has one row per word, then one per byte value, then the bias."""
    word_logits = np.column_stack(
        [word_ids.sums(column[word_ids.values]) for column in weights.T]
    )
    return softmax(
        word_logits
        + byte_features @ weights[-1 - byte_features.shape[1] : -1]
        + weights[-1]
    )


def _hash_words(texts: pa.Array) -> Ragged:
    """Hash the lowercased words of each text, treating each run of symbols as a separate word."""
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), SYMBOL_PATTERN, r" \0 ")
    )


def _word_features(texts: pa.Array, vocab: np.ndarray) -> Ragged:
    """Return the distinct `vocab` indices of the words in each text."""
    hashes = _hash_words(texts)
    word_ids = pc.index_in(hashes.values, pa.array(vocab)).fill_null(-1).to_numpy()
    pairs, _ = unique_counts((hashes.owners * len(vocab) + word_ids)[word_ids >= 0])
    row_indices, word_ids = np.divmod(pairs, max(len(vocab), 1))
    return Ragged(
        word_ids.astype(np.int32),
        np.searchsorted(row_indices, np.arange(len(texts) + 1)),
    )


def _byte_features(texts: pa.Array) -> np.ndarray:
    frequencies = np.array(
        [
            np.bincount(row, minlength=256) / max(len(row), 1)
            for row in to_utf8_bytes(texts)
        ],
        np.float32,
    )
    return BYTE_FEATURE_SCALE * np.sqrt(frequencies)
