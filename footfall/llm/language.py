"""Language identification using multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams in all labelled texts to build a log-probability matrix (languages by hash buckets) whose size
is independent of the corpus size. The matrix is broadcast, and tasks multiply it by sparse batches of counts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, unique_counts, to_struct_array
from footfall.llm.frames import with_struct_fields
from footfall.llm.learning import softmax
from footfall.llm.text import (
    to_code_points,
    map_texts,
    rebatch_by_text_size,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-gram features of length 1 to `longest`, hashed into 2 ** `bits` buckets."""

    longest: int = 4
    bits: int = 18

    def count(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's bucket indices and counts in compressed sparse row (CSR) format.

        Text is lowercased and runs of non-letters collapse to one space. A text without letters has no buckets.
        """
        code_points = to_code_points(
            pc.utf8_lower(texts).to_pylist(), " " * self.longest
        )
        is_letter = np.strings.isalpha(code_points.values.view("<U1"))
        keep_mask = is_letter | np.roll(is_letter, 1)
        lengths = code_points.sums(keep_mask).astype(np.int64)
        # Keep the padding after each text so that n-grams do not cross text boundaries.
        keep_mask[code_points.offsets[1:, None] - np.arange(1, self.longest)] = True
        chars = np.where(is_letter, code_points.values, np.uint32(ord(" ")))[keep_mask]

        hashes = np.zeros_like(chars)
        buckets = np.empty((len(chars), self.longest), np.uint32)
        for i in range(self.longest):
            hashes = (np.roll(hashes ^ (hashes >> 15), 1) + chars) * HASH_MULTIPLIER
            buckets[:, i] = hashes >> (32 - self.bits)
        ends = np.cumsum(lengths + self.longest - 1) - (self.longest - 1)
        bucket_ids, bucket_counts = zip(
            *(
                unique_counts(buckets[end - length : end].ravel())
                for end, length in zip(ends, lengths)
            )
        )
        return Ragged.of(bucket_ids), np.concatenate(bucket_counts)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `log_probabilities` has one row per language (alphabetical) and one column per bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NgramFeatures


def fit_language_model(
    labelled_docs: DataFrame,
    ngrams: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the classifier on the full `text` of every row with a non-null `lang`. Duplicate rows all count.

    Raise ValueError for more than `MAX_LANGUAGES` labels, which caps the matrix at 256 MB with the default features.
    """
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text()
    )
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    language_ids = {
        language: language_id for language_id, language in enumerate(doc_counts)
    }

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**ngrams.bits, np.int64))
        for batch in rebatch_by_text_size(batches):
            buckets, counts = ngrams.count(batch["text"])
            for language, bucket_ids, bucket_counts in zip(
                batch["lang"].to_pylist(), buckets, Ragged(counts, buckets.offsets)
            ):
                totals[language_ids[language]][bucket_ids] += bucket_counts
        for language_id, total in totals.items():
            bucket_ids = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": (language_id << ngrams.bits) + bucket_ids,
                    "times": total[bucket_ids],
                }
            )

    cell_counts = (
        labelled_docs.mapInArrow(count_ngrams, "cell long, times long")
        .groupBy("cell")
        .agg(F.sum("times"))
        .toArrow()
    )
    counts = np.zeros((len(language_ids), 2**ngrams.bits))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    is_seen = counts.any(axis=0)
    probabilities = (counts + smoothing) / (
        counts.sum(axis=1, keepdims=True) + smoothing * max(is_seen.sum(), 1)
    )
    # Zero out buckets not seen in training so they do not favour any language.
    log_probabilities = (np.log(probabilities) * is_seen).astype(np.float32)
    return LanguageModel(
        list(doc_counts), np.log(list(doc_counts.values())), log_probabilities, ngrams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language of each row's full `text` as `lang_pred`, and its probability as `score`.

    Ties are broken alphabetically. Null texts and texts without letters get `und` with score 0, as do all texts if
    the model has no languages. Duplicate rows are kept and get identical results. Empty input returns no rows.
    Existing columns are preserved unless they share a name with an output column.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.9
) -> DataFrame:
    """Keep rows, unchanged, for which `identify_languages` predicts a language scoring at least `least_score`."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"]
        >= max(least_score, 1 / MAX_LANGUAGES)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    ngrams = model.ngrams

    def predict(texts: pa.Array) -> pa.Array:
        buckets, counts = ngrams.count(texts)
        bucket_ids, counts = buckets.values.astype(np.intp), counts.astype(np.float32)
        predicted_ids = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            log_likelihoods = np.column_stack(
                [
                    buckets.sums(row[bucket_ids] * counts)
                    for row in broadcast_log_probs.value
                ]
            )
            # Each character is counted once per n-gram length, so scale the log-likelihoods to avoid overconfidence.
            has_letters = buckets.sizes > 0
            posteriors = softmax(
                log_priors + log_likelihoods[has_letters] / ngrams.longest
            )
            predicted_ids[has_letters], scores[has_letters] = posteriors.argmax(
                axis=1
            ), posteriors.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array(labels).take(predicted_ids), score=scores
        )

    return map_texts(predict, "lang_pred string, score double")
