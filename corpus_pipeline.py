"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data directory.
Each result is checkpointed as Parquet on shared storage, so losing an executor only reruns its tasks for one stage.
All stages except the last preserve their input columns, passing extra columns through unchanged. Every stage processes
the full text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import limit_arrow_batch_size, checkpoint_to_table
from footfall.llm.jaccard import drop_near_duplicates
from footfall.llm.language import fit_language_model, filter_by_language_score
from footfall.llm.mixing import fit_mixture, resample
from footfall.llm.pieces import encode_texts
from footfall.llm.pii import fit_tagger, redact, seed_examples
from footfall.llm.queries import (
    QUALITY_WEIGHTS,
    load_sentencepiece_model,
    train_quality_classifier,
    read_table,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a labelled language. Drop null texts and texts without letters.

    A document does not need its own `lang` label, but if no document is labelled, all are dropped.
    Documents tied between languages are dropped. Duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    The similarity threshold of 0.75 is inclusive. Duplicate ids are kept once. Rows with a null id, null text or
    no words are always kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Tokens with tied labels are not masked.
    """
    limit_arrow_batch_size(spark)
    masked = redact(docs, fit_tagger(seed_examples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic text to at most its target share, without replacement.

    Clean text determines the budget, so it is never dropped because another class is below its target share.
    Null texts and texts without words are dropped. Texts with tied probabilities get the same sampling rate, and
    duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    classifier = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return resample(
        docs, fit_mixture(docs, classifier, QUALITY_WEIGHTS, max_rate=1.0, keep="clean")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing `text` with `token_ids` and `n_tokens`. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    encoded = encode_texts(docs, load_sentencepiece_model())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir))
    return docs
