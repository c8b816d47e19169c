"""Predefined queries built on the corpus operators, as functions of `(spark, data_dir)`.

The data directory contains `documents`, `labels`, `embeddings` and `pages`, each as `<name>.parquet`. Vocabulary files
are read from the directory in the TOKENIZER_DIR environment variable unless a path is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.domains import DomainClassifier, fit_domain_classifier
from footfall.llm.frames import limit_arrow_batch_size
from footfall.llm.jaccard import find_similar_groups
from footfall.llm.kneser_ney import fit_ngram_model, score_texts
from footfall.llm.language import fit_language_model, identify_languages
from footfall.llm.main_text import extract_main_text
from footfall.llm.mixing import assign_rates, fit_mixture
from footfall.llm.neighbours import build_index, nearest_neighbours
from footfall.llm.piece_lattice import PieceModel
from footfall.llm.pieces import decode_tokens, encode_texts, load_piece_model
from footfall.llm.pii import find_personal_data, fit_tagger, seed_examples
from footfall.llm.pii.rules import RULE_PII_TYPES
from footfall.llm.text import sanitize_text

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CHAT_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Target fraction of training tokens for each quality domain.
QUALITY_WEIGHTS = {"clean": 0.93, "low_quality": 0.05, "toxic": 0.02}

# Brute-force DuckDB reference query for `near_copy_groups`.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER line, lead(word, 2) OVER line, lead(word, 3) OVER line, lead(word, 4) OVER line
    ) AS run
    FROM placed
    WINDOW line AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, limiting the session's Arrow batch size to handle large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_sentencepiece_model(model_file: str | None = None) -> PieceModel:
    """Load a SentencePiece model from `model_file`, defaulting to `SENTENCEPIECE_MODEL_FILE`."""
    return load_piece_model(model_file or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a `QUALITY_WEIGHTS` domain classifier on the `toxic` and `quality` flags. `toxic` takes precedence."""
    non_toxic_domain = F.when(F.col("quality") == 1, "clean").when(
        F.col("quality") == 0, "low_quality"
    )
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("toxic") == 0, non_toxic_domain
    )
    return fit_domain_classifier(
        docs, labels.select("doc_id", domain.alias("domain")), list(QUALITY_WEIGHTS)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule match counts, a digest of those matches, and all of its PII spans."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_matches(pii_type: str) -> Column:
        return (
            F.size(F.filter(rule_matches, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    docs = read_table(spark, data_dir, "documents")
    rule_matches = F.filter("spans", lambda span: span["by_rule"])
    return find_personal_data(docs, fit_tagger(seed_examples(docs))).select(
        "doc_id",
        *map(count_matches, RULE_PII_TYPES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(4) == 2
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check whether its ids round-trip to the original text."""
    model = load_sentencepiece_model(model_file)
    return encode_texts(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (decode_tokens("token_ids", model) == sanitize_text()).alias("round_trip"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a trigram model, with a fifth of the documents `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(5) == 1
    )
    model = fit_ngram_model(docs.filter(~F.col("held_out")))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    score_cols = ["base_score", "score", "perplexity"]
    return scored.select("doc_id", "held_out", *count_cols, *score_cols)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain probabilities, and the sampling rate and copies to match `QUALITY_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        docs,
        train_quality_classifier(docs, read_table(spark, data_dir, "labels")),
        QUALITY_WEIGHTS,
    )
    posteriors = (
        F.col("posteriors")[index].alias(f"p_{domain}")
        for index, domain in enumerate(QUALITY_WEIGHTS)
    )
    return assign_rates(docs, mixture).select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its number of similarity links."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. Null ids map to fold 0."""
    return F.crc32(F.concat_ws("", "doc_id")) % num_folds
