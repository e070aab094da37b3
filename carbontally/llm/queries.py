"""Queries that run each operator on a full table in a folder, with production settings.

Each returns one summary row per document, with digests in place of texts. Call the operators directly for the texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm import bpe
from carbontally.llm.exact_dedup import mark_exact_duplicates
from carbontally.llm.line_dedup import dedup_lines
from carbontally.llm.main_text import extract_main_text, fit_content_model
from carbontally.llm.mixing import DomainClassifier, fit_domain_classifier, plan_mix
from carbontally.llm.quality_model import fit_quality, score_quality
from carbontally.llm.quality_rules import judge_documents
from carbontally.llm.simhash import mark_near_duplicates
from carbontally.llm.substring_dedup import remove_repeated_passages
from carbontally.llm.toxicity import (
    fit_severity_model,
    build_graded_examples,
    score_toxicity,
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_language_classifier(docs: DataFrame) -> DomainClassifier:
    """Train a classifier for the languages in :data:`LANGUAGE_WEIGHTS` on the documents that have a ``lang``."""
    return fit_domain_classifier(
        docs.select("text", F.col("lang").alias("domain")), list(LANGUAGE_WEIGHTS)
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), from a model trained on the ``toxic`` flags in ``labels``."""
    docs = read_table(spark, folder, "documents")
    examples = build_graded_examples(
        docs, read_table(spark, folder, "labels"), grade="toxic"
    ).split_by_intensity()
    scored = score_toxicity(docs, fit_severity_model(examples))
    return scored.select("doc_id", "severity", "grade", "toxic_probability", "toxic")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by three or more documents, and return line counts and a digest of the remaining text."""
    cleaned = dedup_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "quality", "kept")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it is within the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = judge_documents(read_table(spark, folder, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    marked = mark_exact_duplicates(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming radius 3)."""
    marked = mark_near_duplicates(read_table(spark, folder, "documents"))
    return marked.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_texts(
    spark: SparkSession, folder: str, labelled_pages: DataFrame
) -> DataFrame:
    """The main text of each row of ``pages``, by a model trained on the given labelled pages."""
    extracted = extract_main_text(
        read_table(spark, folder, "pages"), fit_content_model(labelled_pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.tokenize(docs, load_tokenizer(tokenizer_dir), digests=True)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document sampling rates that meet the target language weights while preserving corpus size."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(docs, fit_language_classifier(docs), LANGUAGE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "source", "domain", "posteriors", "n_tokens", "rate", "n_copies"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans, and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
