"""Pipeline from raw documents to training tokens: quality filtering, line and near deduplication, mixing, tokenisation.

Each stage takes the SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.bpe import tokenize
from carbontally.llm.frames import eager_shuffle_cleanup, pack_row, unpack_row
from carbontally.llm.line_dedup import dedup_lines
from carbontally.llm.mixing import mix_documents
from carbontally.llm.quality_rules import filter_documents
from carbontally.llm.queries import (
    LANGUAGE_WEIGHTS,
    fit_language_classifier,
    load_tokenizer,
    read_table,
)
from carbontally.llm.simhash import drop_near_duplicates
from carbontally.sources.scratch import create_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return filter_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently duplicated line in only one document, and recompute ``n_chars``.

    No rows are dropped, even if all their lines are removed; null text becomes empty. Other columns are unchanged.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", pack_row(docs, without_text=True))
    )
    return unpack_row(
        deduped_df.select(
            "row", "text", F.length("text").cast("bigint").alias("n_chars")
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest corpus that matches the language weights without repeating any document.

    Documents with no language label are classified from their text. If no document has a weighted language, all are kept.
    """
    return mix_documents(
        docs, fit_language_classifier(docs), LANGUAGE_WEIGHTS, max_rate=1.0
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null or empty text), with digests of the ids and of the decoded text."""
    return tokenize(
        docs.select("doc_id", "lang", "source", "text"), load_tokenizer(), digests=True
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
