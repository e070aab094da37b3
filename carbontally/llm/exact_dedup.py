"""Exact deduplication using content-defined chunking. No Python runs on executors.

Each text is split at content-defined boundaries, and each distinct chunk gets an id that is verified against its
bytes. Two texts are equal if their recipes (lists of chunk ids) are equal. Chunks are shuffled once, after map-side
deduplication; full texts are never shuffled, and hash collisions cannot affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.llm.columns import ascii_lower, bind_once, text_or_empty
from carbontally.llm.frames import (
    null_safe_join,
    alias_columns,
    hint_shuffle_hash,
    row_key,
    checkpoint_with_cleanup,
)
from carbontally.llm.salting import salted_join

# Matches a sentence or line with its terminator, or 512 characters of a longer one. Matches cover any text without gaps.
_SENTENCE_PATTERN = r"[^.!?\n]{1,512}[.!?\n]?|[.!?\n]"


def content_defined_chunks(text: Column, mean_pieces: int = 16) -> Column:
    """Split text after each sentence whose hash is a multiple of ``mean_pieces``, so edits only affect local boundaries.

    A chunk has at most ``4 * mean_pieces`` sentences. Empty text produces no chunks.
    """
    max_pieces = F.lit(4 * mean_pieces)

    def build_chunks(pieces: Column) -> Column:
        def boundary_after(piece: Column, index: Column) -> Column:
            return F.when(
                (F.hash(piece) % mean_pieces == 0) | (index + 1 == F.size(pieces)),
                index + 1,
            )

        def chunks_between(start: Column, end: Column) -> Column:
            offsets = F.sequence(F.coalesce(start, F.lit(0)), end - 1, max_pieces)
            return F.transform(
                offsets,
                lambda offset: F.concat_ws(
                    "", F.slice(pieces, offset + 1, F.least(max_pieces, end - offset))
                ),
            )

        return bind_once(
            F.array_compact(F.transform(pieces, boundary_after)),
            lambda boundaries: F.flatten(
                F.transform(
                    boundaries,
                    lambda end, i: chunks_between(F.get(boundaries, i - 1), end),
                )
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0), build_chunks
    )


def _explode_chunks(docs: DataFrame, mean_pieces: int, hash_bits: int) -> DataFrame:
    """Return one row per chunk of each text. Empty text produces a single empty chunk."""
    lowercased_df = docs.select(
        *alias_columns(row_key()), ascii_lower(text_or_empty()).alias("text")
    )
    hashed_df = lowercased_df.withColumn("text_sha256", F.sha2("text", 256))
    exploded_chunks = F.posexplode_outer(
        content_defined_chunks(F.col("text"), mean_pieces)
    ).alias("position", "chunk")
    chunks_df = hashed_df.select(*row_key(), "text_sha256", exploded_chunks).fillna(
        {"position": 0, "chunk": ""}
    )
    return chunks_df.withColumn(
        "chunk_hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
    )


def _find_hash_collisions(chunks_df: DataFrame) -> DataFrame:
    """Number the distinct chunks for each hash from 0 and return those with a nonzero ``variant``."""
    chunks_by_hash_df = chunks_df.groupBy("chunk_hash").agg(
        F.sort_array(F.collect_set("chunk")).alias("chunks")
    )
    return chunks_by_hash_df.select(
        "chunk_hash", F.posexplode("chunks").alias("variant", "chunk")
    ).filter("variant > 0")


def build_chunk_recipes(
    docs: DataFrame, mean_pieces: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Return the ``recipe``, ``text_sha256`` and row count ``n_rows`` for each distinct id and text.

    A recipe is the ordered list of a text's chunk ids. Each id consists of a ``chunk_hash`` of
    ``hash_bits`` bits and a ``variant`` that disambiguates hash collisions.
    """
    chunks_df = _explode_chunks(docs, mean_pieces, hash_bits)
    variants_df = chunks_df.join(
        checkpoint_with_cleanup(_find_hash_collisions(chunks_df)),
        ["chunk_hash", "chunk"],
        "left",
    )
    chunk_id = F.struct("chunk_hash", F.coalesce("variant", F.lit(0)).alias("variant"))
    sorted_chunks = F.sort_array(
        F.collect_set(F.struct("position", chunk_id.alias("identifier")))
    )
    return variants_df.groupBy(*row_key(), "text_sha256").agg(
        sorted_chunks["identifier"].alias("recipe"),
        F.count_if(F.col("position") == 0).alias("n_rows"),
    )


def mark_exact_duplicates(
    docs: DataFrame, mean_pieces: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, replacing existing columns with those names.

    Texts are compared and hashed after ASCII lowercasing, with null treated as empty. The largest id in each
    duplicate group is kept. ``group_size`` counts all rows, including repeated ones, and rows that tie on the
    largest id are all kept. A null id is kept only if its group has no non-null id. Empty input produces
    empty output. The result does not depend on either tuning parameter of :func:`build_chunk_recipes`.
    """
    recipes_df = checkpoint_with_cleanup(
        build_chunk_recipes(docs, mean_pieces, hash_bits)
    )
    groups_df = recipes_df.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    duplicates_df = checkpoint_with_cleanup(groups_df.filter("group_size > 1"))
    marked_df = salted_join(
        recipes_df,
        duplicates_df,
        "recipe",
        "left",
        duplicates_df.select("recipe", "group_size"),
    ).select(
        *row_key(),
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
    return null_safe_join(docs, hint_shuffle_hash(marked_df), row_key())
