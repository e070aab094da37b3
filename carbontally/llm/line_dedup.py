"""Batched deduplication of lines shared by many documents, such as menus and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.llm.columns import WHITE_SPACE, ascii_lower, bind_once, text_or_empty
from carbontally.llm.frames import (
    null_safe_join,
    alias_columns,
    hint_shuffle_hash,
    row_key,
    checkpoint_with_cleanup,
    with_struct_fields,
)
from carbontally.llm.line_index import LineIndex
from carbontally.llm.salting import salted_join
from carbontally.sources.scratch import create_scratch_folder


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Checkpoint the ``position`` and 128-bit ``line_hash`` of each normalised line of at least ``min_length``."""
    lines_df = docs.select(
        *alias_columns(row_key()),
        F.split(ascii_lower(text_or_empty()), "\n").alias("lines")
    )
    normalised_lines = F.transform(
        "lines", lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    hashes = F.transform(
        normalised_lines,
        lambda line: F.when(F.length(line) >= min_length, F.unhex(F.md5(line))),
    )
    exploded_df = lines_df.select(
        *row_key(), F.posexplode(hashes).alias("position", "line_hash")
    )
    return checkpoint_with_cleanup(exploded_df.dropna(subset="line_hash"))


def _split_by_doc_id_desc(lines_df: DataFrame, batches: int) -> list[DataFrame]:
    """Split lines into roughly equal-sized ``doc_id`` ranges, in descending order with nulls last."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = sorted(
        set(
            lines_df.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or ()
        )
    )[:-1]
    batch_dfs, remaining_df = [], lines_df
    for boundary in reversed(boundaries):
        batch_dfs.append(remaining_df.filter(F.col("doc_id") > boundary))
        remaining_df = lines_df.filter(
            (F.col("doc_id") <= boundary) | F.col("doc_id").isNull()
        )
    return [*batch_dfs, remaining_df]


def _remove_common_lines(
    docs: DataFrame, lines_df: DataFrame, common_lines_df: DataFrame
) -> DataFrame:
    matched_df = salted_join(
        lines_df,
        common_lines_df.drop("n_docs"),
        "line_hash",
        sizes=common_lines_df.select("line_hash", "n_docs"),
    )
    duplicates_df = matched_df.filter("NOT doc_id <=> owner")
    dropped_df = checkpoint_with_cleanup(
        duplicates_df.groupBy(*row_key()).agg(
            F.sort_array(F.collect_set("position")).alias("dropped_lines")
        )
    )
    dropped_positions = F.coalesce("dropped_lines", F.array())

    def build_result(all_lines):
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_positions
        )
        return F.struct(
            F.array_join(
                F.transform(kept_positions, lambda position: all_lines[position]), "\n"
            ).alias("text"),
            F.size(all_lines).cast("bigint").alias("n_lines"),
            F.size(dropped_positions).cast("bigint").alias("n_dropped"),
            dropped_positions.alias("dropped_lines"),
        )

    return with_struct_fields(
        null_safe_join(docs, hint_shuffle_hash(dropped_df), row_key()),
        bind_once(F.split(text_or_empty(), "\n"), build_result),
    )


def dedup_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 4
) -> DataFrame:
    """Remove each line found in at least ``min_docs`` documents from all but the one with the largest id.

    Lines are compared after trimming ASCII whitespace and ASCII lowercasing. Normalised lines shorter than
    ``min_length`` code points are always kept. The corpus is added to a :class:`LineIndex` in ``batches``
    descending id ranges, so the first owner assigned to a line is the document that keeps it. The result
    does not depend on the number of batches. Only hashes are shuffled until the final join with the texts.

    ``text`` is replaced with the remaining lines. Adds ``n_lines`` (before removal), ``n_dropped`` and
    ``dropped_lines`` (zero-based positions), replacing existing columns with those names. Null or empty
    text counts as one empty line. Rows that share an id count as one document but each gets its own
    result; a null id sorts lowest. Empty input produces empty output.
    """
    lines_df = _hash_lines(docs, min_length)
    with LineIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "line-index")
    ) as index:
        for batch_df in _split_by_doc_id_desc(lines_df, batches):
            index.add(batch_df)
        return _remove_common_lines(docs, lines_df, index.common_lines(min_docs))


def dedup_new_lines(
    batch_df: DataFrame, index: LineIndex, min_docs: int = 3, min_length: int = 20
) -> DataFrame:
    """Add a batch of new documents to a persistent index and deduplicate its lines as in :func:`dedup_lines`.

    Documents from all batches count towards ``min_docs``. A line is kept in the first batch that
    contained it, because earlier results are not updated.
    """
    lines_df = _hash_lines(batch_df, min_length)
    index.add(lines_df)
    return _remove_common_lines(batch_df, lines_df, index.common_lines(min_docs))
