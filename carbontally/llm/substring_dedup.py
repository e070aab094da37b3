"""Corpus-wide exact substring deduplication using Aho-Corasick automata.

1. *Find candidates.* Each window of words has an anchor, the minimum hash of its n-grams (Schleimer et al.,
   "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually share one, so only
   about one hash per fifteen words is shuffled to find the segments that may be duplicated.
2. *Verify.* Candidate segments are grouped by anchor and their windows are counted by exact match.
   Each run of duplicate windows forms a passage.
3. *Match.* Documents are hash-partitioned into fixed-size shards. Each shard builds automata for the passages
   that can occur in it and scans all of its documents with them.

Automaton size is bounded and each document is only scanned by its own shard's automata, so the cost is linear.
N-gram hashes only determine what is compared and where, so their collisions cannot affect the result.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, product, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carbontally.llm.arrays import RollingHash, WordSpans, iter_text_batches
from carbontally.llm.columns import text_or_empty
from carbontally.llm.frames import (
    null_safe_join,
    group_round_robin,
    alias_columns,
    pack_row,
    row_key,
    checkpoint_with_cleanup,
    unpack_row,
)
from carbontally.llm.salting import salted_join

_ANCHOR_WORDS = 8
# Per-row overhead added to the text size when sizing shards.
_ROW_BYTES = 100
_STRETCHES_PER_BUCKET = 5_000
# An automaton uses about 70 bytes of memory per pattern symbol.
_AUTOMATON_SYMBOLS = 1_000_000

# An anchor's segments are hashed into this many slots. It takes a few thousand distinct ones to fill the first 64.
_DIVERSITY_SLOTS = 512

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)


def _sliding_window_argmin(values: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``length`` values, by repeated window doubling."""
    positions = np.arange(len(values), dtype=np.int32)
    width = 1
    while width < length:
        step = min(width, length - width)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        width += step
    return positions


class _AnchorSegments:
    """Runs of consecutive windows that share an anchor, for a batch of texts. Each spans words ``[first, end)``."""

    def __init__(self, texts: list[bytes], window: int):
        self._words = words = WordSpans(texts)
        self.spans = RollingHash(words.hashes())
        ngram_size = min(_ANCHOR_WORDS, window)
        ngram_starts = np.arange(len(words.text) - ngram_size + 1)
        ngram_hashes = self.spans.of(ngram_starts, ngram_starts + ngram_size)
        window_starts = np.arange(len(words.text) - window + 1)
        window_starts = window_starts[
            words.text[window_starts] == words.text[window_starts + window - 1]
        ]
        anchor_positions = _sliding_window_argmin(
            ngram_hashes, window - ngram_size + 1
        )[window_starts]
        boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        self.anchor = ngram_hashes[anchor_positions[boundaries]].view(np.int64)
        self.first = window_starts[boundaries]
        self.end = (
            self.first + np.diff(boundaries, append=len(window_starts)) + window - 1
        )
        self.text = words.text[self.first]

    def cut(self, first: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Return the bytes of each word range ``[first, end)``."""
        byte_slices = map(
            slice,
            self._words.starts[first].tolist(),
            self._words.ends[end - 1].tolist(),
        )
        return map(self._words.buffer.__getitem__, byte_slices)


def _find_repeated_anchors(sharded_docs: DataFrame, window: int) -> DataFrame:
    """Return each ``anchor`` that occurs more than once in the corpus, with every ``shard`` that contains it.

    ``crowded`` flags hot anchors that occur in thousands of distinct segments, such as n-grams from boilerplate.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for texts in iter_text_batches(batch["text"]):
                segments = _AnchorSegments(texts, window)
                slot = (
                    segments.spans.of(segments.first, segments.end) % _DIVERSITY_SLOTS
                ).astype(np.int32)
                occurrences = pa.table(
                    {
                        "anchor": segments.anchor,
                        "shard": shard_ids[segments.text],
                        "slot": slot,
                    }
                )
                counts = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.to_batches()
                shard_ids = shard_ids[len(texts) :]

    schema = "anchor bigint, shard int, slot int, count_all bigint"
    anchors = checkpoint_with_cleanup(
        sharded_docs.select("shard", "text").mapInArrow(count_anchors, schema)
    )
    is_hot = F.expr("bit_or(IF(slot < 64, shiftleft(1L, slot), 0L)) = -1 AS crowded")
    repeated = checkpoint_with_cleanup(
        anchors.groupBy("anchor")
        .agg(F.sum("count_all").alias("times"), is_hot)
        .where("times > 1")
    )
    anchor_counts = repeated.select("anchor", "times")
    return checkpoint_with_cleanup(
        salted_join(
            anchors.select("shard", "anchor"),
            repeated.drop("times"),
            "anchor",
            sizes=anchor_counts,
        )
    )


def _find_candidate_segments(sharded_docs: DataFrame, window: int) -> DataFrame:
    """Count the occurrences (``times``) per ``shard`` of each segment (``stretch``) with a repeated anchor.

    ``route`` is the shuffle key, normally the anchor. For hot anchors, each window becomes its own segment and is
    keyed by its own hash, which avoids skew while still co-locating identical windows.
    """

    def extract_segments(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        anchor_hashes = anchors["anchor"].to_numpy()
        is_hot = anchors["crowded"].to_numpy().astype(bool)
        counts: Counter = Counter()
        for texts in iter_text_batches(docs["text"]):
            segments = _AnchorSegments(texts, window)
            keep_whole, needs_split = (
                np.isin(segments.anchor, anchor_hashes[mask])
                for mask in (~is_hot, is_hot)
            )
            counts.update(
                zip(
                    segments.anchor[keep_whole].tolist(),
                    segments.cut(segments.first[keep_whole], segments.end[keep_whole]),
                )
            )
            start_ranges = map(
                np.arange,
                segments.first[needs_split],
                segments.end[needs_split] - window + 1,
            )
            starts = np.concatenate([np.arange(0), *start_ranges])
            window_hashes = segments.spans.of(starts, starts + window).view(np.int64)
            counts.update(
                zip(window_hashes.tolist(), segments.cut(starts, starts + window))
            )
        return pa.table(
            {
                "shard": pa.repeat(docs["shard"][0], len(counts)),
                "route": pa.array(
                    [shuffle_key for shuffle_key, _ in counts], pa.int64()
                ),
                "stretch": pa.array(
                    [b" ".join(segment.split()) for _, segment in counts], pa.binary()
                ),
                "times": pa.array(counts.values(), pa.int64()),
            }
        )

    anchors = group_round_robin(_find_repeated_anchors(sharded_docs, window), "shard")
    by_shard = group_round_robin(sharded_docs.select("shard", "text"), "shard").cogroup(
        anchors
    )
    candidates = by_shard.applyInArrow(
        extract_segments, "shard int, route bigint, stretch binary, times bigint"
    )
    return checkpoint_with_cleanup(
        candidates.withColumn("stretch_hash", F.xxhash64("stretch"))
    )


def _window_slices(stretch: bytes, window: int) -> list[slice]:
    starts = [0, *accumulate(len(word) + 1 for word in stretch.split())]
    return [slice(start, end - 1) for start, end in zip(starts, starts[window:])]


def _verify_duplicate_passages(candidates: DataFrame, window: int) -> DataFrame:
    """Return each ``passage`` whose windows are all exact duplicates, with its source segment's ``stretch_hash``."""

    def verify_bucket(bucket: pa.Table) -> pa.Table:
        texts, counts, hashes = (
            bucket[name].to_pylist() for name in ("stretch", "times", "stretch_hash")
        )
        slices_by_text = [_window_slices(text, window) for text in texts]
        window_counts = Counter(
            text[span] for text, slices in zip(texts, slices_by_text) for span in slices
        )
        segment_hashes, passages = [], []
        for text, slices, count, segment_hash in zip(
            texts, slices_by_text, counts, hashes
        ):
            runs = (
                [(True, slices)]
                if count > 1
                else groupby(slices, lambda span: window_counts[text[span]] > 1)
            )
            for run in (list(run) for is_duplicate, run in runs if is_duplicate):
                segment_hashes.append(segment_hash)
                passages.append(text[run[0].start : run[-1].stop])
        return pa.table(
            {
                "stretch_hash": pa.array(segment_hashes, pa.int64()),
                "passage": pa.array(passages, pa.binary()),
            }
        )

    num_buckets = max(math.ceil(candidates.count() / _STRETCHES_PER_BUCKET), 1)
    segment_counts = candidates.groupBy("route", "stretch_hash", "stretch").agg(
        F.sum("times").alias("times")
    )
    by_bucket = group_round_robin(
        segment_counts.withColumn(
            "route", F.pmod("route", F.lit(num_buckets)).cast("int")
        ),
        "route",
    )
    return checkpoint_with_cleanup(
        by_bucket.applyInArrow(verify_bucket, "stretch_hash bigint, passage binary")
    )


class _WordEncoder:
    """Encodes each word of the given passages as two symbols, which shrinks their automata to a third of the size.

    The first and second symbols use disjoint ranges, so only whole words can match.
    All out-of-vocabulary words share one code.
    """

    def __init__(self, passages: Iterable[bytes]):
        vocabulary = dict.fromkeys(chain.from_iterable(map(bytes.split, passages)))
        alphabet_size = math.isqrt(len(vocabulary)) + 1
        first_symbols, second_symbols = (
            map(chr, range(start, start + alphabet_size))
            for start in (2, 2 + alphabet_size)
        )
        self._pairs = dict(
            zip(vocabulary, map("".join, product(first_symbols, second_symbols)))
        )

    def of(self, words: list[bytes]) -> str:
        return "".join(map(self._pairs.get, words, repeat("\x01\x01")))


def _build_automata(patterns: Iterable[str]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together cover all patterns. The value of a match is its length."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    size = 0
    for pattern in patterns:
        if size > _AUTOMATON_SYMBOLS:
            automaton.make_automaton()
            yield automaton
            automaton.clear()
            size = 0
        automaton.add_word(pattern)
        size += len(pattern)
    if size:
        automaton.make_automaton()
        yield automaton


def _remove_matched_spans(words: list[bytes], matches: list[tuple[int, int]]) -> dict:
    """Remove the words in each ``[start, end)`` match, merging overlapping and adjacent spans."""
    remaining_words, removed_spans, cursor = [], [], 0
    for start, end in sorted(matches):
        if start > cursor or not removed_spans:
            remaining_words += words[cursor:start]
            removed_spans.append({"start": start})
        cursor = removed_spans[-1]["end"] = max(cursor, end)
    remaining_words += words[cursor:]
    text = b" ".join(remaining_words).decode(errors="replace")
    return {
        "text": text,
        "n_words": len(words),
        "n_removed": len(words) - len(remaining_words),
        "removed": removed_spans,
    }


def _clean_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    unique_passages = set(passages["passage"].to_pylist())
    texts = list(chain.from_iterable(iter_text_batches(docs["text"])))
    encoder = _WordEncoder(unique_passages)
    words_by_text = {text: text.split() for text in texts}
    encoded = {text: encoder.of(words) for text, words in words_by_text.items()}
    matches: dict[bytes, list] = {text: [] for text in words_by_text}
    for automaton in _build_automata(
        encoder.of(passage.split()) for passage in unique_passages
    ):
        for text, spans in matches.items():
            spans.extend(
                ((last + 1 - length) // 2, (last + 1) // 2)
                for last, length in automaton.iter(encoded[text])
            )
    results = pa.Table.from_pylist(
        [_remove_matched_spans(words_by_text[text], matches[text]) for text in texts],
        _RESULT_SCHEMA,
    )
    return results.append_column("row", docs["row"])


def _clean_duplicate_rows(duplicate_rows: DataFrame, window: int) -> DataFrame:
    """Clean duplicate rows without a shuffle, since every window in such a row also occurs in its copies."""

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_lists = map(
                bytes.split, chain.from_iterable(iter_text_batches(batch["text"]))
            )
            results = [
                _remove_matched_spans(
                    words, [(0, len(words))] if len(words) >= window else []
                )
                for words in word_lists
            ]
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA).append_column(
                "row", batch["row"]
            )

    return duplicate_rows.select("text", "row").mapInArrow(
        clean_batches,
        from_arrow_schema(_RESULT_SCHEMA).add(duplicate_rows.schema["row"]),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = 2_000_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Repeats within a document count, and all occurrences are removed, including the first. Words are split on
    ASCII whitespace and compared exactly. ``text`` is replaced by the remaining words, joined by single spaces.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed`` (``[start, end)`` spans of word indices),
    overwriting existing columns with those names. Each shard holds about ``shard_bytes`` of text.

    Null or empty text has no words, and text shorter than the window keeps all its words. Ids do not affect the
    result: they may be null, and duplicate rows are treated like any other repeat. Empty input gives empty output.

    Rows with the same id and text always hash to the same shard. If they exceed the shard size, a single
    representative is used in the search so that no task has to hold the whole group.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    total_bytes = F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES).alias("bytes")
    key_sizes = checkpoint_with_cleanup(
        docs.groupBy(*alias_columns(row_key())).agg(
            total_bytes, F.count("*").alias("n_rows")
        )
    )
    skewed_keys = checkpoint_with_cleanup(
        key_sizes.where((F.col("n_rows") > 1) & (F.col("bytes") > shard_bytes)).select(
            *row_key()
        )
    )
    num_shards = math.ceil(
        (key_sizes.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes
    )
    shard = (
        F.pmod(F.xxhash64(*row_key().values()), F.lit(num_shards))
        .cast("int")
        .alias("shard")
    )
    rows = docs.select(
        "doc_id",
        shard,
        text_or_empty().alias("text"),
        pack_row(docs, without_text=True),
    )
    sharded_docs, skewed_docs = (
        null_safe_join(rows, skewed_keys, row_key(), how).drop("doc_id")
        for how in ("left_anti", "left_semi")
    )
    representatives = checkpoint_with_cleanup(skewed_docs.drop("row").distinct())

    candidates = _find_candidate_segments(
        sharded_docs.drop("row").union(representatives), window
    )
    verified = _verify_duplicate_passages(candidates, window)
    passages = salted_join(
        candidates.select("shard", "stretch_hash"), verified, "stretch_hash"
    )
    by_shard = group_round_robin(sharded_docs, "shard").cogroup(
        group_round_robin(passages.select("shard", "passage"), "shard")
    )
    cleaned = by_shard.applyInArrow(
        _clean_shard, from_arrow_schema(_RESULT_SCHEMA).add(sharded_docs.schema["row"])
    )
    return unpack_row(cleaned.union(_clean_duplicate_rows(skewed_docs, window)))
