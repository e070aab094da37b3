"""Near-duplicate detection with SimHash (Charikar, 2002), using a meet-in-the-middle Hamming search.

Two fingerprints are within a radius if and only if some variant is within half that radius of both. Each distinct
fingerprint emits the variants in its half-radius Hamming ball, the variants are shuffled by value, and fingerprints
that share one are linked. The number of fingerprints per variant is bounded, so duplicates cannot cause skew.

An odd radius 2h + 1 has no midpoint: one side must flip h + 1 bits. Of the bits in which two fingerprints differ,
one of them has at least h + 1 set, so beyond the full ball of radius h it is enough to *clear* h + 1 bits.
For radius 3 this generates about 570 variants instead of 2,081, with no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.llm.arrays import map_text_batches, splitmix64
from carbontally.llm.columns import text_or_empty
from carbontally.llm.frames import (
    null_safe_join,
    group_round_robin,
    null_safe_anti_join,
    alias_columns,
    hint_shuffle_hash,
    row_key,
    checkpoint_with_cleanup,
    get_shuffle_partitions,
)
from carbontally.llm.salting import salted_join
from carbontally.operators.graph import connected_components

FINGERPRINT_BITS = 64
SEED = 42
MAX_RADIUS = 6

# Each variant stores the index of the mask that produced it, so its source fingerprint can be recovered.
_VARIANT_DTYPE = np.dtype([("value", "<u8"), ("mask", "<u2")])
_VARIANTS_PER_BUCKET = 250_000
_VARIANT_BATCH_SIZE = 2_000_000
_SHINGLE_BATCH_SIZE = 50_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text without words has fingerprint 0.
    """
    return map_text_batches(
        text,
        "bigint",
        lambda texts: pa.array(
            [_compute_simhash(value, shingle_words) for value in texts]
        ),
    )


class VariantMasks:
    """XOR masks that generate a fingerprint's variants. Masks flagged as ``outer`` may only clear bits."""

    def __init__(self, radius: int):
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(f"The radius must be from 0 to {MAX_RADIUS} bits.")
        bit_flips = (
            bits
            for size in range((radius + 1) // 2 + 1)
            for bits in combinations(range(FINGERPRINT_BITS), size)
        )
        self.radius = radius
        self.masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        self.outer = np.bitwise_count(self.masks) > radius // 2
        self.usual_size = float(
            np.where(self.outer, 0.5 ** (radius // 2 + 1), 1.0).sum()
        )

    def variants(self, fingerprints: np.ndarray) -> np.ndarray:
        required_bits = self.masks * self.outer
        source_idx, mask_idx = np.nonzero((~fingerprints[:, None] & required_bits) == 0)
        variants = np.empty(len(mask_idx), _VARIANT_DTYPE)
        variants["value"], variants["mask"] = (
            fingerprints[source_idx] ^ self.masks[mask_idx],
            mask_idx,
        )
        return variants

    def links(self, variants: np.ndarray) -> np.ndarray:
        """Return distinct, distance-verified edges that connect the fingerprints sharing a variant.

        A fingerprint that generated a variant with an inner mask is within the radius of all others that share
        it. Linking them to one such hub therefore gives the same connected components as linking all pairs.
        """
        variants = variants[np.argsort(variants["value"])]
        matches_previous = np.concatenate(
            [[False], variants["value"][1:] == variants["value"][:-1], [False]]
        )
        collisions = variants[matches_previous[1:] | matches_previous[:-1]]
        value = collisions["value"]
        is_outer = self.outer[collisions["mask"]]
        source = collisions["value"] ^ self.masks[collisions["mask"]]
        order = np.lexsort((source, is_outer, value))
        value = value[order]
        is_outer = is_outer[order]
        source = source[order]
        hub_idx = np.searchsorted(value, value)
        distance = np.bitwise_count(source ^ source[hub_idx])
        # A pair closer than the radius also shares an inner variant, and is emitted for that variant instead.
        is_edge = (
            ~is_outer[hub_idx]
            & (distance > 0)
            & np.where(is_outer, distance == self.radius, distance <= self.radius)
        )
        return np.unique(
            np.sort(
                np.stack([source, source[hub_idx]], axis=1)[is_edge].view(np.int64)
            ),
            axis=0,
        )


def _pack_by_bucket(variants: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack variants into one binary row per bucket, since per-row overhead is several times a variant's ten bytes."""
    bucket_ids = (splitmix64(variants["value"]) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, starts = np.unique(bucket_ids[order], return_index=True)
    packed = [chunk.tobytes() for chunk in np.split(variants.take(order), starts[1:])]
    return pa.record_batch({"bucket": unique_ids.astype(np.int32), "variants": packed})


def build_fingerprint_edges(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Build (``node``, ``neighbour``) edges so that ``fingerprint`` values within ``radius`` bits share a component."""
    variant_masks = VariantMasks(radius)
    distinct_fingerprints = checkpoint_with_cleanup(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    num_buckets = max(
        math.ceil(
            distinct_fingerprints.count()
            * variant_masks.usual_size
            / _VARIANTS_PER_BUCKET
        ),
        1,
    )
    chunk_size = _VARIANT_BATCH_SIZE // len(variant_masks.masks)

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(values), chunk_size):
                yield _pack_by_bucket(
                    variant_masks.variants(values[start : start + chunk_size]),
                    num_buckets,
                )

    def find_edges(bucket: pa.Table) -> pa.Table:
        pairs = variant_masks.links(
            np.frombuffer(b"".join(bucket["variants"].to_pylist()), _VARIANT_DTYPE)
        )
        return pa.table({"node": pairs[:, 0], "neighbour": pairs[:, 1]})

    # Repartition explicitly: fingerprints are small but costly to expand, so input size must not set the parallelism.
    repartitioned = distinct_fingerprints.repartition(
        min(num_buckets, get_shuffle_partitions(distinct_fingerprints.sparkSession)),
        "fingerprint",
    )
    variants = repartitioned.mapInArrow(emit_variants, "bucket int, variants binary")
    return (
        group_round_robin(variants, "bucket")
        .applyInArrow(find_edges, "node bigint, neighbour bigint")
        .distinct()
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return ``fingerprint``, ``n_rows`` and the component representative's key (``first``) per distinct id and text."""
    fingerprints = docs.select(
        *alias_columns(row_key()),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    fingerprints = checkpoint_with_cleanup(
        fingerprints.groupBy(*fingerprints.columns).agg(F.count("*").alias("n_rows"))
    )
    components = checkpoint_with_cleanup(
        connected_components(
            checkpoint_with_cleanup(build_fingerprint_edges(fingerprints, radius))
        )
    )
    members = salted_join(
        fingerprints, components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = checkpoint_with_cleanup(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *row_key())
    representatives = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    representatives = checkpoint_with_cleanup(representatives.filter("size > 1"))
    clusters = salted_join(
        members,
        representatives,
        "component",
        "left",
        representatives.select("component", "size"),
    )
    return clusters.select(
        *row_key(),
        "fingerprint",
        "n_rows",
        F.coalesce("first", sort_key).alias("first"),
    )


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Add each row's :func:`fingerprint` and ``component_id``, overwriting any existing columns with those names.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows
    get the same result. Null ids are ignored, so ``component_id`` is null only if every id in the component
    is null. Empty input gives empty output.
    """
    clusters = hint_shuffle_hash(_cluster_near_duplicates(docs, shingle_words, radius))
    return null_safe_join(
        docs,
        clusters.selectExpr(*row_key(), "fingerprint", "first.doc_id AS component_id"),
        row_key(),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per component of :func:`mark_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by the lowest text hash, and then arbitrarily.
    """
    clusters = _cluster_near_duplicates(docs, shingle_words, radius)
    is_representative = F.expr(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    )
    duplicate_keys = checkpoint_with_cleanup(
        clusters.select(*row_key(), "n_rows", is_representative.alias("stays")).filter(
            "NOT stays OR n_rows > 1"
        )
    )
    representative_copies = null_safe_join(
        docs,
        checkpoint_with_cleanup(duplicate_keys.filter("stays").select(*row_key())),
        row_key(),
        "left_semi",
    )
    deduplicated = (
        representative_copies.groupBy(*row_key().values())
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )
    return null_safe_anti_join(docs, duplicate_keys, row_key()).union(deduplicated)
