"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carbontally.llm.exact_dedup import content_defined_chunks, mark_exact_duplicates
from carbontally.llm.simhash import (
    VariantMasks,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    ascii_lower,
    make_docs,
    generate_text,
    split_words,
)


@pytest.mark.parametrize(("mean_pieces", "hash_bits"), [(16, 64), (1, 1)])
def test_marks_exact_duplicates_despite_hash_collisions(spark, mean_pieces, hash_bits):
    long_text = generate_text(1, 900)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text[:-1],
        "one. two.",
        " two.one.",
        "one. two.one.",
        "É",
        "é",
        "aÉ",
        "AÉ",
    ]
    docs = [*make_docs(texts), *EDGE_CASE_DOCS, Doc(None, long_text)]

    def expected_row(doc):
        group_ids = [
            other.doc_id
            for other in docs
            if ascii_lower(other.text) == ascii_lower(doc.text)
        ]
        keep_id = max(set(group_ids) - {None}, default=None)
        return (
            doc.doc_id,
            keep_id,
            len(group_ids),
            doc.doc_id == keep_id,
            sha256(ascii_lower(doc.text).encode()).hexdigest(),
        )

    marked_df = mark_exact_duplicates(documents(spark, docs), mean_pieces, hash_bits)
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256"),
        map(expected_row, docs),
    )


def test_chunks_are_lossless_bounded_and_stable_under_insertion(spark):
    texts = [
        generate_text(2, 3000),
        "An insertion " + generate_text(2, 3000),
        "\U0001f600" * 40_000,
        ".\n" * 5000,
        "",
    ]
    rows = (
        documents(spark, make_docs(texts))
        .orderBy("doc_id")
        .select(content_defined_chunks(F.col("text"), 4))
        .collect()
    )
    chunks = [row[0] for row in rows]

    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) <= 16 * 513
    assert len(chunks[0]) > 30 and len(set(chunks[1]) - set(chunks[0])) <= 2


def brute_force_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", range(6))
def test_variant_masks_give_same_components_as_all_pairs_comparison(radius):
    rng = random.Random(radius)
    masks = VariantMasks(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    bit_flips = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i // 2 % 2))
        for i in range(len(centres))
    ]
    dense_cluster = [rng.getrandbits(14) << 50 | 0xFFFFFF for _ in range(60)]
    fingerprints = sorted(
        {
            *centres,
            *(centre ^ flip for centre, flip in zip(centres, bit_flips)),
            *dense_cluster,
        }
    )
    edges = (
        masks.links(masks.variants(np.array(fingerprints, np.uint64)))
        .view(np.uint64)
        .tolist()
    )

    assert all(0 < (a ^ b).bit_count() <= radius for a, b in edges)
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_near_dedup_matches_brute_force_and_keeps_one_row_per_component(spark):
    base_words = generate_text("base", 1500).split()
    edited_texts = [
        " ".join(generate_text("edit", num_edits).split() + base_words[num_edits:])
        for num_edits in range(0, 160, 4)
    ]
    docs = (
        make_docs(
            [
                *reversed(edited_texts),
                "one",
                "ONE",
                "one two",
                "one  two\n",
                "one two three four",
            ]
        )
        + EDGE_CASE_DOCS
    )
    fingerprints = [brute_force_fingerprint(doc.text) for doc in docs]
    components = brute_force_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )

    def min_doc_id(component):
        return min(
            {
                doc.doc_id
                for doc, fingerprint in zip(docs, fingerprints)
                if fingerprint in component
            }
            - {None},
            default=None,
        )

    marked_rows = mark_near_duplicates(documents(spark, docs)).collect()
    assert (
        max(
            (a ^ b).bit_count()
            for component in components.values()
            for a in component
            for b in component
        )
        > 3
    )
    assert_same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in marked_rows
        ],
        [
            (doc.doc_id, fingerprint, min_doc_id(components[fingerprint]))
            for doc, fingerprint in zip(docs, fingerprints)
        ],
    )
    deduped_df = drop_near_duplicates(documents(spark, docs)).select("doc_id")
    assert_same_rows(
        deduped_df, [(min_doc_id(component),) for component in set(components.values())]
    )
