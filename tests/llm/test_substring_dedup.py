"""Test substring deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from carbontally.llm import substring_dedup
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SCHEMA,
    Doc,
    documents,
    make_docs,
    generate_text,
    split_words,
)


def assert_matches_brute_force(spark, docs, window, **options):
    words_per_doc = [split_words(doc.text) for doc in docs]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for doc, words, ngrams in zip(docs, words_per_doc, ngrams_per_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (doc.doc_id, deduped_text, len(words), len(removed), sorted(removed))
        )

    rows = substring_dedup.remove_repeated_passages(
        documents(spark, docs), window, **options
    ).collect()
    actual = [
        (
            *row[:2],
            row.n_words,
            row.n_removed,
            [pos for span in row.removed for pos in range(*span)],
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_removes_repeats_of_at_least_window_length_at_any_position(spark):
    below_window = generate_text("a", 34, "fr")
    exact_window = generate_text("b", 35, "fr")
    above_window = generate_text("c", 120)
    texts = [
        f"p {below_window} q",
        f"r {below_window} s",
        exact_window,
        f"{generate_text(1, 50)}\n" + exact_window.replace(" ", "\t\r\n"),
        f"x{exact_window}",
        exact_window.upper(),
        f"{above_window} between {above_window}",
        " ".join(
            [
                generate_text(2, 9),
                *above_window.split()[30:80],
                "1",
                exact_window,
                generate_text(3, 40),
            ]
        ),
        "la " * 35,
        "lo " * 36,
        "tick tock " * 19,
    ]
    assert_matches_brute_force(
        spark, make_docs(texts) + EDGE_CASE_DOCS, 35, shard_bytes=50_000
    )


@pytest.mark.parametrize("window", [1, 11])
def test_removes_random_repeats_across_many_small_shards_and_automata(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_SYMBOLS", 200)
    monkeypatch.setattr(substring_dedup, "_STRETCHES_PER_BUCKET", 50)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "aa"], k=rng.randrange(60)) + [str(i)])
        for i in range(50)
    ]
    assert_matches_brute_force(spark, make_docs(texts), window, shard_bytes=1000)


def test_result_stays_exact_when_skewed_boilerplate_is_split(spark):
    boilerplate = generate_text("notice", 16)
    texts = [f"{i} {boilerplate} {i % 7000}" for i in range(9000)]
    assert_matches_brute_force(spark, make_docs(texts), 17)


def test_null_id_rows_are_spread_across_shards(spark, monkeypatch):
    original_clean_shard = substring_dedup._clean_shard

    def clean_shard_with_size_limit(docs, passages):
        if len(docs) > 100:
            raise MemoryError
        return original_clean_shard(docs, passages)

    monkeypatch.setattr(substring_dedup, "_clean_shard", clean_shard_with_size_limit)
    duplicate_text = generate_text("copied", 50)
    null_id_docs = [
        Doc(None, text)
        for text in (
            duplicate_text,
            generate_text("window", 35),
            generate_text("short", 34),
            None,
        )
        for _ in range(300)
    ]
    other_docs = make_docs(
        [
            f"{generate_text(1, 40)} {duplicate_text} {generate_text(2, 40)}",
            generate_text(3, 80),
            generate_text("alone and long", 4000),
        ]
    )
    assert_matches_brute_force(spark, null_id_docs + other_docs, 35, shard_bytes=20_000)


def test_documents_are_copartitioned_with_automata_in_one_shuffle(spark, capsys):
    substring_dedup.remove_repeated_passages(
        make_df(spark, SCHEMA, make_docs(["lo " * 40]))
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange shufflepartitionidpassthrough") == 2
        and "hashpartitioning(shard" not in plan
    )
