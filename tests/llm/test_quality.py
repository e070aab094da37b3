"""Test the quality rules against a brute-force reference and the weakly supervised classifier against ground truth."""

import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from carbontally.llm.quality_model import (
    LABELLING_FUNCTIONS,
    fit_label_model,
    fit_quality,
    score_quality,
)
from carbontally.llm.quality_rules import (
    QualityRule,
    filter_documents,
    fit_thresholds,
    judge_documents,
    build_quantile_sketches,
)
from carbontally.llm.queries import read_table
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    make_docs,
    generate_text,
    split_words,
)


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def insert_symbols(text):
    """Append a symbol to every third word of the text."""
    return " ".join(word + "#" * (i % 3 == 0) for i, word in enumerate(text.split()))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "A ", "é\U0001f600 ", "<&> ", "\n", "\r\n", "\t"]
    unique_words = [f"w{i}" for i in range(75)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words + unique_words[:26],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)
    ] + list(map(" ".join, boundary_cases))
    docs = make_docs(texts) + EDGE_CASE_DOCS

    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [(doc.doc_id, *brute_force_counts(doc.text)) for doc in docs]
    assert_same_rows(judge_documents(documents(spark, docs)).select(*columns), expected)


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    clean_docs = make_docs(generate_text(i, 80) for i in range(200))
    forum_docs = make_docs(
        (insert_symbols(generate_text(i, 80)) for i in range(50)), 200, source=None
    )
    outlier_docs = [
        Doc(300, forum_docs[0].text),
        Doc(301, forum_docs[0].text, source="tiny"),
        Doc(302, forum_docs[0].text, lang=None),
        Doc(303, " ".join(f"{i:020d}" for i in range(60))),
        Doc(304, generate_text("short", 10)),
    ]
    assert_same_rows(
        filter_documents(documents(spark, clean_docs + forum_docs + outlier_docs)),
        clean_docs + forum_docs,
    )


def test_sketches_merge_and_are_accurate_to_one_percent(spark):
    values = np.random.default_rng(0).lognormal(3, 1, 4000)
    df = make_df(
        spark,
        "lang string, source string, top double, one int",
        [("en", "web", value, 1) for value in values],
    )
    rules = [QualityRule("size", "top", "one", 0.0, two_sided=True)]
    sketches = [
        build_quantile_sketches(df.filter(f"int(top) % 2 = {parity}"), rules)
        for parity in (0, 1)
    ]
    thresholds = (
        fit_thresholds(sketches[0].union(sketches[1]), rules, reach=0.0)
        .first()
        .limits["size"]
    )

    assert list(thresholds) == pytest.approx(
        np.quantile(values, [0.25, 0.75], method="inverted_cdf"), rel=0.01
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.3])
    y_true = rng.choice([-1, 1], size=(20_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.7
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies() == pytest.approx(
        accuracies, abs=0.02
    ) and model.prior == pytest.approx(0.7, abs=0.02)
    weighted_vote = np.sign(model.posterior(votes) - 0.5)
    majority_vote = np.sign(votes.sum(axis=1))
    assert np.mean(weighted_vote == y_true[:, 0]) > np.mean(
        majority_vote == y_true[:, 0]
    )


def test_classifier_agrees_with_held_out_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    model = fit_quality(docs_df)
    labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    rows = score_quality(docs_df, model).join(labels_df, "doc_id").collect()

    assert list(model.accuracies) == list(LABELLING_FUNCTIONS)
    assert (
        fmean(row.kept for row in rows if row.good) > 0.97
        and fmean(row.kept for row in rows if not row.good) < 0.05
    )


def test_only_empty_texts_are_dropped_from_clean_corpus(spark):
    docs_df = documents(
        spark, make_docs([None, " ", *(generate_text(i, 20 + i) for i in range(150))])
    )
    assert_same_rows(
        score_quality(docs_df, fit_quality(docs_df))
        .filter("NOT kept")
        .select("doc_id", "quality"),
        [(0, 0.0), (1, 0.0)],
    )
