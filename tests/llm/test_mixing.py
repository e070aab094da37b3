"""Tests for mixing to target weights: domain posteriors, fitted sampling rates and the sampled corpus."""

from collections import Counter

import numpy as np
import pytest

from carbontally.llm.mixing import (
    fit_domain_classifier,
    fit_sampling_rates,
    mix_documents,
    plan_mix,
)
from tests.llm.corpora import Doc, documents, generate_text

MEMBERS_SCHEMA = "n_rows bigint, n_tokens bigint, posteriors array<double>"
WEIGHTS = {"en": 1.0, "de": 1.0, "absent": 5.0}


@pytest.fixture(scope="module")
def corpus(spark):
    languages = ["en"] * 600 + ["de"] * 200 + ["fr"] * 50
    docs = [
        Doc(doc_id, generate_text(doc_id, 30, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return documents(
        spark, [*docs, Doc(900, generate_text(0, 30, "de"), None), Doc(901, None, None)]
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return fit_domain_classifier(
        corpus.selectExpr("text", "lang AS domain"), list(WEIGHTS)
    )


def test_expected_token_counts_match_targets(corpus, classifier):
    rows_by_id = {
        row.doc_id: row
        for row in plan_mix(corpus, classifier, WEIGHTS, budget=18_000).collect()
    }
    expected_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posteriors)
        for row in rows_by_id.values()
    )

    assert classifier.domains == ["de", "en", None]
    assert expected_tokens == pytest.approx([9000, 9000, 0], abs=30)
    assert all(abs(row.n_copies - row.rate) < 1 for row in rows_by_id.values())
    assert (rows_by_id[900].domain, rows_by_id[900].rate) == (
        "de",
        pytest.approx(1.5, abs=0.02),
    )
    assert rows_by_id[901].n_tokens == 0 and rows_by_id[
        901
    ].posteriors == pytest.approx(np.array([200, 600, 50]) / 850)


def test_largest_mix_without_upsampling_keeps_all_of_the_scarcest_domain(
    corpus, classifier
):
    rows = mix_documents(corpus, classifier, WEIGHTS, max_rate=1.0).collect()
    lang_counts = Counter(row.lang for row in rows)

    assert len(set(rows)) == len(rows)
    assert (lang_counts["de"], lang_counts["fr"]) == (200, 0) and lang_counts[
        "en"
    ] == pytest.approx(200, abs=35)


def test_rates_for_soft_memberships_match_projected_gradient_descent(spark):
    rng = np.random.default_rng(2)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 300)
    token_counts = rng.integers(1, 500, 300)
    members_df = spark.createDataFrame(
        [
            (1, int(n_tokens), posterior.tolist())
            for n_tokens, posterior in zip(token_counts, posteriors)
        ],
        MEMBERS_SCHEMA,
    )
    weights = np.array([0.2, 0.3, 0.5])
    rates = np.ones(300)
    for _ in range(25):
        errors = (
            (rates * token_counts) @ posteriors - weights * token_counts.sum()
        ) / (token_counts @ posteriors)
        rates = np.clip(rates - posteriors @ errors, 0, 4)
    fitted_rows = fit_sampling_rates(
        members_df, weights.tolist(), tolerance=0.0, most_steps=25
    ).collect()

    assert sorted(row.rate for row in fitted_rows) == pytest.approx(
        sorted(rates), abs=1e-6
    )
    assert (rates.min(), rates.max()) == (0, 4)
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        weights, abs=0.02
    )


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    docs = documents(
        spark, [Doc(1, "same")] * 300 + [Doc(2, generate_text(2, 30, "de"), "de")]
    )
    assert fit_domain_classifier(
        docs.selectExpr("text", "lang AS domain"), ["en", "de"], max_labelled=200
    ).priors == [0, 0]
