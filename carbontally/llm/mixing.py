"""Resample a corpus to target domain weights using soft domain assignments. No Python runs on executors.

A naive Bayes classifier gives each document a posterior over the domains. Projected gradient descent then finds
a sampling rate for each document so that every domain's expected token count meets its target. Tokens are words.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.llm.columns import bind_once, uniform, text_or_empty, split_words
from carbontally.llm.frames import (
    null_safe_join,
    sample_by_hash,
    alias_columns,
    hint_shuffle_hash,
    row_key,
    checkpoint_with_cleanup,
)

# The classifier is broadcast. With one value per bucket and domain, these limits cap it at 34 MB.
WORD_BUCKETS = 1 << 15
MAX_DOMAINS = 128

# Cap on the effective number of independent words per text. Naive Bayes would otherwise be overconfident on long texts.
_EVIDENCE_WORDS = 12
_SMOOTHING = 0.05
_STEPS_PER_STAGE = 10


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model: ``domains``, their log ``priors``, and log ``likelihoods`` per word ``bucket``, in domain order.

    The domain None groups all labelled domains that were not requested.
    """

    domains: list[str | None]
    priors: list[float]
    table: DataFrame


def _word_bucket(word_col: str) -> Column:
    return F.when(
        F.col(word_col) != "", F.pmod(F.hash(word_col), F.lit(WORD_BUCKETS))
    ).alias("bucket")


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Sequence[str], max_labelled: int = 5_000
) -> DomainClassifier:
    """Fit a classifier for ``domains`` on at most ``max_labelled`` rows of ``text`` and ``domain``.

    Rows with a null domain or no words are ignored, and domains with no remaining rows are omitted.
    """
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"At most {MAX_DOMAINS} domains can be mixed.")
    valid_df = labelled_df.select("text", "domain").filter(
        F.col("domain").isNotNull() & F.col("text").rlike(r"\S")
    )
    requested_domain = F.when(F.col("domain").isin(*domains), F.col("domain"))
    sample_df = checkpoint_with_cleanup(
        sample_by_hash(valid_df, max_labelled, "text", "domain").withColumn(
            "domain", requested_domain
        )
    )
    words = split_words(F.col("text"))
    domain_stats = (
        sample_df.groupBy("domain")
        .agg(F.count("*").alias("texts"), F.sum(F.size(words)).alias("words"))
        .collect()
    )
    domain_stats.sort(key=lambda row: (row.domain is None, row.domain))

    words_by_bucket = sample_df.select(
        "domain", F.explode(words).alias("word")
    ).groupBy(_word_bucket("word"))
    overall_freq = F.count("*") / max(sum(row.words for row in domain_stats), 1)
    domain_freqs = [
        F.count_if(F.col("domain").eqNullSafe(row.domain)) / row.words
        for row in domain_stats
    ]
    likelihoods = F.array(
        *(
            F.log((1 - _SMOOTHING) * freq + _SMOOTHING * overall_freq)
            for freq in domain_freqs
        )
    )
    likelihoods_df = checkpoint_with_cleanup(
        words_by_bucket.agg(likelihoods.cast("array<double>").alias("likelihoods"))
    )
    return DomainClassifier(
        [row.domain for row in domain_stats],
        [math.log(row.texts) for row in domain_stats],
        likelihoods_df,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _softmax(scores: Column) -> Column:
    exp_scores = bind_once(
        scores,
        lambda all_scores: F.transform(
            all_scores, lambda score: F.exp(score - F.array_max(all_scores))
        ),
    )
    return bind_once(
        exp_scores, lambda values: F.transform(values, lambda x: x / _array_sum(values))
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and ``posteriors`` (in domain order) for each distinct id and text.

    Out-of-vocabulary words contribute no evidence, so a text with no known words gets the priors. Word
    scores are aggregated map-side, so only one small row per text is shuffled.
    """
    # Turn the key into attributes; otherwise the generated code would rehash the full text for every word.
    keyed_df = docs.select(
        F.inline(F.array(F.struct(*alias_columns(row_key())))),
        text_or_empty().alias("text"),
    )
    words_df = keyed_df.select(
        *row_key(), F.posexplode(F.split("text", r"\s+")).alias("position", "word")
    )
    scored_df = words_df.withColumn("bucket", _word_bucket("word")).join(
        F.broadcast(classifier.table), "bucket", "left"
    )
    row_count = F.count_if(F.col("position") == 0)
    token_count = F.count("bucket")
    evidence_weight = F.least(
        1 / row_count, F.try_divide(F.lit(_EVIDENCE_WORDS), token_count)
    )
    scores = [
        prior + evidence_weight * F.coalesce(F.sum(F.col("likelihoods")[i]), F.lit(0.0))
        for i, prior in enumerate(classifier.priors)
    ]
    doc_scores_df = scored_df.groupBy(*row_key()).agg(
        row_count.alias("n_rows"),
        (token_count / row_count).cast("bigint").alias("n_tokens"),
        F.array(*scores).cast("array<double>").alias("posteriors"),
    )
    return doc_scores_df.withColumn("posteriors", _softmax(F.col("posteriors")))


def compute_expected_tokens(rates_df: DataFrame, num_domains: int) -> list[float]:
    """Return each domain's expected token count from ``n_rows``, ``n_tokens``, ``posteriors`` and ``rate``."""
    tokens = F.col("rate") * F.col("n_rows") * F.col("n_tokens")
    # Sum as decimals so that the totals, and therefore the rates, do not depend on row order.
    domain_tokens = [
        (tokens * F.col("posteriors")[i]).cast("decimal(28, 6)")
        for i in range(num_domains)
    ]
    return [
        float(total or 0)
        for total in rates_df.agg(F.array(*map(F.sum, domain_tokens))).first()[0]
    ]


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    most_steps: int = 100,
) -> DataFrame:
    """Fit a ``rate`` from 0 to ``max_rate`` for each row of :func:`compute_domain_posteriors` by bounded least squares.

    A domain's target is its normalised weight times ``budget`` tokens. The budget defaults to the corpus
    size, or less if the scarcest domain could not meet its target even at ``max_rate``.

    The loss is the sum of ``(expected - target) ** 2 / available`` over the domains. With each document weighted
    by its token count, the gradient is the posterior mean of the domains' relative errors, and a step size of 1
    always reduces the loss. Each step is one aggregation that returns a value per domain. Descent starts at rate 1
    and stops when no total changes by more than ``tolerance``, so infeasible targets are met as closely as possible.
    """
    rates_df = checkpoint_with_cleanup(
        posteriors_df.withColumn("rate", F.lit(min(1.0, max_rate)))
    )
    expected = compute_expected_tokens(rates_df, len(weights))
    available = [tokens / min(1.0, max_rate) for tokens in expected]
    nonempty_domains = [i for i, tokens in enumerate(available) if tokens > 0]
    total_weight = sum(weights[i] for i in nonempty_domains)
    if not total_weight:
        return rates_df
    target_shares = [weight / total_weight for weight in weights]
    if budget is None:
        budget = min(
            sum(available),
            *(
                max_rate * available[i] / target_shares[i]
                for i in nonempty_domains
                if target_shares[i]
            ),
        )

    for step in range(1, most_steps + 1):
        errors = {
            i: (expected[i] - budget * target_shares[i]) / available[i]
            for i in nonempty_domains
        }
        gradient = sum(F.col("posteriors")[i] * error for i, error in errors.items())
        rates_df = rates_df.withColumn(
            "rate",
            F.least(F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)),
        )
        if step % _STEPS_PER_STAGE == 0:
            rates_df = checkpoint_with_cleanup(rates_df)
        previous, expected = expected, compute_expected_tokens(rates_df, len(weights))
        if all(
            abs(expected[i] - previous[i]) <= tolerance * available[i]
            for i in nonempty_domains
        ):
            break
    return rates_df


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    seed: int = 0,
    **fit_kwargs: float,
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``n_copies``.

    ``fit_kwargs`` are passed to :func:`fit_sampling_rates`. A domain without a weight has target 0. The weight of
    a domain unknown to the classifier is redistributed to the others; if none remain, every rate is 1. ``n_copies``
    is the rate stochastically rounded using a hash of id, text and ``seed``, so its expected value is the rate.

    Null or empty text has no tokens and gets the priors as posteriors. Ties between domains go to the first.
    Duplicate rows are all counted and get the same result, and ids may be null. Empty input produces empty
    output. Existing output columns are replaced.
    """
    return null_safe_join(
        docs, _build_mix_plan(docs, classifier, weights, seed, fit_kwargs), row_key()
    )


def _build_mix_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    seed: int,
    fit_kwargs: Mapping[str, float],
) -> DataFrame:
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    ordered_weights = [weights.get(domain, 0.0) for domain in classifier.domains]
    rates_df = fit_sampling_rates(
        compute_domain_posteriors(docs, classifier), ordered_weights, **fit_kwargs
    )
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return hint_shuffle_hash(rates_df).select(
        *row_key(),
        "n_tokens",
        "posteriors",
        F.get(F.lit(classifier.domains).cast("array<string>"), top_domain_index).alias(
            "domain"
        ),
        "rate",
        F.floor(F.col("rate") + uniform(*row_key(), F.lit(seed)))
        .cast("int")
        .alias("n_copies"),
    )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    seed: int = 0,
    **fit_kwargs: float,
) -> DataFrame:
    """Emit each row ``n_copies`` times, as computed by :func:`plan_mix`, with its columns unchanged."""
    copy_counts_df = _build_mix_plan(
        docs, classifier, weights, seed, fit_kwargs
    ).select(*row_key(), "n_copies")
    packed_df = null_safe_join(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        copy_counts_df,
        row_key(),
    )
    return packed_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("n_copies")))
    ).select("row.*")
