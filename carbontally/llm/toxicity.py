"""Toxicity severity grading using cumulative-link ordinal regression (McCullagh, 1980).

A text's score is linear in its log-scaled term counts. All grades share one weight vector and differ only
in their ordered thresholds: ``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.llm.arrays import (
    IS_ALPHANUMERIC,
    WordSpans,
    build_list_array,
    map_text_batches,
)
from carbontally.llm.columns import text_or_empty
from carbontally.llm.fitting import SparseMatrix, minimise_lbfgs, sigmoid
from carbontally.llm.frames import (
    sample_by_hash,
    checkpoint_with_cleanup,
    with_struct_fields,
)

# Word prefixes of these byte lengths are used as terms alongside whole words, so unseen inflections still match.
STEM_BYTES = (4, 6, 8)
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
# Minimum ratio of a term's toxic to non-toxic frequency. Weaker terms mostly reflect language or text length.
MIN_LIFT = 20
# Per-text cap on a term's count, so that repeats matter but a single text cannot dominate feature selection.
MAX_TERM_FREQUENCY = 2

_SCORE_SCHEMA = "severity double, grade int, toxic_probability double, toxic boolean"


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of terms per text and a flat array of all term hashes in text order."""
    words = WordSpans(
        [text.decode(errors="replace").lower().encode() for text in texts],
        IS_ALPHANUMERIC,
    )
    term_hashes = [
        words.hashes(),
        *(words.hashes(length) + np.uint64(length) for length in STEM_BYTES),
    ]
    has_term = (words.ends - words.starts)[:, None] >= np.array([0, *STEM_BYTES])
    counts = np.bincount(words.text, has_term.sum(axis=1), len(texts)).astype(np.int64)
    return counts, np.stack(term_hashes, axis=1)[has_term].view(np.int64)


def _build_term_count_matrix(
    texts: list[bytes], vocabulary: np.ndarray
) -> SparseMatrix:
    counts, hashes = _hash_terms(texts)
    columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(texts)), counts)
    return SparseMatrix.counting(
        rows[columns >= 0], columns[columns >= 0], (len(texts), len(vocabulary))
    )


def _log_scale_counts(counts: SparseMatrix) -> SparseMatrix:
    return replace(counts, values=np.log1p(counts.values))


@dataclass(frozen=True)
class GradedExamples:
    """Labelled texts represented as term counts over ``vocabulary``. Grade 0 is non-toxic."""

    vocabulary: np.ndarray
    counts: SparseMatrix
    grades: np.ndarray

    def split_by_intensity(self, levels: int = 3) -> "GradedExamples":
        """Convert binary labels to grades by binning toxic texts into quantiles of their vocabulary term count."""
        is_toxic = self.grades > 0
        if not is_toxic.any():
            return self
        term_totals = self.counts.times(np.ones(len(self.vocabulary)))
        bin_edges = np.quantile(term_totals[is_toxic], np.arange(1, levels) / levels)
        return replace(
            self,
            grades=np.where(is_toxic, 1 + np.searchsorted(bin_edges, term_totals), 0),
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per term and increasing thresholds between adjacent grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        scores = _log_scale_counts(
            _build_term_count_matrix(texts, self.vocabulary)
        ).times(self.weights)
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), prepend=0.0, append=1.0
        )


def _g_statistic(
    term_toxic_count: Column,
    term_total_count: Column,
    toxic_count: int,
    total_count: int,
) -> Column:
    """Compute Dunning's log-likelihood ratio for the 2x2 contingency table of term and label."""

    def entropy(positives: Column, size: Column) -> Column:
        return -sum(
            F.when(count > 0, count * F.log(count / size)).otherwise(0.0)
            for count in (positives, size - positives)
        )

    conditional_entropy = entropy(term_toxic_count, term_total_count) + entropy(
        toxic_count - term_toxic_count, total_count - term_total_count
    )
    return 2 * (entropy(F.lit(toxic_count), F.lit(total_count)) - conditional_entropy)


def _extract_capped_terms(texts: list[bytes]) -> pa.Array:
    counts, hashes = _hash_terms(texts)
    term_counts = (
        np.unique(text_hashes, return_counts=True)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    )
    return pa.array(
        [
            terms.repeat(np.minimum(frequencies, MAX_TERM_FREQUENCY))
            for terms, frequencies in term_counts
        ]
    )


def _select_discriminative_terms(labelled: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms that are strongly and significantly overrepresented in toxic texts, by descending G statistic."""
    count_aggs = F.count_if(F.col("grade") > 0).alias("toxic"), F.count("*").alias(
        "total"
    )
    toxic_count, total_count = (
        MAX_TERM_FREQUENCY * num_texts
        for num_texts in labelled.agg(*count_aggs).first()
    )
    significant_terms = (
        labelled.select(
            "grade",
            F.explode(
                map_text_batches(F.col("text"), "array<bigint>", _extract_capped_terms)
            ).alias("term"),
        )
        .groupBy("term")
        .agg(*count_aggs)
        .filter(
            F.col("toxic") * (total_count - toxic_count)
            > MIN_LIFT * (F.col("total") - F.col("toxic")) * toxic_count
        )
        .withColumn(
            "evidence",
            _g_statistic(F.col("toxic"), F.col("total"), toxic_count, total_count),
        )
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
    )
    return np.array(
        [
            row.term
            for row in significant_terms.orderBy(F.desc("evidence"), "term").take(
                max_terms
            )
        ],
        np.int64,
    )


def build_graded_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    max_labelled: int = 40_000,
    max_terms: int = 2_000,
) -> GradedExamples:
    """Build a training set from labels with a ``doc_id`` and an integer column named by ``grade``.

    Only the result, at most ``max_labelled`` texts by ``max_terms`` terms, is collected to the driver.
    Labels with a null id or grade, or with no matching document, are ignored. Texts with multiple labels
    are deduplicated, keeping the highest grade.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade).cast("int").alias("grade")
    ).dropna()
    sampled_labels = F.broadcast(
        sample_by_hash(valid_labels, max_labelled, "doc_id", "grade")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    labelled = checkpoint_with_cleanup(
        texts.groupBy("text").agg(F.max("grade").alias("grade"))
    )
    vocabulary = _select_discriminative_terms(labelled, max_terms)

    def count_terms(batch: list[bytes]) -> pa.Array:
        counts = _build_term_count_matrix(batch, vocabulary)
        entries = pa.StructArray.from_arrays(
            [counts.columns, counts.values], ["term", "times"]
        )
        return build_list_array(np.bincount(counts.rows, minlength=len(batch)), entries)

    terms = map_text_batches(
        F.col("text"), "array<struct<term: bigint, times: double>>", count_terms
    )
    vectorized = labelled.select(
        F.xxhash64("text").alias("order"), "grade", terms.alias("terms")
    )
    table = vectorized.orderBy("order").limit(max_labelled).toArrow()
    term_lists = table["terms"].combine_chunks()
    columns, values = (field.to_numpy() for field in term_lists.flatten().flatten())
    counts = SparseMatrix(
        term_lists.value_parent_indices().to_numpy(),
        columns,
        values,
        (len(table), len(vocabulary)),
    )
    return GradedExamples(vocabulary, counts, table["grade"].to_numpy())


def fit_severity_model(examples: GradedExamples, penalty: float = 0.1) -> SeverityModel:
    """Fit an ordinal regression by maximum likelihood with an L2 ``penalty`` on the weights.

    If all examples have the same grade, the model always predicts it. With no examples, it predicts grade 0.
    """
    grades, grade_index = np.unique(examples.grades, return_inverse=True)
    num_terms = len(examples.vocabulary)
    if len(grades) < 2:
        return SeverityModel(
            examples.vocabulary,
            np.zeros(num_terms),
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
        )
    features = _log_scale_counts(examples.counts)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and thresholds. Applying softplus to the gaps keeps the thresholds ordered."""
        return params[:num_terms], np.cumsum(
            [params[num_terms], *np.logaddexp(0.0, params[num_terms + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        upper = cutpoints[grade_index + 1] - scores
        lower = cutpoints[grade_index] - scores
        # sigmoid(a) - sigmoid(b) = sigmoid(a) sigmoid(-b) (1 - exp(b - a)), which is numerically stable in the tails.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.sum(
            np.logaddexp(0.0, -upper) + np.logaddexp(0.0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_thresholds = (
            np.bincount(grade_index, grad_upper)[:-1]
            + np.bincount(grade_index, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1.0, *sigmoid(params[num_terms + 1 :])]
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_upper + grad_lower
        )
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_gaps]
        )

    weights, thresholds = unpack_params(
        minimise_lbfgs(objective, np.zeros(num_terms + len(grades) - 1), 500)
    )
    return SeverityModel(examples.vocabulary, weights, grades, thresholds)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.25
) -> DataFrame:
    """Add ``severity`` (the expected grade), the most likely ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if ``P(grade > 0)`` exceeds ``cutoff``; the default treats a false negative as three times
    as costly as a false positive. Ties resolve to the lowest grade. Null or empty text scores the same as text
    with no vocabulary terms. Each row is scored in full and independently, without a shuffle, so ids may be null
    or duplicated. Empty input gives empty output. Existing columns with the output names are overwritten.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        probabilities = model.probabilities(texts)
        toxic_probability = probabilities[:, model.grades > 0].sum(axis=1)
        predicted_grade = model.grades[probabilities.argmax(axis=1)].astype(np.int32)
        fields = [
            probabilities @ model.grades,
            predicted_grade,
            toxic_probability,
            toxic_probability > cutoff,
        ]
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "toxic_probability", "toxic"]
        )

    return with_struct_fields(
        docs, map_text_batches(text_or_empty(), _SCORE_SCHEMA, score_batch)
    )
