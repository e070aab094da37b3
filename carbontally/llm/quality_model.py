"""Weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's accuracy
from their agreement (Dawid and Skene, 1979). The resulting posteriors train a linear model over hashed features,
which also scores the documents on which the labelling functions abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.llm.arrays import (
    WordSpans,
    build_list_array,
    map_text_batches,
    splitmix64,
)
from carbontally.llm.columns import text_or_empty
from carbontally.llm.fitting import SparseMatrix, minimise_lbfgs, sigmoid
from carbontally.llm.frames import sample_by_hash, with_struct_fields

BAD, ABSTAIN, GOOD = -1, 0, 1

# Each labelling function is a SQL expression over the signals that returns 1 (good), -1 (bad) or null (abstain).
LABELLING_FUNCTIONS = {
    "symbols": "CASE WHEN symbols > 0.1 * words THEN -1 END",
    "letters": "CASE WHEN letters < 0.7 * characters THEN -1 WHEN letters > 0.9 * characters THEN 1 END",
    "wordlike": "CASE WHEN plain_words < 0.8 * words THEN -1 WHEN plain_words > 0.9 * words THEN 1 END",
    "shouting": "CASE WHEN capitals > 0.4 * letters THEN -1 END",
    "variety": "CASE WHEN distinct_words < 0.2 * words THEN -1 WHEN distinct_words > 0.55 * words THEN 1 END",
    "repetition": "CASE WHEN repeated_pairs > 0.4 * words THEN -1 WHEN repeated_pairs < 0.1 * words THEN 1 END",
    "sentences": "CASE WHEN sentences = 0 THEN -1 WHEN words <= 30 * sentences THEN 1 END",
    "length": "CASE WHEN words < 5 THEN -1 WHEN words >= 100 THEN 1 END",
}
# Distinct vote patterns are collected to the driver, and 12 functions can produce about half a million.
MAX_LABELLING_FUNCTIONS = 12

SIGNALS = (
    "words",
    "characters",
    "letters",
    "capitals",
    "symbols",
    "plain_words",
    "sentences",
    "distinct_words",
    "repeated_pairs",
)

_SPACE, _SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)


def _classify_char(character: str) -> int:
    if not character.isascii() or character.islower():
        return _SMALL
    if character.isalnum():
        return _DIGIT if character.isdigit() else _CAPITAL
    if character.isspace():
        return _SPACE
    return (
        _STOP if character in ".?!" else _PAUSE if character in ",;:'\"()-" else _SYMBOL
    )


_BYTE_CLASSES = np.array([_classify_char(chr(byte)) for byte in range(256)], np.uint8)


def _flag_repeats(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag hashes seen earlier in the same text. Keys hold the position in their low bits, so no argsort is needed."""
    position_bits = len(hashes).bit_length()
    keys = np.sort(
        splitmix64(hashes + text_indices.astype(np.uint64)) << position_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[
        keys[1:][keys[1:] >> position_bits == keys[:-1] >> position_bits]
        & ((1 << position_bits) - 1)
    ] = True
    return is_repeat


class _TokenStats:
    """Per-word inputs to the signals and features: hash, leading and trailing byte classes, and repeat flags."""

    def __init__(self, texts: list[bytes]):
        self.words = words = WordSpans(texts)
        self.kinds = _BYTE_CLASSES.take(words.bytes)
        self.first, self.before_last, self.last = map(
            self.kinds.take, (words.starts, words.ends - 2, words.ends - 1)
        )
        self.hashes = words.hashes()
        self.repeated = _flag_repeats(self.hashes, words.text)
        previous_hashes = np.roll(self.hashes, 1) * (
            np.diff(words.text, prepend=-1) == 0
        )
        self.repeated_pair = _flag_repeats(
            self.hashes + splitmix64(previous_hashes), words.text
        )

    def signals(self) -> pa.StructArray:
        """Return the counts named in :data:`SIGNALS` for each text. Characters are counted in bytes."""
        words = self.words

        def count_bytes(byte_class: int) -> np.ndarray:
            return np.add.reduceat(
                self.kinds == byte_class, words.starts, dtype=np.int32
            )

        capitals = count_bytes(_CAPITAL)
        has_plain_ending = (self.last <= _DIGIT) | (self.last != _SYMBOL) & np.isin(
            self.before_last, (_SMALL, _CAPITAL)
        )
        per_word = {
            "words": np.ones(len(words.text)),
            "characters": words.ends - words.starts,
            "letters": count_bytes(_SMALL) + capitals,
            "capitals": capitals,
            "symbols": count_bytes(_SYMBOL),
            "plain_words": has_plain_ending & (self.first != _SYMBOL),
            "sentences": has_plain_ending & (self.last == _STOP),
            "distinct_words": ~self.repeated,
            "repeated_pairs": self.repeated_pair,
        }
        totals = [
            np.bincount(words.text, per_word[name], len(words.counts)).astype(np.int64)
            for name in SIGNALS
        ]
        return pa.StructArray.from_arrays(totals, SIGNALS)

    def features(self, num_features: int) -> list[np.ndarray]:
        """Return three hashed features per word: the word itself, its shape and its repeat flags."""
        shape = (
            (self.first.astype(np.uint64) << 6) + (self.before_last << 3) + self.last
        )
        repeat_flags = (
            (self.repeated.astype(np.uint64) << 1) + self.repeated_pair + (1 << 9)
        )
        return [
            (splitmix64(values) % num_features).astype(np.int32)
            for values in (self.hashes, shape, repeat_flags)
        ]


@dataclass(frozen=True)
class LabelModel:
    """Prior P(good) and vote likelihoods ``chances[class, function, vote + 1]``, where class 0 is bad and 1 is good."""

    prior: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        weights = np.log(self.chances[1] / self.chances[0])
        log_likelihood_ratio = weights[np.arange(len(weights)), votes + 1].sum(axis=1)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_likelihood_ratio)

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint_bad = (1 - self.prior) * self.chances[0]
        joint_good = self.prior * self.chances[1]
        p_correct = joint_bad[:, BAD + 1] + joint_good[:, GOOD + 1]
        return p_correct / (p_correct + joint_bad[:, GOOD + 1] + joint_good[:, BAD + 1])


@dataclass(frozen=True)
class QualityModel:
    """The scorer's ``weights`` and ``bias``, and the estimated accuracy of each labelling function used to train it."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns, weighted by document ``counts``.

    Pseudocounts encode the prior that labelling functions are better than random. They determine which latent
    class is the good one, and prevent an all-good or all-bad corpus from being split into two classes.
    """
    pseudocounts = np.array([[[4.0, 2.0, 1.0]], [[0.1, 2.0, 4.0]]])
    one_hot_votes = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    p_good = 0.1 ** (votes == BAD).sum(axis=1)
    for _ in range(max_iterations):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes) + pseudocounts
        )
        model = LabelModel(
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        p_good, previous_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, previous_p_good, rtol=0, atol=1e-9):
            break
    return model


def _with_votes(docs: DataFrame, labelling_functions: Mapping[str, str]) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    signals = map_text_batches(
        text_or_empty(), schema, lambda texts: _TokenStats(texts).signals()
    )
    votes = (
        F.coalesce(F.signum(F.expr(rule)), F.lit(ABSTAIN)).cast("int")
        for rule in labelling_functions.values()
    )
    return with_struct_fields(docs.select("text"), signals).select(
        "text", F.array(*votes).alias("votes")
    )


def _to_vote_matrix(table: pa.Table, num_functions: int) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, num_functions)
    )


def _feature_frequencies(num_features: int) -> Column:
    """Return each text's sparse feature counts, normalised by its word count."""

    def compute_frequencies(texts: list[bytes]) -> pa.Array:
        tokens = _TokenStats(texts)
        feature_indices = tokens.features(num_features)
        words = tokens.words
        counts = SparseMatrix.counting(
            np.tile(words.text, len(feature_indices)),
            np.concatenate(feature_indices),
            (len(texts), num_features),
        )
        fields = [
            counts.columns.astype(np.int32),
            (counts.values / words.counts[counts.rows]).astype(np.float32),
        ]
        entries = pa.StructArray.from_arrays(fields, ["feature", "share"])
        return build_list_array(np.bincount(counts.rows, minlength=len(texts)), entries)

    return map_text_batches(
        text_or_empty(),
        "array<struct<feature: int, share: float>>",
        compute_frequencies,
    )


def _fit_scorer(
    features: SparseMatrix, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on soft labels."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params[:-1]) + params[-1]
        errors = sigmoid(logits) - targets
        loss = (
            np.sum(np.logaddexp(0.0, logits) - targets * logits)
            + l2_penalty / 2 * params @ params
        )
        return (
            loss,
            np.append(features.transposed_times(errors), errors.sum())
            + l2_penalty * params,
        )

    params = minimise_lbfgs(objective, np.zeros(features.shape[1] + 1), 80)
    return params[:-1], float(params[-1])


def fit_quality(
    docs: DataFrame,
    labelling_functions: Mapping[str, str] = LABELLING_FUNCTIONS,
    max_training_docs: int = 6_000,
    num_features: int = 1 << 16,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Estimate the labelling functions' accuracies from their votes on all documents, and train the scorer.

    The scorer has ``num_features`` hashed features and is trained on the soft labels of up to ``max_training_docs``
    documents. Duplicate rows are counted once per occurrence. Empty input yields a model that scores 0.5.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Give from 1 to {MAX_LABELLING_FUNCTIONS} labellers.")
    vote_patterns = (
        _with_votes(docs, labelling_functions).groupBy("votes").count().toArrow()
    )
    votes = _to_vote_matrix(vote_patterns, len(labelling_functions))
    order = np.lexsort(votes.T)
    label_model = fit_label_model(
        votes[order], vote_patterns["count"].to_numpy()[order]
    )

    sample = sample_by_hash(
        docs.select("doc_id", "text"), max_training_docs, "doc_id", "text"
    )
    table = (
        _with_votes(sample, labelling_functions)
        .select("votes", _feature_frequencies(num_features).alias("shares"))
        .toArrow()
    )
    frequencies = table["shares"].combine_chunks()
    columns, values = (field.to_numpy() for field in frequencies.flatten().flatten())
    features = SparseMatrix(
        frequencies.value_parent_indices().to_numpy(),
        columns,
        values,
        (len(table), num_features),
    )
    weights, bias = _fit_scorer(
        features,
        label_model.posterior(_to_vote_matrix(table, len(labelling_functions))),
        l2_penalty,
    )
    return QualityModel(
        weights, bias, dict(zip(labelling_functions, label_model.accuracies().tolist()))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality``, the probability that a text is good, and ``kept``, true when it is at least ``threshold``.

    Null texts and texts without words score 0. Each row is scored independently on its full text, without a
    shuffle, so ids may be null or duplicated. Existing columns with the same names are overwritten.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        tokens = _TokenStats(texts)
        word_scores = sum(
            model.weights[indices] for indices in tokens.features(len(model.weights))
        )
        word_counts = tokens.words.counts
        mean_scores = np.bincount(
            tokens.words.text, word_scores, len(texts)
        ) / np.maximum(word_counts, 1)
        return pa.array(
            np.where(word_counts > 0, sigmoid(mean_scores + model.bias), 0.0)
        )

    scored = docs.withColumn(
        "quality", map_text_batches(text_or_empty(), "double", score_batch)
    )
    return scored.withColumn("kept", F.col("quality") >= threshold)
