"""Rule-based quality filtering with thresholds fitted per language and source. No Python runs on executors.

Each metric is summarised in a DDSketch (Masson et al., 2019): a histogram with buckets of equal relative width.
Sketches merge by addition, so they support map-side aggregation, can be stored and merged with those of later
batches, and give the same quantiles regardless of partitioning or task retries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbontally.llm.columns import bind_once, text_or_empty, split_words
from carbontally.llm.frames import (
    null_safe_anti_join,
    alias_columns,
    row_key,
    checkpoint_with_cleanup,
    with_struct_fields,
)
from carbontally.llm.salting import salted_join
from carbontally.operators.joins import null_safe_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NGRAM_SIZE = 3
GROUP_COLUMNS = ("lang", "source")

# Adjacent buckets differ by this factor, which bounds the relative error of a quantile at 1%.
_BUCKET_RATIO = 1.02


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two counts. It rejects high outliers, and also low ones if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range. Without it, the smallest deviation would fail when
    nearly all documents have the same value, such as zero symbols.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def measure(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repetition", "n_repeat_words", "n_words", 0.14),
)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""
    return bind_once(
        F.sort_array(items),
        lambda arr: F.filter(
            arr,
            lambda item, i: key(item).isin(
                key(F.get(arr, i - 1)), key(F.get(arr, i + 1))
            ),
        ),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorts packed (hash, position) keys and compares text only on hash matches."""

    def encode_ngram(_: Column, start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(NGRAM_SIZE)))
        return F.shiftleft(ngram_hash.cast("bigint"), 32).bitwiseOR(start)

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (NGRAM_SIZE - 1), F.lit(0))
    )
    candidates = _filter_duplicate_keys(
        F.transform(start_words, encode_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    positions = F.transform(
        repeated,
        lambda ngram: F.array(
            *(ngram["start"] + offset for offset in range(NGRAM_SIZE))
        ),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules, in O(n log n) time for n words.

    ``word_chars`` counts the code points in words and ``n_symbols`` those among ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def build_quantile_sketches(
    doc_counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build sketches as a ``count`` per ``lang``, ``source``, ``rule`` and ``bucket``. Zeros go in the null bucket.

    The union of two sketch tables is the sketch of the combined corpus. Texts without words are excluded.
    """
    metrics = doc_counts.select(
        *GROUP_COLUMNS, *(rule.measure().alias(rule.name) for rule in rules)
    )
    values = metrics.unpivot(
        list(GROUP_COLUMNS), [rule.name for rule in rules], "rule", "value"
    ).dropna(subset="value")
    return values.groupBy(
        *GROUP_COLUMNS,
        "rule",
        F.ceil(F.log("value") / math.log(_BUCKET_RATIO)).alias("bucket")
    ).count()


def _compute_quartiles(
    sketches: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's size and first and third quartiles as a struct."""
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1), F.lit(0.0)
    )
    q1, q3 = (
        F.min(F.when(F.col("share") >= quantile, bucket_value))
        for quantile in (0.25, 0.75)
    )
    summary = F.struct(
        F.sum("count").alias("size"), q1.alias("first"), q3.alias("third")
    )
    return (
        merged.withColumn("share", cumulative_fraction)
        .groupBy(*keys)
        .agg(summary.alias(output_col))
    )


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_group: int = 40,
) -> DataFrame:
    """Return a ``limits`` map from rule name to ``low`` and ``high`` thresholds for each ``lang`` and ``source``.

    Thresholds lie ``reach`` interquartile ranges beyond the quartiles (Tukey's fences), so, unlike a percentile
    cutoff, they drop nothing from a clean source. Groups with fewer than ``min_group`` documents fall back to
    the merged sketches of their language, and then to those of the whole corpus.
    """
    keys_by_level = {
        "own": [*GROUP_COLUMNS, "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }
    level_stats = _compute_quartiles(sketches, keys_by_level["own"], "own")
    for level in ("language", "corpus"):
        level_stats = null_safe_join(
            level_stats,
            _compute_quartiles(sketches, keys_by_level[level], level),
            keys_by_level[level],
        )
    quartiles = F.coalesce(
        *(
            F.when(F.col(level)["size"] >= min_group, F.col(level))
            for level in keys_by_level
        ),
        "corpus"
    )
    min_iqr = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, rule.least_spread))
    )
    margin = reach * F.greatest(
        quartiles["third"] - quartiles["first"], min_iqr[F.col("rule")]
    )
    two_sided = F.col("rule").isin([rule.name for rule in rules if rule.two_sided])
    low = F.when(two_sided, quartiles["first"] - margin).otherwise(0.0)
    entry = F.struct(
        "rule", F.struct(low.alias("low"), (quartiles["third"] + margin).alias("high"))
    )
    return level_stats.groupBy(*GROUP_COLUMNS).agg(
        F.map_from_entries(F.collect_list(entry)).alias("limits")
    )


def _verdict_join_key() -> dict[str, Column]:
    return {**row_key(), **{name: F.col(name) for name in GROUP_COLUMNS}}


def judge_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_group: int = 40,
) -> DataFrame:
    """Return each row's keys, :func:`text_counts`, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base check if it has fewer than 50 words (including null and empty texts) or if over half
    of its words are in repeated trigrams. It is kept if it passes that check and is within all thresholds from
    :func:`fit_thresholds`, bounds included. A null language or source forms its own group. Duplicate rows are
    all counted, and each gets an output row. Other columns are ignored, and empty input gives empty output.
    Texts are read once and never shuffled.
    """
    keyed = docs.select(*alias_columns(_verdict_join_key()), "text")
    doc_counts = checkpoint_with_cleanup(
        with_struct_fields(keyed, text_counts(text_or_empty())).drop("text")
    )
    thresholds = checkpoint_with_cleanup(
        fit_thresholds(
            checkpoint_with_cleanup(build_quantile_sketches(doc_counts, rules)),
            rules,
            reach,
            min_group,
        )
    )

    def name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(~rule.measure().between(bounds["low"], bounds["high"]), rule.name)

    n_words = F.col("n_words")
    failure_columns = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
        "failed_rules": F.array_compact(F.array(*map(name_if_failed, rules))),
    }
    # Wrap the join key in a struct so that null languages and sources compare equal.
    group_key = F.struct(*GROUP_COLUMNS).alias("group")
    joined = salted_join(
        doc_counts.select("*", group_key),
        thresholds.select(group_key, "limits"),
        "group",
        "left",
    )
    is_kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return (
        joined.withColumns(failure_columns)
        .withColumn("kept", is_kept)
        .drop("group", "limits")
    )


def filter_documents(docs: DataFrame, **kwargs: object) -> DataFrame:
    """Return the rows that :func:`judge_documents` keeps with the given ``kwargs``, with all columns unchanged."""
    return null_safe_anti_join(
        docs,
        checkpoint_with_cleanup(judge_documents(docs, **kwargs).filter("NOT kept")),
        _verdict_join_key(),
    )
