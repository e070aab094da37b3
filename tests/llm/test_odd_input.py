"""Contract tests for every operator and pipeline stage: edge-case rows, column name conflicts, empty input, task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from carbontally.llm import bpe, mixing, quality_model, quality_rules, simhash, toxicity
from carbontally.llm.exact_dedup import mark_exact_duplicates
from carbontally.llm.line_dedup import dedup_lines
from carbontally.llm.queries import (
    LANGUAGE_WEIGHTS,
    fit_language_classifier,
    load_tokenizer,
)
from carbontally.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows, run_ahead
from tests.llm.corpora import EDGE_CASE_DOCS, documents

# Output and intermediate column names, some with different casing, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "_key _facts _record row others result shard position line_hash lines owner n_lines Dropped_Lines chunk recipe "
    "keep_id text_hash fingerprint component first n_rows stays words votes quality limits n_words count grade toxic "
    "severity token_ids n_tokens rate domain n_copies col removed KEPT a.b x`y _hash _parts _salt group size bytes"
).split()


def inject_task_failures(docs):
    """Return the same rows, but make each task that reads them fail at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor went away.")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def score_toxicity(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2 != 0).alias("grade"))
    return toxicity.score_toxicity(
        docs,
        toxicity.fit_severity_model(
            toxicity.build_graded_examples(docs, labels_df).split_by_intensity()
        ),
    )


OPERATORS = {
    "toxicity": score_toxicity,
    "lines": dedup_lines,
    "quality": lambda docs: quality_model.score_quality(
        docs, quality_model.fit_quality(docs)
    ),
    "rules": quality_rules.judge_documents,
    "exact": mark_exact_duplicates,
    "simhash": simhash.mark_near_duplicates,
    "tokens": lambda docs: bpe.tokenize(docs, load_tokenizer()),
    "rates": lambda docs: mixing.plan_mix(
        docs, fit_language_classifier(docs), LANGUAGE_WEIGHTS
    ),
    "passages": remove_repeated_passages,
}
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in corpus_pipeline.STAGES
}


@pytest.fixture(scope="module")
def trial(request, spark):
    def check(name, case):
        transform = (OPERATORS | STAGES)[name]
        session = spark.newSession()
        if case == "empty":
            assert transform(documents(session, [])).collect() == []
            return
        docs = documents(session, EDGE_CASE_DOCS).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
        if case == "lost tasks":
            assert_same_rows(transform(inject_task_failures(docs)), transform(docs))
            return
        conflicting_df = docs.select(
            *(F.lit("own").alias(column) for column in CONFLICTING_COLUMNS), "*"
        )
        baseline_df = transform(docs)
        result_df = transform(conflicting_df)
        rows = [row.asDict() for row in result_df.collect()]

        assert_same_rows(
            [tuple(row[column] for column in baseline_df.columns) for row in rows],
            baseline_df,
        )
        assert len({column.lower() for column in result_df.columns}) == len(
            result_df.columns
        )
        if name in OPERATORS:
            assert len(rows) == len(EDGE_CASE_DOCS)
        if name not in ("rules", "byte_bpe"):
            passthrough_columns = [
                column
                for column in CONFLICTING_COLUMNS
                if column.lower() not in baseline_df.columns
            ]
            assert {row[column] for row in rows for column in passthrough_columns} == {
                "own"
            }
            assert name in OPERATORS or result_df.dtypes == conflicting_df.dtypes

    with run_ahead(request, check) as wait_for_check:
        yield wait_for_check


@pytest.mark.parametrize("case", ["odd rows and clashing columns", "empty"])
@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_handles_edge_case_and_empty_input(trial, name, case):
    trial(name=name, case=case)


@pytest.mark.parametrize("case", ["lost tasks"])
@pytest.mark.parametrize("name", ["lines", "rules", "exact", "simhash", "passages"])
def test_task_retries_do_not_change_results(trial, name, case):
    trial(name=name, case=case)
