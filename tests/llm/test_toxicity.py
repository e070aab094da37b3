"""Test toxicity severity grades against held-out labels."""

import random
from statistics import fmean

import numpy as np

from carbontally.llm.queries import read_table
from carbontally.llm.toxicity import (
    fit_severity_model,
    build_graded_examples,
    score_toxicity,
)
from tests.builders import make_df
from tests.llm.corpora import documents, make_docs, generate_text

LABELS_SCHEMA = "doc_id bigint, grade int"
# Synthetic toxic word stems for severity grades 1 to 3.
TOXIC_STEMS = {1: "zorp", 2: "quuxl", 3: "blyx"}


def generate_toxic_text(seed, grade, suffix=""):
    toxic_words = (
        [TOXIC_STEMS[grade] + suffix] * random.Random(seed).randint(2, 3)
        if grade
        else []
    )
    return " ".join([generate_text(seed, 60), *toxic_words])


def test_model_learns_ordinal_grades_and_generalises_to_unseen_suffixes(spark):
    docs_df = documents(
        spark, make_docs(generate_toxic_text(i, i % 4) for i in range(200))
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((i, i % 4) for i in range(200)), (1, None), (None, 3), (999, 2), (3, 0)],
    )
    model = fit_severity_model(build_graded_examples(docs_df, labels_df))
    unseen_texts = [
        *(generate_toxic_text(-1, grade).upper() for grade in range(4)),
        generate_toxic_text(-2, 3, "ish"),
        generate_text(1, 30_000) + " blyx blyx",
        None,
    ]
    scores = (
        score_toxicity(documents(spark, make_docs(unseen_texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    assert np.all(np.diff(model.thresholds) > 0)
    assert (
        [row.grade for row in scores[:4]]
        == [round(row.severity) for row in scores[:4]]
        == [0, 1, 2, 3]
    )
    assert [row.toxic for row in scores] == [False, True, True, True, True, True, False]


def test_training_set_is_capped_and_single_grade_gives_constant_prediction(spark):
    docs_df = documents(spark, make_docs(generate_text(i, 20) for i in range(30)))
    examples = build_graded_examples(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(i, 2) for i in range(30)]),
        max_labelled=10,
    )

    assert len(examples.grades) == 10
    assert {
        row[-4:]
        for row in score_toxicity(docs_df, fit_severity_model(examples)).collect()
    } == {(2.0, 2, 1.0, True)}


def test_model_predicts_held_out_toxic_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity_model(
        build_graded_examples(
            docs_df, labels_df.filter("doc_id % 7 > 1"), "toxic"
        ).split_by_intensity()
    )
    held_out_df = labels_df.filter("doc_id % 7 <= 1").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    rows = score_toxicity(docs_df, model).join(held_out_df, "doc_id").collect()

    assert list(model.grades) == [0, 1, 2, 3]
    assert fmean(row.toxic for row in rows if row.truth) >= 0.6
    assert fmean(row.toxic for row in rows if not row.truth) <= 0.03
