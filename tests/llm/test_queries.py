"""Test the exact corpus queries against their reference SQL, and the pipeline end to end."""

from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carbontally.llm import queries
from carbontally.plans.definitions import SqlDefinitions
from tests.builders import make_arrow_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import SCHEMA, make_docs, generate_text


@pytest.mark.parametrize(
    "query",
    [
        queries.shared_line_removal,
        queries.exact_duplicates,
        queries.repeated_passage_removal,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    statement = SqlDefinitions(Path(queries.__file__).parent).statement(query.__name__)
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    boilerplate = "This notice stands under many pages."
    bodies = [generate_text(i, 120) for i in range(4)]
    docs = make_docs(
        [
            *(f"{body}\n{boilerplate}" for body in bodies),
            bodies[0].upper(),
            "spam " * 100,
            None,
            f"short\n{boilerplate}",
        ]
    )
    docs += make_docs([generate_text(9, 120, "de")], 8, lang="unwanted")
    pq.write_table(make_arrow_table(SCHEMA, docs), tmp_path / "documents.parquet")

    expected_texts = [*bodies[:3], f"{bodies[3]}\n{boilerplate}"]
    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in enumerate(expected_texts)
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "decoded_sha256"),
        expected,
    )
