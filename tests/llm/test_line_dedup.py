"""Tests for line deduplication against a brute-force reference, and for the line index."""

import random
from collections import defaultdict

import pytest

from carbontally.llm.line_dedup import dedup_lines, dedup_new_lines
from carbontally.llm.line_index import LineIndex
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    ascii_lower,
    make_docs,
    generate_text,
)

BOILERPLATE_LINE = "All rights are reserved"


def brute_force_dedup_lines(docs):
    def normalise(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc.doc_id)
    keep_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc in docs:
        lines = (doc.text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalise(line), doc.doc_id) == doc.doc_id
        ]
        yield doc.doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_regardless_of_batch_count(spark, batches):
    rng = random.Random(1)
    edge_cases = [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.upper()}\x0b\r",
        f" {BOILERPLATE_LINE}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    lines = edge_cases * 3 + [generate_text(seed, 6) for seed in range(90)]
    docs = make_docs(
        "\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(60)
    )
    docs += [
        *EDGE_CASE_DOCS,
        Doc(None, BOILERPLATE_LINE),
        docs[5],
        Doc(6, BOILERPLATE_LINE),
    ]

    deduped_df = dedup_lines(documents(spark, docs), batches=batches)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_dedup_lines(docs),
    )


def test_index_persists_across_batches_and_is_compacted(spark, tmp_path):
    texts, levels = [], []
    (tmp_path / "lines_0_to_9_level_3_buckets_2_unfinished").mkdir()
    for doc_id in range(4):
        with LineIndex(spark, tmp_path, buckets=2) as index:
            texts.append(
                dedup_new_lines(
                    documents(spark, [Doc(doc_id, f"{BOILERPLATE_LINE}\nown")]), index
                )
                .first()
                .text
            )
            levels.append([run.level for run in index.runs])

    assert texts == [f"{BOILERPLATE_LINE}\nown"] * 2 + ["own"] * 2
    assert levels == [[0], [1], [1, 0], [2]]
    assert not spark.catalog.listTables(pattern="lines_*")


def test_anti_join_with_batch_does_not_shuffle_index_runs(spark, tmp_path, capsys):
    lines_df = spark.range(100).selectExpr(
        "unhex(md5(string(id))) AS line_hash", "id AS doc_id"
    )
    with LineIndex(spark, tmp_path) as index:
        index.add(lines_df.filter("doc_id < 70"))
        unseen_df = index.unseen(lines_df)
        unseen_df.explain()
        plan = capsys.readouterr().out

        assert unseen_df.count() == 30
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
