"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, key int"
)


def generate_language_text(lang, seed, num_words=120):
    return " ".join(
        random.Random(seed).choices(generate_text(lang, 400).split(), k=num_words)
    )


def write_corpus(spark, folder, rows, items):
    docs = [
        (doc_id, text, lang, None, len(text or "") or None, 7)
        for doc_id, text, lang in rows
    ]
    create_df(spark, DOCUMENTS_SCHEMA, docs).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_writes_expected_output(spark, tmp_path):
    item = generate_language_text("aa", "item", 30)
    clean_rows = [
        (doc_id, generate_language_text(lang, doc_id), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    # The email address is synthetic.
    pii_row = (53, f"{generate_language_text('bb', 53)} jo@example.com", None)
    bad_rows = [(50, "12345", "aa"), (51, clean_rows[0][1] + "\n", "aa")]
    bad_rows.append((52, f"{generate_language_text('aa', 52)} {item}", "aa"))
    write_corpus(
        spark, tmp_path, [*clean_rows, clean_rows[1], *bad_rows, pii_row], [(1, item)]
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    assert all(
        df.dtypes == create_df(spark, DOCUMENTS_SCHEMA, []).dtypes for df in stage_dfs
    )
    remaining_ids = [
        sorted(row[0] for row in df.filter("doc_id >= 50").collect())
        for df in stage_dfs
    ]
    assert remaining_ids == [[51, 52, 53], [52, 53], [53], [53]]

    expected = [*clean_rows, (53, f"{generate_language_text('bb', 53)} [EMAIL]", None)]
    assert to_multiset(stage_dfs[-1]) == to_multiset(
        (*row, None, len(row[1]), 7) for row in expected
    )
    assert to_multiset(packed_df.filter("start = 0").select("doc_id")) == to_multiset(
        row[:1] for row in expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, [(*row, "aa") for row in rows], [])
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    non_blank_rows = {row for row in rows if (row[1] or "").strip()}
    assert to_multiset(first_pieces_df.select("doc_id")) == to_multiset(
        row[:1] for row in non_blank_rows
    )
