"""Tests for the corpus pipeline on inputs with known defects."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from basketweave.llm.secrets import MASK
from basketweave.plans.workspace import materialize_to_parquet
from basketweave.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support.results import rows, read_table_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def decoded(pieces_df):
    """Reconstruct each document's text from its packed pieces, dropping the EOS token."""
    ids_by_document = {}
    for doc_id, _, id_bytes in rows(pieces_df, "doc_id", "start", "ids"):
        ids_by_document.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, "<u4").tolist()
        )
    return {
        doc_id: corpus.tokenizer().decode(ids[:-1])
        for doc_id, ids in ids_by_document.items()
    }


def test_each_stage_removes_only_its_target_defects(spark, sample_tables):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_tables, "labels")
        if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_table_rows(sample_tables, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    clean_texts = (
        text for text in texts if len(text) > 1500 and not corpus.generic_secrets(text)
    )
    text_a, text_b, text_c, text_d, *_ = clean_texts
    # The password and the low-quality text are synthetic test data.
    text_with_secret = f"{text_c} password=not-a-real-one"
    low_quality_text = text_a.upper().replace(" ", "!! ")
    records = [
        (1, low_quality_text),
        (2, None),
        (3, ""),
        (4, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_b),
    ]
    records += [(7, f"{text_b} more"), (8, text_with_secret), (None, text_d)]
    input_rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in records
    ]
    df = create_small_dataframe(spark, input_rows, SCHEMA)
    docs_df = input_df = corpus.with_extra_columns(df, "score", "secrets", "ids")

    expected_ids_by_stage = [
        [None, 4, 5, 5, 6, 7, 8],
        [None, 5, 6, 7, 8],
        [None, 5, 6, 8],
        [None, 5, 6, 8],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, sample_tables), name)
        assert [doc_id for (doc_id,) in rows(docs_df, "doc_id")] == expected_ids, name
        assert docs_df.dtypes == input_df.dtypes and corpus.has_extra_columns(
            docs_df.collect()
        )
    assert all(
        len(text) == n_chars for text, n_chars in rows(docs_df, "text", "n_chars")
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_tables)
    assert decoded(pieces_df) == {
        None: text_d,
        5: text_a,
        6: text_b,
        8: f"{text_c} password={MASK}",
    }


def test_end_to_end_run_keeps_most_documents_and_removes_duplicates_and_secrets(
    spark, odd_corpus
):
    texts = list(decoded(corpus_pipeline.run(spark, odd_corpus)).values())
    assert len(texts) > 0.6 * len(read_table_rows(odd_corpus, "documents"))
    assert {
        size for *_, size in corpus.expected_near_duplicate_rows(texts, 5, "0.8")
    } == {1}
    assert not any(map(corpus.generic_secrets, texts))


def test_stages_after_quality_filter_handle_long_and_null_texts(spark, sample_tables):
    long_text = corpus.generate_prose(random.Random(1), 100_000)
    # The token is a dummy credential.
    texts = [f"{long_text} token=not-a-real-one", long_text, long_text, None, "", " "]
    docs_df = corpus.documents(spark, texts).selectExpr("*", "bigint(NULL) AS n_chars")
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, sample_tables), name)
    assert decoded(docs_df) == {0: f"{long_text} token={MASK}", 4: "", 5: " "}


def test_all_stages_handle_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
