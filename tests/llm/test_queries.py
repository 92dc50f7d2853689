"""End-to-end tests of the report queries against SQL or pure-Python reference results."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from basketweave.llm import queries
from tests.llm import corpus
from tests.support.results import assert_matches_sql, rows, read_table_rows

REPORTS = [
    queries.archived_pages,
    queries.token_round_trips,
    queries.near_copy_groups,
    queries.exact_copy_groups,
    queries.secret_spans,
    queries.embedding_neighbours,
    queries.license_labels,
    queries.document_shards,
    queries.packed_pieces,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def texts(odd_corpus):
    records = read_table_rows(odd_corpus, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in records))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_archived_pages(spark, odd_corpus):
    expected, first_ids = [], {}
    for page in sorted(
        read_table_rows(odd_corpus, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        first_id = first_ids.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_ref))
    actual = queries.archived_pages(spark, odd_corpus).collect()
    assert sorted(row[:5] for row in actual) == expected
    keys = sorted(row.url_key for row in actual)
    assert [(row.position, row.url_key) for row in actual] == list(enumerate(keys))


def test_token_round_trips(spark, odd_corpus, texts):
    encoded = {
        n: corpus.whole_text_encoding().encode_ordinary(text)
        for n, text in texts.items()
    }
    assert rows(queries.token_round_trips(spark, odd_corpus)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]


def test_near_duplicate_groups(spark, odd_corpus):
    actual = queries.near_copy_groups(spark, odd_corpus).toArrow()
    assert_matches_sql(actual, queries.NEAR_DUPLICATE_GROUPS_SQL, odd_corpus)


def test_exact_duplicate_groups(spark, odd_corpus):
    actual = queries.exact_copy_groups(spark, odd_corpus).toArrow()
    assert_matches_sql(actual, queries.EXACT_DUPLICATE_GROUPS_SQL, odd_corpus)


def test_secret_spans(spark, odd_corpus, texts):
    expected = []
    for doc_id, spans in zip(texts, map(corpus.generic_secrets, texts.values())):
        counts, serialized = Counter(span[0] for span in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        totals = (counts[kind] for kind in ("assign", "access", "hex"))
        expected.append((doc_id, *totals, sha256(serialized), serialized))
    assert any(row[-1] for row in expected)
    assert rows(queries.secret_spans(spark, odd_corpus)) == expected


def test_embedding_neighbours(spark, odd_corpus):
    records = read_table_rows(odd_corpus, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in records if row["embedding"]}
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    ground_truth = {
        (query, vec_id)
        for query in query_ids
        for _, vec_id in corpus.find_nearest_neighbors(vectors, query, 10)
    }
    actual = rows(queries.embedding_neighbours(spark, odd_corpus))
    assert [row[:2] for row in actual] == list(product(query_ids, range(1, 11)))
    assert sum(
        (query, vec_id) in ground_truth for query, _, vec_id, _ in actual
    ) >= 0.9 * len(ground_truth)
    for query, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query], vectors[vec_id]))
        )


def test_license_labels(spark, odd_corpus, texts):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    actual = rows(queries.license_labels(spark, odd_corpus))
    for (doc_id, text), (*stats, labels, score) in zip(
        texts.items(), actual, strict=True
    ):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos, n in product(range(len(words)), (2, 3))
        )
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        mentioned = sorted(set(matches.values()))
        assert stats == [doc_id, len(words), len(matches), *bounds, ",".join(mentioned)]
        assert set(mentioned) <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_document_shards(spark, odd_corpus, texts):
    actual = rows(queries.document_shards(spark, odd_corpus))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (n, len(data) + 8, zlib.crc32(data), "key") for n, data in encoded.items()
    ]
    assert [row[:4] for row in actual] == expected
    sizes = Counter(row[4] for row in actual)
    slots = [(shard, slot) for shard in range(24) for slot in range(sizes[shard])]
    assert sorted(row[4:6] for row in actual) == slots
    assert {new_shard for *_, shard, _, new_shard in actual if new_shard != shard} == {
        24
    }


def test_packed_pieces(spark, odd_corpus, texts):
    ids = {doc_id: [*corpus.token_ids(text), 1] for doc_id, text in texts.items()}
    doc_offsets, seq_lengths = Counter(), Counter()
    for chunk in sorted(queries.packed_pieces(spark, odd_corpus).collect()):
        token_ids = np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(token_ids)
        doc_offsets[chunk.doc_id] += chunk.length
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(seq_lengths.values()) == 2048 and seq_lengths.total() >= 0.99 * 2048 * (
        len(seq_lengths) - 1
    )


def test_quality_scores_on_held_out_documents(spark, training_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(training_tables, "labels")
    }
    actual = queries.quality_scores(spark, training_tables).collect()
    assert len(actual) == len(read_table_rows(training_tables, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97
    train_ids = {
        row.doc_id
        for row in queries.load_training_labels(spark, training_tables).collect()
    }
    assert train_ids == labels.keys() - {row.doc_id for row in eval_rows}


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_empty_reports(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []
