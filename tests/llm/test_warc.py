"""Tests for the WARC format, revisit records, failure recovery and the merged capture index."""

from __future__ import annotations

import gzip
import random
import re
import shutil
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from basketweave.llm import warc
from basketweave.llm.capture_index import build_capture_index, url_key
from basketweave.llm.external_merge import MergeLimits, loser_tree_merge, merge_sorted
from basketweave.llm.warc import read_captures, read_pages, write_archives
from basketweave.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support.results import sort_rows, rows

EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
URL = "http://example.org/"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "web archives"


def pages(spark, page_rows):
    return create_small_dataframe(
        spark, page_rows, "page_id long, url string, html string"
    )


def test_pages_round_trip_with_deduplicated_payloads(any_spark, folder):
    # The first payload is synthetic and mimics a WARC record.
    edge_payloads = ["\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"]
    edge_payloads.append(corpus.generate_prose(random.Random(1), 200_000))
    htmls = [*corpus.EDGE_CASE_TEXTS, *edge_payloads] * 2 + ["hot"] * 200
    page_rows = [
        (page_id, f"{URL}{page_id}", html) for page_id, html in enumerate(htmls)
    ]
    df = corpus.with_extra_columns(
        pages(any_spark, page_rows[::-1]), "page", "payload", "original"
    )
    write_archives(df, str(folder), archive_bytes=20_000)
    assert len(list(folder.glob("*.warc.gz"))) > 3

    payloads = [html or "" for html in htmls]
    first_ids = [payloads.index(payload) for payload in payloads]
    captures_df = read_captures(any_spark, str(folder))
    assert rows(
        captures_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (
            n,
            len(payloads[n].encode()),
            *(("response", None) if first_id == n else ("revisit", first_id)),
        )
        for n, first_id in enumerate(first_ids)
    ]
    restored = rows(read_pages(any_spark, str(folder)), "page_id", "url", "html")
    assert restored == [(page_id, url, html or "") for page_id, url, html in page_rows]


def test_each_record_is_a_standard_gzip_member_at_its_offset(spark, folder):
    capture_time = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    df = pages(spark, [(1, URL, None), (2, f"{URL}é x\r\nWARC-Type: y", "")])
    write_archives(
        df.withColumn("seen", lit(capture_time)), str(folder), captured_at="seen"
    )
    records = [
        gzip.decompress(
            (folder / archive).read_bytes()[offset : offset + length]
        ).decode()
        for _, archive, offset, length in rows(
            read_captures(spark, str(folder)), "page_id", "archive", "offset", "length"
        )
    ]
    headers, blocks = zip(*(record.split("\r\n\r\n", 1) for record in records))
    response, revisit = (
        dict(re.findall(r"\r\n(.+?): ([^\r]+)", header)) for header in headers
    )
    assert headers[0].startswith("WARC/1.1\r\n") and blocks[0].startswith(
        "HTTP/1.1 200 OK\r\n"
    )
    assert blocks[0][int(response["Content-Length"]) :] == "\r\n\r\n"
    for record in (response, revisit):
        assert record["WARC-Payload-Digest"] == f"sha1:{EMPTY_DIGEST}"
    assert (
        response["WARC-Date"]
        == revisit["WARC-Refers-To-Date"]
        == "2025-03-04T05:06:07Z"
    )
    assert (
        response["WARC-Record-ID"]
        == revisit["WARC-Refers-To"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Type"] == "revisit"
    assert revisit["WARC-Target-URI"] == f"{URL}%C3%A9%20x%0D%0AWARC-Type:%20y"


def test_handles_null_ids_ties_duplicates_and_small_payloads(spark, folder):
    page_rows = [(None, None, "abc"), (4, "b", "abc"), (4, "a", "abc"), (4, "a", "abc")]
    write_archives(
        pages(spark, [*page_rows, (5, "c", "ab"), (6, "d", "ab")]), str(folder), None, 3
    )
    assert rows(
        read_captures(spark, str(folder)), "page_id", "url", "refers_to"
    ) == sort_rows(
        [(None, "about:invalid", 4), (4, "b", 4), (5, "c", None), (6, "d", None)]
        + [(4, "a", None)] * 2
    )


def test_task_retry_after_write_does_not_duplicate_records(spark, folder, monkeypatch):
    original_write = warc._write_records

    def fail_first_attempt(*args, **kwargs):
        yield from original_write(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine is gone")

    monkeypatch.setattr(warc, "_write_records", fail_first_attempt)
    write_archives(pages(spark, [(1, URL, "a")]), str(folder))
    assert len(list(folder.glob("*.warc.gz"))) == 2
    assert rows(read_captures(spark, str(folder)), "page_id") == [(1,)]


def test_reads_archives_without_manifest_and_detects_corruption(
    spark, folder, tmp_path
):
    write_archives(pages(spark, [(1, URL, "intact")]), str(folder))
    (archive,) = folder.glob("*.warc.gz")
    (copy_dir := tmp_path / "copied").mkdir()
    shutil.copy(archive, copy_dir)
    assert rows(read_pages(spark, str(copy_dir)), "html") == [("intact",)]

    # Deliberately corrupt the archive.
    original = archive.read_bytes()
    corrupted = gzip.compress(gzip.decompress(original).replace(b"intact", b"broken"))
    for content, expected_error in [
        (corrupted, "digest"),
        (original[:-9], "ends within"),
    ]:
        archive.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_captures(spark, str(folder)).collect()


def test_handles_empty_input_and_rejects_existing_output(spark, folder):
    write_archives(pages(spark, []), str(folder))
    assert build_capture_index(read_captures(spark, str(folder))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(folder))


@given(st.lists(st.lists(st.text("abé", max_size=2)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_multi_pass_merge_sorts_many_small_runs_with_skew(any_spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("ab 😀", k=n % 6)) if n % 3 else "hot" for n in range(3000)
    ]
    df = create_small_dataframe(any_spark, zip([None, *lines]), "line string")
    merged_df = merge_sorted(
        df, MergeLimits(run_characters=400, block_characters=20, fan_in=4)
    )
    assert list(map(tuple, merged_df.collect())) == list(
        enumerate(sorted(["", *lines]))
    )


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://example.org/a?a=1&b=2": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org/a b?": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = create_small_dataframe(spark, zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(urls_df.url)).collect()) == expected_keys


def test_capture_index_is_sorted_by_url_key_and_timestamp(spark):
    capture_rows = [
        (None, None, 0),
        ("http://b.example.com/", "2025-05-01T00:00:00Z", 1),
        ("https://www.example.org/a/", "2024-12-31T23:59:59Z", 2),
        *[("http://example.org/a", "2025-01-01T00:00:00Z", 3)] * 2,
        ("http://example.org/a-z", "2020-01-01T00:00:00Z", 4),
    ]
    captures_df = create_small_dataframe(
        spark, capture_rows[::-1], "url string, date string, page_id long"
    )
    actual = build_capture_index(
        corpus.with_extra_columns(captures_df, "position", "line")
    ).collect()
    assert [(row.url, row.date, row.page_id) for row in actual] == capture_rows
    assert [row.position for row in actual] == list(
        range(6)
    ) and corpus.has_extra_columns(actual)
    assert actual[2].line.startswith('org,example)/a 20241231235959 {"url":')
