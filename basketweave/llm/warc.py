"""Write pages to WARC archives with payload deduplication, and read them back.

Tasks stream archives through Arrow file systems, which support local, HDFS, S3 and GCS paths.
Each task attempt writes its own files, and a manifest committed by Spark lists only those from
successful attempts, so readers ignore orphaned files left by a lost executor.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    make_valid_utf8,
    struct,
    substring_index,
    timestamp_add,
    translate,
    unix_timestamp,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketweave.llm.batches import SLICE_BYTES, iter_slices
from basketweave.llm.columns import text_digest, text_or_empty
from basketweave.llm.warc_records import build_capture_record, members, parse_capture
from basketweave.plans.joins import lookup_join, shuffle_lookup_join
from basketweave.plans.limits import estimate_partitions
from basketweave.sources.files import Location

_MANIFEST = "manifest"
_ARCHIVE_BYTES = 1 << 30
_CAPTURE_SCHEMA = pa.schema(
    {
        "archive": "string",
        "offset": "int64",
        "length": "int64",
        "page_id": "int64",
        "url": "string",
        "date": "string",
        "record_type": "string",
        "payload_digest": "string",
        "payload_bytes": "int64",
        "refers_to": "int64",
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = _ARCHIVE_BYTES,
) -> None:
    """Write a record for each ``page_id, url, html`` row into a new folder of ``.warc.gz`` files.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    record and the others become revisit records. Null ids sort last, and ties are broken by URL
    and timestamp; exact duplicate rows produce identical records.

    ``captured_at`` names a timestamp column; if it is omitted or null, the date is the epoch. Other
    columns are ignored. A missing URL becomes ``about:invalid``, and characters outside visible
    ASCII are percent-encoded. A task rolls over to a new archive at ``archive_bytes``, but never
    splits a record, regardless of its size. An empty input produces an empty manifest.
    """
    location = Location(pages.sparkSession, folder)
    if location.exists():
        raise FileExistsError(folder)
    html = text_or_empty("html")
    seconds = coalesce(unix_timestamp(captured_at), lit(0)) if captured_at else lit(0)
    utc_timestamp = timestamp_add("second", seconds, expr("timestamp_ntz '1970-01-01'"))
    page = struct(
        col("page_id").isNull().alias("has_no_id"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
    )
    captures = pages.select(
        page.alias("page"),
        html.cast("binary").alias("payload"),
        text_digest(html).alias("digest"),
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records = lookup_join(captures, originals, ["digest"], "left").selectExpr(
        "page", "payload", "nullif(original, page) AS original"
    )
    location.make_folder()
    write = partial(
        _write_records, folder=location.qualified(), archive_bytes=archive_bytes
    )
    archives = records.mapInArrow(write, "archive string, n_bytes long")
    archives.write.parquet((location / _MANIFEST).path)


def read_captures(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read the response and revisit records in a folder's archives, verifying payload digests.

    Each row has the record's ``archive, offset, length``, its ``page_id, url, date, record_type``,
    the full payload's ``payload_digest, payload_bytes``, and the page id a revisit ``refers_to``.
    ``with_payloads`` adds the stored ``payload``. If there is no manifest, all archives are read.
    """
    location = Location(spark, folder)
    if (location / _MANIFEST).exists():
        archives = spark.read.parquet((location / _MANIFEST).path)
    else:
        files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
        name = substring_index("path", "/", -1)
        archives = files.select(name.alias("archive"), col("length").alias("n_bytes"))
    n_archives, n_bytes = archives.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    schema = _CAPTURE_SCHEMA
    if with_payloads:
        schema = schema.append(pa.field("payload", pa.binary()))
    read = partial(_read_records, folder=location.qualified(), schema=schema)
    n_partitions = max(1, min(n_archives, estimate_partitions(spark, n_bytes)))
    return archives.repartition(n_partitions).mapInArrow(
        read, from_arrow_schema(schema)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all captures as ``page_id, url, date, html``, resolving revisits to their payloads.

    ``html`` is null for a revisit with no matching response.
    """
    responses = read_captures(spark, folder, with_payloads=True).where(
        "record_type = 'response'"
    )
    revisits = read_captures(spark, folder).where("record_type = 'revisit'")
    join_keys = ["payload_digest"]
    originals = lookup_join(
        responses, revisits.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    resolved = shuffle_lookup_join(
        revisits, originals.select(*join_keys, "payload").distinct(), join_keys, "left"
    )
    return responses.unionByName(resolved).selectExpr(
        "page_id", "url", "date", "string(payload) AS html"
    )


def _write_records(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    records = (
        build_capture_record(**row)
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{path}/{name}", None, SLICE_BYTES
        ) as stream:
            n_bytes = stream.write(first_record)
            while n_bytes < archive_bytes and (record := next(records, None)):
                n_bytes += stream.write(record)
        yield pa.record_batch({"archive": [name], "n_bytes": [n_bytes]})


def _read_records(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    rows, n_bytes = [], 0
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with filesystem.open_input_stream(
            f"{path}/{name}", None, SLICE_BYTES
        ) as stream:
            for offset, length, record in members(stream):
                if capture := parse_capture(record):
                    rows.append(
                        {"archive": name, "offset": offset, "length": length, **capture}
                    )
                    n_bytes += len(record)
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
