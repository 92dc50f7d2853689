"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes a Spark session and the folder, reads a full table and returns one row per input
row, query vector or document piece. Large outputs such as texts and token ids are returned as
digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from basketweave.llm.byte_pairs import BytePairCodec
from basketweave.llm.capture_index import build_capture_index
from basketweave.llm.columns import text_or_empty
from basketweave.llm.exact_dedup import mark_copies
from basketweave.llm.jaccard_join import find_near_duplicates
from basketweave.llm.license_templates import MENTION_TEMPLATES
from basketweave.llm.licenses import find_licenses
from basketweave.llm.multi_index import find_nearest_neighbours
from basketweave.llm.packing import (
    PackingConfig,
    pack_documents,
    explode_sequence_pieces,
)
from basketweave.llm.prefixes import SimilarityConfig
from basketweave.llm.quality import (
    MIN_SCORE,
    extract_quality_features,
    fit_quality_model,
)
from basketweave.llm.secrets import GENERIC_RULES, find_secrets
from basketweave.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from basketweave.llm.vocabularies import resolve_vocabulary_path
from basketweave.llm.warc import read_captures, write_archives
from basketweave.plans.measured import checkpoint
from basketweave.plans.workspace import new_folder_path
from basketweave.sources.tables import read_table

N_SHARDS = 24
PACKING = PackingConfig(length=2048, end_id=1)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the captures in index order."""
    archive_path = new_folder_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return build_capture_index(read_captures(spark, archive_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return codec.decode(codec.encode(documents).drop("text")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.9 on 3-word shingles)."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(3, 0.9)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS item
    FROM places
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 2 <= n
), sizes AS (
    SELECT doc_id, count(item) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (item) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, which member of its exact-duplicate group is retained."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return mark_copies(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secret spans in every document and count the matches for each generic rule."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with its licence notices, also reporting plain mentions separately."""
    annotated = find_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    mentions = F.filter(
        "licenses", lambda match: match["template"] < len(MENTION_TEMPLATES)
    )
    return annotated.withColumn("mentions", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard by id, and report its assignment after adding one shard."""
    text_bytes = text_or_empty().cast("binary")
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(
        documents.withColumn("law", lit("key")), build_uniform_layout(N_SHARDS)
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), build_uniform_layout(N_SHARDS + 1))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return build_training_pieces(read_table(spark, folder, "documents")).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    features = checkpoint(
        extract_quality_features(read_table(spark, folder, "documents"))
    )
    model = fit_quality_model(features, load_training_labels(spark, folder))
    score = model.probability(col("statistics"))
    scored = features.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels for the training split, which covers about 75% of document ids."""
    return read_table(spark, folder, "labels").where(~_is_held_out())


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and checksum."""
    sequences = pack_documents(
        documents, resolve_vocabulary_path(TOKENIZER_FILE), PACKING
    )
    return explode_sequence_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")
