"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table folder. All but
the last preserve the input columns, regardless of their names or nulls. Every stage handles texts
of any length without truncation and returns empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from basketweave.llm.exact_dedup import drop_copies
from basketweave.llm.jaccard_join import drop_near_duplicates
from basketweave.llm.prefixes import SimilarityConfig
from basketweave.llm.quality import extract_quality_features, fit_quality_model
from basketweave.llm.queries import load_training_labels, build_training_pieces
from basketweave.llm.secrets import MASK, redact_secrets
from basketweave.plans.workspace import materialize_to_parquet
from basketweave.session import build_session
from basketweave.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null texts and texts without words are dropped. Duplicate rows get the same prediction.
    """
    labels = load_training_labels(spark, sf_dir)
    examples = extract_quality_features(read_table(spark, sf_dir, "documents"), labels)
    return fit_quality_model(examples, labels).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null is treated as empty text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Near-duplicates have a Jaccard similarity of at least 0.8 over 5-word shingles. Texts without
    words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Other rows pass through unchanged."""
    redacted = redact_secrets(docs)
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Null or empty text yields only the EOS token.

    The result has one row per document piece, with its token ids and position in its sequence.
    """
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Write the packed pieces of a folder's documents to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args(arguments)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
