"""Look up items in a small dictionary without exploding the baskets.

A join requires one row per item and a shuffle to reassemble each basket. A lookup table measured
to be small is sent to the tasks instead, so baskets are encoded map-side.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, element_at, explode, transform, unwrap_udt
from pyspark.sql.types import StructType

from basketweave.functions.items import array_literal
from basketweave.plans.limits import IntSetting
from basketweave.plans.measured import MeasuredFrame


@dataclass(frozen=True)
class ItemDictionary:
    """A small lookup table with an ``item`` column. Each row's code is its 1-based position."""

    entries: Sequence[Row]
    schema: StructType

    @classmethod
    def of(cls, table: DataFrame, order_col: str) -> ItemDictionary:
        """Collect a table known to be small into a dictionary sorted by ``order_col``."""
        return cls(
            sorted(table.collect(), key=lambda entry: entry[order_col]), table.schema
        )

    @classmethod
    def if_small(
        cls, table: MeasuredFrame, order_col: str, limit: IntSetting
    ) -> ItemDictionary | None:
        """Return a dictionary sorted by ``order_col``, or ``None`` if a join is required instead."""
        if not table.fits(limit):
            return None
        dictionary = cls.of(table.frame, order_col)
        # Invalid UTF-8 bytes all decode to this character, so only a join can distinguish them.
        if any(
            "\N{REPLACEMENT CHARACTER}" in entry["item"] for entry in dictionary.entries
        ):
            return None
        return dictionary

    def encode(
        self, baskets: DataFrame, keep: Sequence[str], column: str = "items"
    ) -> DataFrame:
        """Return the ``keep`` columns and the ascending, distinct ``codes`` of known items."""
        placeholder = uuid.uuid4().hex
        vocabulary = [placeholder, *(entry["item"] for entry in self.entries)]
        vectors = with_features(baskets, vocabulary, column)
        codes = unwrap_udt("features")["indices"]
        # The generator blocks predicate pushdown, which could otherwise encode a basket twice.
        return vectors.select(*keep, explode(array(codes)).alias("codes"))

    def values(self, column: str) -> Column:
        """Map each element of ``codes`` to its entry's value in a string or numeric column.

        The values are embedded in the plan, so the table should fit within the literal size limit.
        """
        column_values = [entry[column] for entry in self.entries]
        values_by_code = array_literal(column_values, self.schema[column].dataType)
        return transform("codes", lambda code: element_at(values_by_code, code))


def with_features(
    df: DataFrame, vocabulary: Sequence[str], column: str = "items"
) -> DataFrame:
    """Add ``features``, a sparse multi-hot encoding of an array over distinct vocabulary terms."""
    # Pass the whole vocabulary in one JVM call; ``from_vocabulary`` would make one call per term.
    jvm = df.sparkSession._jvm
    separator = uuid.uuid4().hex
    splitter = getattr(jvm, "java.util.regex.Pattern").compile(separator)
    java_vocabulary = splitter.split(separator.join(vocabulary), -1)
    vectorizer = CountVectorizerModel(
        getattr(jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(
            java_vocabulary
        )
    )
    vectorizer.setInputCol("_terms").setOutputCol("features").setBinary(True)
    terms = df.selectExpr("*", f"coalesce(`{column}`, array()) AS _terms")
    return vectorizer.transform(terms).drop("_terms")
