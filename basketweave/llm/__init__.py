"""Text corpus preprocessing for language model training.

``warc``, ``capture_index``: web archives and their sorted capture index.
``quality``, ``licenses``, ``secrets``: document quality checks, license labelling and redaction.
``exact_dedup``, ``jaccard_join``: exact and near-duplicate detection.
``multi_index``: embedding search.
``byte_pairs``, ``packing``, ``sharding``: tokenization, sequence packing and shard assignment.
``queries`` applies each of them to a directory of Parquet tables.

Documents are rows with a string ``text`` column, plus a ``doc_id`` if the output refers to
documents. Null text is treated as empty, and long texts are never truncated. An operator that adds
columns overwrites existing columns of the same name; no other column names are reserved. Empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this code by value so that the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
