"""Corpus fixtures derived from the smallest sample dataset."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_TABLES = ("documents", "pages", "embeddings", "labels")
# Fake credentials, used only for testing.
_FAKE_SECRETS = [
    "Password: not-a-real-one",
    f"AKIA{'X' * 16}",
    f"token='{'0f' * 16}' secret=short",
]


def _write_derived_tables(source_dir, folder, transform):
    for name in _TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        transformed = pa.Table.from_pylist(transform(table.to_pylist()), table.schema)
        pq.write_table(transformed, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(sample_tables, tmp_path_factory):
    """Write sample tables with duplicates under distinct ids, fake secrets and non-key nulls."""

    def inject_edge_cases(rows):
        id_col, *value_cols = rows[0]
        for i, row in enumerate(rows):
            if i % 19 == 18:
                row.update(rows[3], **{id_col: row[id_col]})
            if i % 23 == 22 and "text" in row:
                row["text"] += f" {_FAKE_SECRETS[i % len(_FAKE_SECRETS)]}"
            if i % 17 == 16:
                row[value_cols[i // 17 % len(value_cols)]] = None
        return rows

    return _write_derived_tables(
        sample_tables, tmp_path_factory.mktemp("odd-corpus"), inject_edge_cases
    )


@pytest.fixture(scope="session")
def empty_corpus(sample_tables, tmp_path_factory):
    """Write an empty version of every corpus table."""
    return _write_derived_tables(
        sample_tables, tmp_path_factory.mktemp("empty-corpus"), lambda _: []
    )
