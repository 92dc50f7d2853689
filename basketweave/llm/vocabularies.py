"""Locate and read tokenizer vocabulary files, which only need to exist on the submitting host."""

from __future__ import annotations

import os
from pathlib import Path

# Vocabularies are broadcast. The largest in common use take a few tens of megabytes.
_MAX_VOCABULARY_BYTES = 64 << 20


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def read_vocabulary(path: str | Path) -> str:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_text(encoding="utf-8")
