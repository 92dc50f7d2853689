"""Online, bounded-space bin packing of documents into training sequences.

Each task keeps a fixed number of windows (bins) open. A piece goes into the best-fit window; if
none has enough space, the fullest is emitted so a new one can be opened (Csirik and Johnson,
*Bounded Space On-Line Bin Packing*, 2001). Tokens are packed within their input partition. Only
the windows still open at the end are shuffled, then merged the same way by progressively fewer
tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from operator import attrgetter
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from basketweave.llm.batches import iter_slices, small_batches
from basketweave.llm.columns import text_or_empty
from basketweave.llm.token_ids import build_encoder
from basketweave.llm.vocabularies import read_vocabulary
from basketweave.plans.joins import union_all
from basketweave.plans.workspace import materialize_to_parquet

_ID_TYPE = np.dtype("<u4")
# Number of upstream tasks whose open windows are combined by one merge task.
_FAN_IN = 64
_SEQUENCES_PER_BATCH = 256
_BY_FREE_SPACE = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``open_windows`` bounds memory per task. Before a window with more than ``most_padding`` free
    slots is emitted, it is filled with the head of the piece that did not fit. If ``most_padding``
    equals ``length``, only documents longer than a sequence are split.
    """

    length: int
    end_id: int
    open_windows: int = 64
    most_padding: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.length, self.open_windows) < 1
            or min(self.end_id, self.most_padding) < 0
        ):
            raise ValueError(
                "length and open_windows must be positive, and the rest not negative"
            )


def pack_documents(
    documents: DataFrame, tokenizer_file: str | Path, packing: PackingConfig
) -> DataFrame:
    """Tokenize documents and pack them into ``sequence_id, ids, pieces`` rows.

    ``ids`` holds up to ``length`` little-endian 32-bit token ids, unpadded. ``pieces`` records
    their source: ``doc_id``, the ``start`` within that document, ``length``, the document's
    ``doc_tokens``, and the ``offset`` in the sequence. Sequence ids are unique but not consecutive.

    Each row is a separate document, even if its id is null or duplicated. Every document ends with
    ``end_id``, so a null or empty text produces only that token. Long texts span as many sequences
    as needed. Other columns are ignored, and empty input produces no sequences.
    """
    tokenizer_definition = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )
    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    schema = _sequence_schema(texts.schema["doc_id"].dataType)
    pack = partial(_pack_pieces, packing=packing, schema=to_arrow_schema(schema))

    def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack(
            _tokenize_documents(batches, tokenizer_definition.value, packing.end_id),
            is_last=False,
        )

    def merge_windows(
        batches: Iterable[pa.RecordBatch], is_last: bool
    ) -> Iterator[pa.RecordBatch]:
        return pack(_iter_pieces(batches), is_last=is_last)

    def materialize_windows(windows: DataFrame) -> DataFrame:
        numbered = windows.withColumn("number", monotonically_increasing_id())
        with small_batches(windows.sparkSession):
            return materialize_to_parquet(numbered, "sequences")

    levels = [materialize_windows(texts.mapInArrow(pack_texts, schema))]
    while n_open := (open_windows := levels[-1].where("is_open")).count():
        n_partitions = math.ceil(n_open / (_FAN_IN * packing.open_windows))
        repartitioned = open_windows.repartition(
            n_partitions, "number"
        ).sortWithinPartitions("number")
        levels.append(
            materialize_windows(
                repartitioned.mapInArrow(
                    partial(merge_windows, is_last=n_partitions == 1), schema
                )
            )
        )
    return union_all(
        windows.where("NOT is_open").selectExpr(
            f"number * {len(levels)} + {level} AS sequence_id", "ids", "pieces"
        )
        for level, windows in enumerate(levels)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output to one row per piece, with ``sequence_id`` and ``ids``."""
    id_bytes = _ID_TYPE.itemsize
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            substring(
                "ids", id_bytes * piece["offset"] + 1, id_bytes * piece["length"]
            ),
        ),
    )
    return sequences.select("sequence_id", inline(pieces_with_ids))


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class PackingWindow:
    """A sequence being packed, with ``room`` free token slots."""

    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def add(self, piece: DocumentPiece) -> PackingWindow:
        """Append a piece, copying its ids so the source batch can be freed."""
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return self


class SequencePacker:
    """Best-fit packer for a single task. Keeps its ``open`` windows sorted fullest first."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self.open: list[PackingWindow] = []

    def place(
        self, piece: DocumentPiece, may_open: bool = True
    ) -> Iterator[PackingWindow]:
        """Pack a piece, splitting it if needed, and yield any windows closed as a result."""
        length = self._packing.length
        while len(piece.ids) > length:
            head, piece = piece.cut(length)
            yield PackingWindow(length).add(head)
        max_open = self._packing.open_windows if may_open else 1
        while (
            best_fit_idx := bisect_left(self.open, len(piece.ids), key=_BY_FREE_SPACE)
        ) == len(self.open):
            if len(self.open) < max_open:
                self.open.append(PackingWindow(length))
                continue
            fullest = self.open.pop(0)
            if fullest.room > self._packing.most_padding:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        window = self.open.pop(best_fit_idx).add(piece)
        if window.room:
            insort(self.open, window, key=_BY_FREE_SPACE)
        else:
            yield window

    def finish(self) -> Iterator[PackingWindow]:
        """Flush all open windows, repacking the emptiest into the others until one remains."""
        while len(self.open) > 1:
            for piece in self.open.pop().pieces:
                yield from self.place(piece, may_open=False)
        while self.open:
            yield self.open.pop()


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_definition: str, end_id: int
) -> Iterator[DocumentPiece]:
    encode = None
    end_token = np.array([end_id], _ID_TYPE)
    for batch in batches:
        encode = encode or build_encoder(tokenizer_definition)
        for rows in iter_slices(batch["text"]):
            encoded = encode(batch["text"][rows])
            ids_per_doc = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), ids_per_doc):
                yield DocumentPiece(
                    doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token])
                )


def _iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[DocumentPiece]:
    for batch in batches:
        for data, pieces in zip(batch["ids"], batch["pieces"]):
            ids = np.frombuffer(data.as_buffer(), _ID_TYPE)
            for piece in pieces.as_py():
                piece_ids = ids[piece["offset"] :][: piece["length"]]
                yield DocumentPiece(
                    piece["doc_id"], piece["doc_tokens"], piece["start"], piece_ids
                )


def _pack_pieces(
    pieces: Iterable[DocumentPiece],
    packing: PackingConfig,
    schema: pa.Schema,
    is_last: bool,
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        packer = SequencePacker(packing)
        for piece in pieces:
            yield from map(_window_to_row, packer.place(piece))
        if is_last:
            yield from map(_window_to_row, packer.finish())
        yield from (_window_to_row(window, is_open=True) for window in packer.open)

    rows = iter_rows()
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _window_to_row(window: PackingWindow, is_open: bool = False) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    ids = np.concatenate([piece.ids for piece in window.pieces], dtype=_ID_TYPE)
    return {"ids": ids.tobytes(), "pieces": pieces, "is_open": is_open}


def _sequence_schema(id_type: DataType) -> StructType:
    piece_type = StructType().add("doc_id", id_type)
    for name in ("start", "length", "doc_tokens", "offset"):
        piece_type.add(name, "long")
    schema = StructType().add("ids", "binary").add("pieces", ArrayType(piece_type))
    return schema.add("is_open", "boolean")
