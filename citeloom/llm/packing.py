"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Each task keeps a fixed number of windows (bins) open. A piece goes to the window where it leaves the
least free space. If it fits in none, the fullest is emitted and a new one is opened. Only windows still
open at the end of a task are shuffled, to be repacked with the leftovers of other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeloom.llm.arrays import iter_slices
from citeloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import ensure_parallelism

TASKS_PER_MERGE = 64
PIECES_PER_BATCH = 1024

_ID_BYTES = TOKEN_ID_DTYPE.itemsize
_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "row_id", "doc_tokens", "start")]
    + [("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and bin-packing parameters.

    A window that would be emitted with more than `max_padding` free slots is first filled with the
    head of the piece that did not fit. Set `max_padding` to `length` to disable this splitting.
    """

    length: int = 1024
    end_id: int = 0
    open_windows: int = 128
    max_padding: int = 8


def pack_documents(
    docs: DataFrame, tokenizer: str, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. `tokenizer` is a JSON definition.

    A document is encoded as its token ids followed by `end_id`, `doc_tokens` in total, so a null or empty
    text yields only `end_id`. A piece holds `length` tokens from `start`, as little-endian 32-bit `ids`.
    It is placed at `offset` in sequence `sequence_id`, which has no gaps. Each token is in exactly one piece.

    Every input row is a separate document, even with a null or duplicate `doc_id`; `row_id` distinguishes
    them. Row and sequence ids are unique but not consecutive. A long document spans as many sequences
    as it needs. Empty input yields no pieces, and other columns are dropped.
    """
    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = ensure_parallelism(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    packed = materialize(
        texts.mapInArrow(
            partial(_pack_partition, tokenizer=tokenizer, settings=settings), schema
        )
    )
    leftovers = packed.where("sequence_id IS NULL").selectExpr(
        "*", f"(row_id >> 32) DIV {TASKS_PER_MERGE} AS merge"
    )
    merged = materialize(
        leftovers.groupBy("merge").applyInArrow(
            lambda rows: _pack_leftovers(rows, settings), schema
        )
    )
    pieces = packed.where("sequence_id IS NOT NULL").union(merged)
    length_expr = f"octet_length(ids) DIV {_ID_BYTES} AS length"
    return pieces.selectExpr(
        "doc_id",
        "row_id",
        "start",
        length_expr,
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the start `offsets` of its pieces, and its `ids`.

    The ids are right-padded to `length` with `pad_id`, unless `n_tokens` is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
    )
    ids_expr = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    n_bytes_expr = f"int(IF(bit_count(n_tokens) = 1, n_tokens, {length}) * {_ID_BYTES})"
    padded_expr = f"rpad({ids_expr}, {n_bytes_expr}, X'{pad_id.to_bytes(_ID_BYTES, 'little').hex()}') AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS offsets", padded_expr
    )


class _Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, index: int) -> tuple["_Piece", "_Piece"]:
        head = self.ids[: index * _ID_BYTES]
        tail = self.ids[index * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + index, ids=tail
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


class _OpenWindows:
    """Windows that can still accept pieces, sorted by ascending free space."""

    def __init__(self, settings: PackingConfig):
        self.windows: list[_Window] = []
        self._settings = settings

    def place(self, pieces: Iterable[_Piece]) -> Iterator[_Window]:
        """Place pieces by best fit and yield windows as they close. No piece may be longer than a window."""
        by_free_space = attrgetter("room")
        for piece in pieces:
            if (
                len(self.windows) >= self._settings.open_windows
                and piece.length > self.windows[-1].room
            ):
                fullest = self.windows.pop(0)
                if fullest.room > self._settings.max_padding:
                    head, piece = piece.cut(fullest.room)
                    fullest.add(head)
                yield fullest
            best_fit = bisect_left(self.windows, piece.length, key=by_free_space)
            window = (
                self.windows.pop(best_fit)
                if best_fit < len(self.windows)
                else _Window(self._settings.length)
            )
            window.add(piece)
            if window.room:
                insort(self.windows, window, key=by_free_space)
            else:
                yield window

    def drain(self) -> Iterator[_Window]:
        """Flush all windows, moving tokens from the emptiest into those that would exceed `max_padding`."""
        while self.windows:
            window = self.windows.pop(0)
            while self.windows and window.room > self._settings.max_padding:
                emptiest = self.windows.pop()
                moved, remainder = emptiest.pieces.pop().cut(window.room)
                window.add(moved)
                emptiest.room += moved.length
                if remainder.length:
                    emptiest.pieces.append(remainder)
                if emptiest.pieces:
                    self.windows.append(emptiest)
            yield window


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: str, settings: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Pack one partition into sequences with even ids. Pieces in windows left open get a null `sequence_id`."""
    first_row_id = TaskContext.get().partitionId() << 32
    packer = _OpenWindows(settings)
    closed_windows = packer.place(
        _tokenize_to_pieces(batches, Encoder(tokenizer), count(first_row_id), settings)
    )
    yield from _to_record_batches(
        _assign_sequence_ids(closed_windows, count(2 * first_row_id, 2))
    )
    yield from _to_record_batches(
        (*piece, None, None) for window in packer.windows for piece in window.pieces
    )


def _pack_leftovers(leftovers: pa.Table, settings: PackingConfig) -> pa.Table:
    """Pack the leftovers of a group of tasks, longest first, into sequences with odd ids."""
    pieces = map(_Piece, *(leftovers[name].to_pylist() for name in _Piece._fields))
    packer = _OpenWindows(settings)
    closed_windows = packer.place(
        sorted(pieces, key=lambda piece: (-piece.length, piece.row_id, piece.start))
    )
    sequence_ids = count((leftovers["merge"][0].as_py() << 33) + 1, 2)
    return pa.Table.from_batches(
        _to_record_batches(
            _assign_sequence_ids(chain(closed_windows, packer.drain()), sequence_ids)
        ),
        _PIECE_SCHEMA,
    )


def _tokenize_to_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    row_ids: Iterator[int],
    settings: PackingConfig,
) -> Iterator[_Piece]:
    """Tokenize each document and split it into window-length pieces plus any remainder."""
    end_token = settings.end_id.to_bytes(_ID_BYTES, "little")
    for batch in batches:
        encoded = chain.from_iterable(
            map(encoder.encode, iter_slices(batch["text"], 4 << 20))
        )
        for doc_id, text_ids, row_id in zip(
            batch["doc_id"].to_pylist(), encoded, row_ids
        ):
            ids = text_ids + end_token
            n_tokens = len(ids) // _ID_BYTES
            for start in range(0, n_tokens, settings.length):
                piece_ids = ids[
                    start * _ID_BYTES : (start + settings.length) * _ID_BYTES
                ]
                yield _Piece(doc_id, row_id, n_tokens, start, piece_ids)


def _assign_sequence_ids(
    windows: Iterable[_Window], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            yield (*piece, sequence_id, offset)
            offset += piece.length


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, PIECES_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows), _PIECE_SCHEMA.types)), _PIECE_SCHEMA
        )
