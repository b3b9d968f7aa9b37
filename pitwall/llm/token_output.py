"""Write documents as packed rows of token ids, ready for training.

Each task encodes its documents, cuts those longer than a row into pieces, and packs the
pieces longest first, each into the open row with the least room that still holds it.  A
segment tree over room sizes finds that row.  Packing works on windows of ``window_tokens``,
so memory is bounded and no ids are shuffled.

A row of the result is one row of the id matrix: ``input_ids`` holds ``capacity`` ids,
padded with the end id.  ``cu_seqlens`` are the cumulative segment lengths, from 0 to
``n_tokens``.  ``position_resets`` says where positions start again at 0: at each segment.
``doc_ids``, ``pieces`` and ``starts`` tell where each segment comes from, so every
document can be put together again.

Defined results: a null text is a document with the end id only; repeated rows are written
each; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.tokens import encoder

ROW_TOKENS = 4096
WINDOW_TOKENS = 4_000_000


class RoomTree:
    """Counts of open rows by the room they have left; finds the least room of at least ``n``."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += change
            at //= 2

    def least(self, n: int) -> int | None:
        at = n + self.size
        if self.counts[at]:
            return n
        while at > 1:
            if at % 2 == 0 and self.counts[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.counts[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of positions in ``lengths``: longest first, each to the tightest row that holds it."""
    tree, open_rows, rows = RoomTree(capacity), defaultdict(list), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least(lengths[i])
        if room is None:
            room, row = capacity, []
            rows.append(row)
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        row.append(i)
        open_rows[room - lengths[i]].append(row)
        tree.add(room - lengths[i], 1)
    return rows


def packed_rows(docs: DataFrame, definition: str, end_id: int, capacity: int = ROW_TOKENS,
                window_tokens: int = WINDOW_TOKENS, id_type: str = "<u4",
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed rows of ``docs``.  ``id_type`` is the NumPy type of the ids in ``input_ids``."""
    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = (f"input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
              f"doc_ids array<{kind}>, pieces array<int>, starts array<long>")
    end = np.array([end_id], "<u4").tobytes()
    padding = np.array([end_id], id_type).tobytes()
    width, step = np.dtype(id_type).itemsize, 4 * capacity

    def write(pieces: list[tuple], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        columns = [[] for _ in range(7)]

        def batch() -> pa.RecordBatch:
            kinds = (pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                     pa.list_(key_type), pa.list_(pa.int32()), pa.list_(pa.int64()))
            names = ("input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "pieces", "starts")
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], list(names))

        for row in best_fit([len(p[3]) // 4 for p in pieces], capacity):
            parts = [pieces[i] for i in row]
            ids = np.frombuffer(b"".join(p[3] for p in parts), "<u4").astype(id_type).tobytes()
            ends = np.cumsum([0] + [len(p[3]) // 4 for p in parts]).tolist()
            values = (ids + padding * (capacity - len(ids) // width), ends[-1], ends, ends[:-1],
                      [p[0] for p in parts], [p[1] for p in parts], [p[2] for p in parts])
            for column, value in zip(columns, values):
                column.append(value)
            if len(columns[0]) == 256:
                yield batch()
                columns = [[] for _ in range(7)]
        if columns[0]:
            yield batch()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        pieces, held, key_type = [], 0, pa.null()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(value) + end
                for n, at in enumerate(range(0, len(ids), step)):
                    pieces.append((doc, n, at // 4, ids[at:at + step]))
                    held += len(pieces[-1][3]) // 4
                    if held >= window_tokens:
                        yield from write(pieces, key_type)
                        pieces, held = [], 0
        if pieces:
            yield from write(pieces, key_type)

    return docs.select(key, text).mapInArrow(pack, schema)
