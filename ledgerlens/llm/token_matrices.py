"""Binary training matrices: best-fit-decreasing packing of token ids into equal rows.

Documents longer than a row are split without loss. Pieces go, longest first, to the row
with the least room that still holds them; a segment tree over room sizes finds it in
logarithmic time. Each row carries its ids, the cumulative segment lengths that
attention kernels take, and position ids that restart at every segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import vocabulary_path, word_encoder

ROW_TOKENS = 2048
END_ID = PAD_ID = 49407
#: Tokens a task gathers before it packs them.
GROUP_TOKENS = 4_000_000

SCHEMA = "row_id long, n_tokens int, ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<long>, doc_starts array<long>"


class RoomTree:
    """Rows by the room they have left, with a search for the least sufficient room."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the smallest room of at least ``need``."""
        node = need + self.leaves
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: list[int], row_tokens: int = ROW_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Rows of (document index, start, length); every token is in exactly one of them."""
    pieces = [(min(row_tokens, n - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, n, row_tokens)]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    rows: list[list[tuple[int, int, int]]] = []
    tree = RoomTree(row_tokens)
    for n, doc, at in pieces:
        room, row = tree.take(n) or (row_tokens, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append((doc, at, n))
        if room > n:
            tree.add(room - n, row)
    return rows


def _matrices(path: str, row_tokens: int):
    def run(batches):
        from pyspark import TaskContext

        encoder = word_encoder(path)
        row_id = TaskContext.get().partitionId() << 33
        docs: list[int] = []
        ids: list[np.ndarray] = []
        held = 0

        def flush():
            nonlocal row_id
            rows = best_fit([len(x) for x in ids], row_tokens)
            for at in range(0, len(rows), 512):
                out = []
                for row in rows[at : at + 512]:
                    sizes = np.array([p[2] for p in row])
                    line = np.full(row_tokens, PAD_ID, "<u2")
                    places = np.zeros(row_tokens, "<u2")
                    ends = np.cumsum(sizes)
                    for (doc, start, n), end in zip(row, ends):
                        line[end - n : end] = ids[doc][start : start + n]
                        places[end - n : end] = np.arange(n)
                    out.append((row_id, int(ends[-1]), line.tobytes(), [0, *ends.tolist()], places.tobytes(), [docs[p[0]] for p in row], [p[1] for p in row]))
                    row_id += 1
                types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["row_id", "n_tokens", "ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                found = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                ids.append(np.append(found, END_ID).astype("<u2"))
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    yield from flush()
                    docs, ids, held = [], [], 0
        if docs:
            yield from flush()

    return run


def token_matrices(docs: DataFrame, vocabulary: str | None = None, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of exactly ``row_tokens`` ids, as little-endian unsigned 16-bit numbers.

    ``doc_ids`` and ``doc_starts`` tell where each segment comes from, so documents can be
    put together again. Null and empty texts are a lone end id. Other columns are ignored;
    repeated rows are kept; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_matrices(vocabulary_path(vocabulary), row_tokens), SCHEMA)
