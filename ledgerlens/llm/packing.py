"""Hierarchical packing of tokenised documents into windows of several lengths.

Each document is routed to the smallest context tier that holds it (powers of two up to the
longest window). Full windows are cut off overlong documents first. Then the tiers are packed
from the longest down, each in windows of its own size: a window opens with the longest
document left, its gap is filled with the largest documents of the shorter tiers that fit,
and the last gap by cutting one document, whose rest is routed anew. What remains at the end
goes to windows of smaller powers of two, so no window needs padding. Windows are dealt to training steps so that each step holds
windows of one length and about equal attention cost.

Every task packs its own documents in bounded groups, so nothing is shuffled and a lost
task is simply run again.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import REMEMBERED, vocabulary_path, word_encoder

CONTEXT = 4096
#: The shortest tier; it holds all documents up to this length, several to a window.
SHORTEST = 256
END_ID = 2
#: Tokens a task gathers before it packs them.
GROUP_TOKENS = 4_000_000
WINDOWS_PER_STEP = 16

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window_tokens int, step_id long"
)


def pack_lengths(lengths: list[int], context: int = CONTEXT) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document index, start, length), covering every token exactly once.

    A window has the size of the smallest tier that holds its longest document. All windows are
    full, except that the last tokens fill windows of smaller powers of two.
    """
    windows: list[list[tuple[int, int, int]]] = []
    waiting: list[tuple[int, int, int]] = []  # (tokens left, document, start), ascending
    for doc, n in enumerate(lengths):
        at = 0
        while n - at >= context:
            windows.append([(doc, at, context)])
            at += context
        if n > at:
            waiting.append((n - at, doc, at))
    waiting.sort()
    left = sum(w[0] for w in waiting)
    while left:
        size = min(context, max(SHORTEST, 1 << (waiting[-1][0] - 1).bit_length()))
        while size > left:
            size //= 2
        gap, window = size, []
        while gap:
            # the largest document that fits, else a cut through the smallest one
            k = bisect_right(waiting, (gap, len(lengths), 0)) - 1
            if k >= 0:
                n, doc, at = waiting.pop(k)
                window.append((doc, at, n))
                gap -= n
            else:
                n, doc, at = waiting.pop(0)
                window.append((doc, at, gap))
                insort(waiting, (n - gap, doc, at + gap))
                gap = 0
        windows.append(window)
        left -= size
    return windows


def steps(windows: list[list[tuple[int, int, int]]], per_step: int = WINDOWS_PER_STEP) -> list[int]:
    """A step for each window: equal window lengths in a step, attention cost dealt out evenly."""
    out = [0] * len(windows)
    by_size: dict[int, list[int]] = {}
    for i, w in enumerate(windows):
        by_size.setdefault(sum(p[2] for p in w), []).append(i)
    first = 0
    for size in sorted(by_size, reverse=True):
        members = sorted(by_size[size], key=lambda i: -sum(p[2] ** 2 for p in windows[i]))
        count = -(-len(members) // per_step)
        for rank, i in enumerate(members):
            lap, place = divmod(rank, count)
            out[i] = first + (place if lap % 2 == 0 else count - 1 - place)
        first += count
    return out


def _pack(path: str, context: int, remembered: int):
    def run(batches):
        from pyspark import TaskContext

        # what earlier tasks of this worker no longer use goes back to the system
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        encoder = word_encoder(path, remembered)
        end = END_ID.to_bytes(4, "little")
        next_id = next_step = TaskContext.get().partitionId() << 33
        docs: list[int] = []
        ids: list[bytes] = []
        held = 0

        def flush():
            nonlocal next_id, next_step
            windows = pack_lengths([len(b) // 4 for b in ids], context)
            step = steps(windows)
            rows = []
            for k, window in enumerate(windows):
                at, size = 0, sum(p[2] for p in window)
                for doc, start, n in window:
                    crc = zlib.crc32(memoryview(ids[doc])[4 * start : 4 * (start + n)])
                    rows.append((docs[doc], start, n, crc, len(ids[doc]) // 4, next_id + k, at, size, next_step + step[k]))
                    at += n
            next_id += len(windows)
            next_step += max(step, default=-1) + 1
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            types = [pa.int32() if n == "window_tokens" else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                ids.append(encoder.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= GROUP_TOKENS:
                    yield flush()
                    docs, ids, held = [], [], 0
        if docs:
            yield flush()

    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, context: int = CONTEXT, remembered: int = REMEMBERED) -> DataFrame:
    """One row for each piece of a document of (doc_id, text), with its place in a window.

    A document's tokens are its text's ids and an end id; a null or empty text has the end
    id alone. Other columns are ignored, repeated rows are packed as often as they occur, and
    an empty table gives an empty result. ``sequence_id`` depends on how the input is split.
    Workers remember the ids of at most ``remembered`` words: fewer take less memory and more time.
    """
    pack = _pack(vocabulary_path(vocabulary), context, remembered)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)
