"""SentencePiece encoding by the best-scoring segmentation, parallel within giant documents.

A segmentation's score is the sum of its pieces' scores, so the best one is a path in the
max-plus algebra. Documents above a size are cut into chunks anywhere. A piece may cross a
cut by a few characters; a chunk's transfer matrix holds the best score for every number of
characters already consumed at its start and overrun at its end. Matrices multiply
associatively, so the best crossing at every cut follows from small matrices alone, and
then each chunk finds its own pieces independently.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk; longer documents are cut.
CHUNK = 32_768
#: Chunks whose matrices one task joins.
BLOCK = 256
#: Parts a worker remembers.
REMEMBERED = 500_000
SPACE = "▁"
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = -math.inf


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Pieces:
    """A vocabulary with additive scores.

    A unigram model's own log probabilities are used. A merge model stores ranks instead;
    a piece of rank r then scores -ln(r + 2), as word frequencies fall with their rank.
    Characters outside the vocabulary are spelled in byte pieces, each worse than any piece.
    """

    def __init__(self, path: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        raw = {i: sp.get_score(i) for i in plain}
        ranks = all(s <= 0 and s == int(s) for s in raw.values())
        self.score = {sp.id_to_piece(i): (-math.log(2 - s) if ranks else s) for i, s in raw.items()}
        self.id = {sp.id_to_piece(i): i for i in plain}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.text = {i: p.encode() for p, i in self.id.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.worst = min(self.score.values()) - 10.0
        self.longest = max(map(len, self.id))
        # no piece goes on past a space, so every new run of spaces starts a piece
        self.parted = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.id)
        self.unknown = sp.unk_id()
        # every beginning of a piece, so that a search can stop where no piece goes on
        self.begins = {p[:n]: NONE for p in self.id for n in range(1, len(p))} | self.score
        self.ids: dict[str, bytes] = {}
        self.scores: dict[str, float] = {}

    def step(self, text: str, a: int, b: int) -> float:
        """Score of the piece text[a:b]; a single unknown character counts by its bytes."""
        found = self.score.get(text[a:b])
        if found is not None:
            return found
        return self.worst * len(text[a].encode("utf-8", "surrogatepass")) if b == a + 1 else NONE

    def _best(self, text: str) -> tuple[float, bytes]:
        n, longest, begins = len(text), self.longest, self.begins.get
        best, back = [0.0] + [NONE] * n, [0] * (n + 1)
        for a in range(n):
            so_far = best[a]
            for b in range(a + 1, min(n, a + longest) + 1):
                score = begins(text[a:b])
                if b == a + 1 and (score is None or score == NONE):
                    unknown = so_far + self.step(text, a, b)
                    if unknown > best[b]:
                        best[b], back[b] = unknown, a
                if score is None:
                    break
                if so_far + score > best[b]:
                    best[b], back[b] = so_far + score, a
        ids, at = array("i"), n
        while at:
            piece = text[back[at] : at]
            i = self.id.get(piece)
            ids.extend([i] if i is not None else [self.bytes.get(x, self.unknown) for x in reversed(piece.encode("utf-8", "surrogatepass"))])
            at = back[at]
        ids.reverse()
        return best[n], ids.tobytes()

    def _found(self, text: str, known: dict, which: int) -> list:
        """Scores or ids of the parts that no piece crosses.

        The first parts that a worker meets are remembered; these include all frequent ones.
        """
        parts = _PART.findall(text) if self.parted else [text] if text else []
        try:
            return [known[p] for p in parts]
        except KeyError:
            new = {p: self._best(p)[which] for p in set(parts).difference(known)}
        if len(known) < REMEMBERED:
            known.update(new)
            return [known[p] for p in parts]
        return [new[p] if p in new else known[p] for p in parts]

    def encode(self, text: str) -> bytes:
        """Ids of a text whose spaces are already marked."""
        return b"".join(self._found(text, self.ids, 1))

    def total(self, text: str) -> float:
        """The best score of such a text."""
        return sum(self._found(text, self.scores, 0))

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best score from each number of consumed characters to each number of overrun ones."""
        size, n, text = self.longest, len(chunk), chunk + ahead
        out = np.full((size, size), NONE)
        parts = [m.start() for m in re.finditer(f"(?<!{SPACE}){SPACE}", chunk) if m.start() >= size] if self.parted else []
        middle = self.total(chunk[parts[0] : parts[-1]]) if parts else 0.0
        tail = self._ends(text, parts[-1], n) if parts else None
        for i in range(min(size, n + 1)):
            if parts:
                out[i] = self.total(chunk[i : parts[0]]) + middle + tail
            else:
                out[i] = self._ends(text, i, n)
        return out

    def _ends(self, text: str, start: int, n: int) -> np.ndarray:
        """Best scores from ``start`` to each end at or after ``n`` whose last piece begins before ``n``."""
        best = {start: 0.0}
        ends = np.full(self.longest, NONE)
        if start == n:
            ends[0] = 0.0
        for a in range(start, n):
            if a in best:
                for b in range(a + 1, min(len(text), a + self.longest) + 1):
                    s = best[a] + self.step(text, a, b)
                    if s > NONE and b < n:
                        best[b] = max(s, best.get(b, NONE))
                    elif s > NONE:
                        ends[b - n] = max(s, ends[b - n])
        return ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; a literal space mark comes back as a space."""
        data = b"".join([self.text[i] for i in ids.tolist()])
        return data.decode("utf-8", "surrogatepass").replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """The worker's vocabulary; what it remembers lasts from task to task."""
    return Pieces(path)


def compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: best scores over two neighbouring spans."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def crossings(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[int]:
    """Characters already consumed at the start of each span on the best path, and at the end.

    The first span is entered with ``enter`` characters consumed, the last overrun by ``leave``.
    """
    after = [None] * len(matrices)  # products of all later spans, applied to the end
    end = np.full(matrices[0].shape[0], NONE)
    end[leave] = 0.0
    for k in range(len(matrices) - 1, -1, -1):
        after[k] = end
        end = (matrices[k] + end[None, :]).max(1)
    at, out = enter, [enter]
    for m, rest in zip(matrices, after):
        at = int(np.argmax(m[at] + rest))
        out.append(at)
    return out


def _marked(text: str | None) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def encode_pieces(docs: DataFrame, model: str | None = None, chunk: int = CHUNK, block: int = BLOCK) -> DataFrame:
    """(doc_id, part, n_tokens, ids) of every document of (doc_id, text), ``ids`` as 32-bit integers.

    Documents up to ``chunk`` characters are one part; longer ones have a part for each chunk,
    in order. Null and empty texts have one part without ids. Each row is encoded by itself,
    also where ``doc_id`` is null or repeated; other columns are ignored. Decoding a document's
    ids gives its text (see :func:`decode_pieces`, which needs unique ids).
    """
    path = model_path(model)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def encoded(rows, pieces: Pieces) -> pa.RecordBatch:
        ids = [pieces.encode(t) for _, _, t in rows]
        flat = np.frombuffer(b"".join(ids), "<i4")
        ends = np.cumsum([0, *[len(x) // 4 for x in ids]])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()), pa.array(np.diff(ends), pa.int64()), lists], ["doc_id", "part", "n_tokens", "ids"])

    def short(batches):
        pieces = pieces_of(path)
        for batch in batches:
            yield encoded([(d, 0, _marked(t.as_py())) for d, t in zip(batch.column(0).to_pylist(), batch.column(1))], pieces)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(path)
        for batch in batches:
            batch["matrix"] = [pieces.transfer(c, a).tobytes() for c, a in zip(batch["chunk"], batch["ahead"])]
            yield batch[["row", "part", "matrix"]]

    def loaded(spans: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(m).reshape(int((len(m) / 8) ** 0.5), -1) for m in spans["matrix"]]

    def joined(spans: pd.DataFrame) -> pd.DataFrame:
        spans = spans.sort_values("part")
        return spans.head(1)[["row", "block"]].assign(matrix=[reduce(compose, loaded(spans)).tobytes()])

    def bordered(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        cuts = crossings(loaded(blocks))
        return pd.DataFrame({"row": blocks["row"], "block": blocks["block"], "enter": cuts[:-1], "leave": cuts[1:]})

    def crossed(spans: pd.DataFrame) -> pd.DataFrame:
        spans = spans.sort_values("part")
        cuts = crossings(loaded(spans), spans["enter"].iloc[0], spans["leave"].iloc[0])
        return pd.DataFrame({"row": spans["row"], "part": spans["part"], "skip": cuts[:-1], "over": cuts[1:]})

    def placed(batches):
        pieces = pieces_of(path)
        for batch in batches:
            rows = [(r["doc_id"], r["part"], (r["chunk"] + r["ahead"])[r["skip"] : len(r["chunk"]) + r["over"]]) for r in batch.to_pylist()]
            yield encoded(rows, pieces)

    schema = "doc_id long, part int, n_tokens long, ids array<int>"
    long_text = F.length("text") >= chunk
    small = docs.where(~F.coalesce(long_text, F.lit(False))).mapInArrow(short, schema)
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    giant = docs.where(long_text).withColumn("marked", marked).withColumn("row", F.monotonically_increasing_id())
    parts = giant.select("row", "doc_id", "marked", F.explode(F.sequence(F.lit(0), F.floor((F.length("marked") - 1) / chunk).cast("int"))).alias("part"))
    start = F.col("part") * chunk + 1
    parts = freeze(parts.select("row", "doc_id", "part", F.substring("marked", start, F.lit(chunk)).alias("chunk"), F.substring("marked", start + chunk, F.lit(64)).alias("ahead")))
    states = parts.repartition("row", "part").mapInPandas(measured, "row long, part int, matrix binary")
    states = freeze(states.withColumn("block", F.floor(F.col("part") / block)))
    # matrices are joined block by block; the best way through the blocks then opens each of them
    blocks = states.groupBy("row", "block").applyInPandas(joined, "row long, block long, matrix binary")
    borders = blocks.groupBy("row").applyInPandas(bordered, "row long, block long, enter int, leave int")
    cuts = states.join(borders, ["row", "block"]).groupBy("row", "block").applyInPandas(crossed, "row long, part int, skip int, over int")
    return small.union(parts.join(cuts, ["row", "part"]).mapInArrow(placed, schema))


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, text) again from the parts of :func:`encode_pieces`."""
    path = model_path(model)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = pieces_of(path)
        for ids in batches:
            yield pd.Series([pieces.decode(np.asarray(i)) for i in ids], dtype=object)

    whole = encoded.groupBy("doc_id").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids"))
    return whole.select("doc_id", text("ids").alias("text"))
