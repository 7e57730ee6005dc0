"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model learns a small vector for each, so that pairs of
terms (an insult and the mention of a group) count for more than their separate weights.
Marked terms, which point to toxic texts by themselves, are whole words and word openings;
openings catch unseen forms of a known stem. A marked word counts as present or absent, a
marked opening by its share of the text's words. All other words of the training texts are
hashed to a fixed number of slots, as words that are harmless alone may be toxic together;
they share a length of one in each text, so long texts do not drown the marked terms.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze

HASH_BITS = 22
OPENINGS = (4, 5, 6)
#: Labelled texts used for fitting, at most (those with the smallest hash of their id).
TRAINING_ROWS = 20_000
#: Slots of the words that are no marked terms.
SLOTS = 1 << 13
#: Marked terms, at most, and their least log-likelihood ratio.
TERMS, EVIDENCE = 512, 18.0
THRESHOLD = 0.3
REMEMBERED = 300_000
_WORD = re.compile(r"[^\W\d_]+")


def _hashed(word: str) -> list[int]:
    """The term of a whole word (even) and those of its openings (odd)."""
    out = [zlib.crc32(word.encode()) >> (32 - HASH_BITS) << 1]
    return out + [zlib.crc32(b"^" + word[:n].encode()) >> (32 - HASH_BITS) << 1 | 1 for n in OPENINGS if len(word) > n]


def _values(words: Counter, terms_of) -> dict[int, float]:
    """Values of the terms of a text: 1 for a word, a scaled share of all words for an opening."""
    total = sum(words.values())
    out: dict[int, float] = {}
    for word, n in words.items():
        for term in terms_of(word):
            out[term] = out.get(term, 0.0) + (50.0 * n / total if term & 1 else 1.0)
    return {t: min(1.0, v) for t, v in out.items()}


def _slot(word_term: int) -> int:
    return (word_term >> 1) % SLOTS


def _training_terms(batches):
    for batch in batches:
        rows = []
        for text in batch.column(1):
            values = _values(Counter(_WORD.findall((text.as_py() or "").lower())), _hashed)
            rows.append((list(values), list(values.values())))
        terms, values = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(terms, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["toxic", "terms", "vals"]
        )


class ToxicityModel:
    """A fitted machine: marked terms, bias, weights and pair vectors; scores any table of texts.

    Weights and vectors are those of the marked terms, then those of the slots.
    """

    def __init__(self, terms: dict[int, int], bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.terms, self.bias, self.weights, self.vectors = terms, bias, weights, vectors
        #: Scores from here on mean a toxic text.
        self.threshold = THRESHOLD

    def score_text(self, text: str | None, memory: dict[str, tuple[int, ...]]) -> float:
        if not len(self.weights):
            return float(1 / (1 + np.exp(-self.bias)))
        first = len(self.terms)

        def known(word: str) -> tuple[int, ...]:
            """The word's marked terms, and the place of its slot as a negative number."""
            found = memory.get(word)
            if found is None:
                whole, *openings = _hashed(word)
                found = tuple(t for t in openings if t in self.terms)
                found = memory[word] = (whole if whole in self.terms else -first - _slot(whole) - 1, *found)
            return found

        words = Counter(_WORD.findall((text or "").lower()))
        terms = {w: known(w) for w in words}
        if len(memory) > REMEMBERED:
            memory.clear()
        slots = {-t[0] - 1 for t in terms.values() if t[0] < 0}
        marked = {w: t if t[0] >= 0 else t[1:] for w, t in terms.items() if t[0] >= 0 or len(t) > 1}
        values = _values(words, lambda w: marked.get(w, ()))
        total = self.bias
        if words:
            at = [self.terms[t] for t in values] + list(slots)
            x = np.full(len(at), len(slots) ** -0.5 if slots else 0.0)
            x[: len(values)] = list(values.values())
            v = self.vectors[at] * x[:, None]
            total += float(self.weights[at] @ x + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum()))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1; null and empty texts get that of a text without known terms."""

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memory: dict[str, tuple[int, ...]] = {}
            for texts in batches:
                yield pd.Series([self.score_text(t, memory) for t in texts], dtype="float64")

        return docs.withColumn(name, scored(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents that are never used for fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents of (doc_id, text) and (doc_id, toxic) outside the held-out quarter.

    Rows without a label or text are left out and equal texts count once. Without both
    classes among the labels the model gives every text the share of toxic labels, and its
    threshold is out of reach: nothing is known that tells toxic texts apart.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # at most TRAINING_ROWS ids are broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").dropDuplicates(["text"])
    rows = freeze(texts.select("toxic", "text").mapInArrow(_training_terms, "toxic int, terms array<int>, vals array<float>"))
    size = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad or not good:
        share = (bad + 0.5) / (bad + good + 1.0)
        model = ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, 1)))
        model.threshold = float("inf")
        return model
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("b"), F.count("*").alias("n"))
    share = bad / (bad + good)
    evidence = F.expr(f"2 * (b * ln(b / (n * {share}D)) + if(n > b, (n - b) * ln((n - b) / (n * {1 - share}D)), 0D))")
    best = counts.where(f"b >= 3 and b > n * {share}D").withColumn("g", evidence).where(F.col("g") >= EVIDENCE)
    terms = {r.term: i for i, r in enumerate(best.orderBy(F.desc("g"), "term").limit(TERMS).collect())}
    first, width = len(terms), len(terms) + SLOTS

    @F.udf(VectorUDT())
    def vector(found, values):
        slots = sorted({first + _slot(t) for t in found if not t & 1 and t not in terms})
        marked = sorted((terms[t], float(v)) for t, v in zip(found, values) if t in terms)
        return Vectors.sparse(width, marked + [(s, len(slots) ** -0.5) for s in slots])

    data = freeze(rows.select(F.col("toxic").cast("double").alias("label"), vector("terms", "vals").alias("features")).repartition(4))
    machine = FMClassifier(factorSize=4, maxIter=120, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=7, tol=1e-5).fit(data)
    weights, vectors = machine.linear.toArray().copy(), machine.factors.toArray().copy()
    # slots without a training word still hold their random start
    used = rows.select(F.explode("terms").alias("term")).where("term % 2 = 0").select(F.expr(f"shiftright(term, 1) % {SLOTS}").alias("slot"))
    unused = np.ones(width, bool)
    unused[:first] = False
    unused[[first + r.slot for r in used.distinct().collect()]] = False  # at most SLOTS rows
    weights[unused], vectors[unused] = 0.0, 0.0
    return ToxicityModel(terms, float(machine.intercept), weights, vectors)
