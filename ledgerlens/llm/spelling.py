"""Spelling variants: words that differ by one character, and the form each of them stands for.

A word marked with a terminator has one rotation for each of its characters. Rotated so that
the edited character comes last, two words that differ by one replaced character agree in all
but that last character, and a word with a character too many begins with a whole rotation of
the other. So all near words lie together once the rotations are sorted by what precedes their
last character, and one scan finds every pair once. Such a group has one member for each letter
of the alphabet at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze

#: Latin letters, accented ones included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
END = "$"
#: Distinct words that a task counts before it passes them on.
COUNTED = 1_000_000
#: Longer words are compared by halves: their rotations would take the square of their length.
LONG = 64


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts, A-Z counted as a-z."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or "").translate(LOWER)))
                if len(counts) > COUNTED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(batches):
    """(start, last, n): each rotation as a whole, and parted before its last character."""
    for batch in batches:
        starts, lasts, counts = [], [], []
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for i in range(len(word) + 1):
                rotation = word[i:] + END + word[:i]
                starts += (rotation, rotation[:-1]) if i else (rotation,)
                lasts += ("", rotation[-1]) if i else ("",)
                counts += (n, n) if i else (n,)
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.string()), pa.array(lasts, pa.string()), pa.array(counts, pa.int64())], ["start", "last", "n"])


def _neighbours(start: str, members: list[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words here, the largest count among them, the first such word) for one group.

    Of equal letters in a row, only the last counts as the one too many, so that a pair is met once.
    """
    after, before = start.split(END)
    named = [(last, -n, before + last + after) for last, n in members]
    for last, _, word in named:
        near = [(n, w) for other, n, w in named if other != last and (last and other or (last or other) != start[0])]
        if near:
            n, form = min(near)
            yield word, len(near), -n, form


def _in_company(batches) -> Iterator[tuple[str, str, int]]:
    """Sorted rows whose start is also a neighbour's; the ends of a batch may have one in the next."""
    for batch in batches:
        start = batch.column(0)
        same = pc.equal(start[1:], start[:-1]).to_numpy(zero_copy_only=False)
        keep = np.ones(batch.num_rows, bool)
        keep[1:-1] = same[:-1] | same[1:]
        yield from zip(*[c.filter(pa.array(keep)).to_pylist() for c in batch.columns])


def _scan(batches):
    def made(found) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "near", "form_n", "form"])

    found: list[tuple[str, int, int, str]] = []
    for start, rows in groupby(_in_company(batches), itemgetter(0)):
        found += _neighbours(start, [row[1:] for row in rows])
        if len(found) > 50_000:
            yield made(found)
            found = []
    yield made(found)


def _near_long_words(words: DataFrame) -> DataFrame:
    """Near pairs with a word over ``LONG`` characters: one edit leaves the first or the last half as it was."""
    size = F.length("word")
    sized = words.where(size >= LONG).select("word", "n", F.explode(F.array(size, size + 1)).alias("longest")).where(F.col("longest") > LONG)
    halves = F.array(F.md5(F.expr("left(word, longest div 2)")), F.md5(F.expr("right(word, longest - longest div 2)")))
    keyed = sized.select("word", "n", "longest", F.posexplode(halves).alias("side", "half"))
    other = keyed.select("longest", "side", "half", F.col("word").alias("form"), F.col("n").alias("form_n"))
    pairs = keyed.join(other, ["longest", "side", "half"]).where("word <> form AND levenshtein(word, form, 1) = 1")
    return pairs.select("word", F.lit(1).cast("long").alias("near"), "form_n", "form").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for the words of (word, n) that others are near to.

    Near words differ by one inserted, deleted or replaced character. ``form`` is the most
    frequent of them, and the first in code-point order among equals. Words are unique.
    """
    rotations = words.where(F.length("word") <= LONG).select("word", "n").mapInArrow(_rotations, "start string, last string, n long")
    found = rotations.repartition("start").sortWithinPartitions("start").mapInArrow(_scan, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    every = found.union(_near_long_words(words)).groupBy("word").agg(F.sum("near").alias("n_near"), best)
    return every.select("word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of (word, form) lead. Each pass doubles the steps taken."""
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = freeze(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        roots = moved.select("word", "root")
        if moved.where("beyond IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of all texts.

    Words have at least ``least_length`` characters and ``least_count`` occurrences (``n``);
    ``n_near`` counts the words that differ by one character. ``form`` is the most frequent of
    these if it occurs at least ``ratio`` times as often, else null, and ``root`` the last word
    reached over forms. Null and empty texts have no words, repeated rows count as often as they
    occur, other columns than ``text`` are ignored, and an empty table gives no rows.
    """
    counted = word_counts(docs)
    words = freeze(counted.where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    chosen = F.col("form_n") >= ratio * F.col("n")
    near = words.join(near_words(words), "word", "left").withColumn("form", F.when(chosen, F.col("form")))
    near = freeze(near.withColumn("form_n", F.when(chosen, F.col("form_n"))))
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
