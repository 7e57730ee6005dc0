"""Fill-in-the-middle samples: a document's middle moves to its end, behind sentinels.

A document is a piece table: a row of descriptors, each naming a span of an immutable
buffer. Cutting a document splits descriptors, a sample is a permutation of its parts with
sentinels in between, and the inverse permutation gives the document back. No text is copied
until a sample is written out, and digests read one span after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = range(3)
#: What stands before each part of a sample.
SENTINELS = {PREFIX: "<P>", SUFFIX: "<S>", MIDDLE: "<M>"}
#: The order of the parts in each form of sample; a plain one is the document itself.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Characters of a span that a digest reads at once.
READ = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """Text as spans (buffer, start, end) of strings that never change."""

    spans: tuple[tuple[str, int, int], ...]

    @classmethod
    def of(cls, text: str) -> Pieces:
        return cls(((text, 0, len(text)),))

    def __add__(self, other: Pieces) -> Pieces:
        return Pieces(self.spans + other.spans)

    def __len__(self) -> int:
        return sum(end - start for _, start, end in self.spans)

    def cut(self, at: int) -> tuple[Pieces, Pieces]:
        """The text before and after character ``at``; the span that holds it is split."""
        left, right = [], []
        for text, start, end in self.spans:
            middle = min(max(start + at, start), end)
            left.append((text, start, middle))
            right.append((text, middle, end))
            at -= end - start
        return Pieces(tuple(s for s in left if s[1] < s[2])), Pieces(tuple(s for s in right if s[1] < s[2]))

    def read(self) -> Iterator[str]:
        for text, start, end in self.spans:
            for at in range(start, end, READ):
                yield text[at : min(at + READ, end)]

    def text(self) -> str:
        return "".join(self.read())

    def sha256(self) -> str:
        digest = sha256()
        for part in self.read():
            digest.update(part.encode("utf-8", "surrogatepass"))
        return digest.hexdigest()


def arranged(parts: tuple[Pieces, Pieces, Pieces], form: str) -> Pieces:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    out = Pieces(())
    for part in ORDERS[form]:
        out += Pieces.of(SENTINELS[part]) + parts[part]
    return out


def restored(sample: str, form: str) -> Pieces:
    """The document of a written sample, as spans of the sample."""
    if form == "plain":
        return Pieces.of(sample)
    starts = [sample.index(SENTINELS[part]) for part in ORDERS[form]]
    spans = {
        part: (sample, start + len(SENTINELS[part]), end)
        for part, start, end in zip(ORDERS[form], starts, [*starts[1:], len(sample)])
    }
    return Pieces((spans[PREFIX], spans[MIDDLE], spans[SUFFIX]))


def _line_ends(text: str) -> list[int]:
    """Where each line ends, its line break included; a last line may have none."""
    ends = [m.end() for m in re.finditer("\n", text)]
    return ends if text.endswith("\n") or not text else [*ends, len(text)]


def sample(text: str, draws: tuple[int, int, int, int], share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, Pieces]:
    """(lines, form, characters of the prefix, of the middle, sample) for four random numbers.

    The first two choose the lines where the prefix and the middle end, the third whether the
    text is rearranged, the fourth the form.
    """
    ends = [0, *_line_ends(text)]
    n, whole = len(ends) - 1, Pieces.of(text)
    if not text or any(s in text for s in SENTINELS.values()) or draws[2] % 100 >= share:
        return n, "plain", None, None, whole
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    prefix, rest = whole.cut(ends[first])
    middle, suffix = rest.cut(ends[second] - ends[first])
    return n, form, len(prefix), len(middle), arranged((prefix, middle, suffix), form)


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256), a row per document.

    ``share`` percent of the documents of (doc_id, text) are rearranged, ``suffix_first`` percent
    of those with the suffix in front (form ``spm``, else ``psm``). Cuts lie between the ``n``
    lines of a text and depend only on ``seed`` and ``doc_id``: repeated rows give equal samples.
    Null and empty texts, and texts that hold a sentinel, stay as they are (form ``plain``, the
    numbers of characters null). A null doc_id counts as an empty one. Other columns are ignored;
    an empty table gives no rows.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # samples are as long as their documents
                rows = []
                for doc, text in zip(batch.column(0)[at : at + 256].to_pylist(), batch.column(1)[at : at + 256]):
                    drawn = sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
                    draws = tuple(int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
                    *described, pieces = sample(text.as_py() or "", draws, share, suffix_first)
                    rows.append((doc, *described, pieces.text(), pieces.sha256()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def restored_text(output: str, form: str) -> Column:
    """The document's text from the columns that hold its sample and the sample's form."""

    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restored(o, f).text() for o, f in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(restore, "string")(output, form)
