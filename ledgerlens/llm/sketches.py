"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Unlike a fixed number of minima, such a sketch grows with its document. Sketches of parts
merge by union, and the share of one sketch found in another estimates containment even
when one text is far longer. Short texts keep a larger fraction, so that they are not
judged by a handful of hashes; two sketches are compared below the smaller of their
thresholds, where both hold every hash. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.runtime import shuffle_partitions

WORDS = 5
#: One in so many shingle hashes of a long text is kept.
KEEP_ONE_IN = 8
#: Texts of up to so many shingles keep all hashes, up to twice as many every other one, and so on.
WHOLE = 128
HASH_RANGE = 1 << 32


def sketch(text: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The text's five-word shingles as (``upto``, ``hashes``): sorted distinct hashes not above the threshold ``upto``.

    A text of fewer than five words is one shingle. If no hash of a repetitive text is below the
    threshold, the smallest one is kept. No words: no hashes.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def hashes(ws: Column) -> Column:
        many = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(ws) - (WORDS - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(ws, i, F.lit(WORDS))).bitwiseAND(F.lit(HASH_RANGE - 1)),
        )
        return F.when(F.size(ws) > 0, many).otherwise(F.array().cast("array<bigint>"))

    def threshold(shingles: Column) -> Column:
        upto, one_in = F.lit(HASH_RANGE // keep_one_in - 1), keep_one_in
        while one_in > 1:
            one_in //= 2
            upto = F.when(shingles <= WHOLE * one_in, F.lit(HASH_RANGE // one_in - 1)).otherwise(upto)
        return upto

    def below(all_hashes: Column, upto: Column) -> Column:
        low = F.filter(all_hashes, lambda h: h <= upto)
        least = F.slice(F.array(F.array_min(all_hashes)), F.lit(1), F.least(F.size(all_hashes), F.lit(1)))
        hashes = F.array_sort(F.array_distinct(F.when(F.size(low) > 0, low).otherwise(least)))
        return F.struct(upto.alias("upto"), hashes.alias("hashes"))

    def kept(all_hashes: Column) -> Column:
        return F.element_at(F.transform(F.array(threshold(F.size(all_hashes))), lambda upto: below(all_hashes, upto)), 1)

    # one-element transforms name a value, so that it is computed once
    return F.element_at(F.transform(F.array(words), lambda ws: F.element_at(F.transform(F.array(hashes(ws)), kept), 1)), 1)


def fingerprint(kept: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for the threshold and for each hash."""
    values = F.concat(F.array(kept["upto"]), kept["hashes"])
    return F.array_join(F.transform(values, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    """The hashes of both sketches below the smaller threshold."""
    upto = F.least(a["upto"], b["upto"])
    return F.filter(a["hashes"], lambda h: h <= upto), F.filter(b["hashes"], lambda h: h <= upto)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together, from their sketches."""
    return F.struct(F.least(a["upto"], b["upto"]).alias("upto"), F.array_sort(F.array_union(*_comparable(a, b))).alias("hashes"))


def _shared(x: Column, y: Column) -> Column:
    both = F.size(F.array_intersect(x, y))
    return both / F.nullif(F.size(x) + F.size(y) - both, F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts; two texts without words are alike."""
    return F.coalesce(_shared(*_comparable(a, b)), _shared(a["hashes"], b["hashes"]), F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has.

    It is 1 for a first text without words, and null if that has no hash below the second's threshold.
    """
    x, y = _comparable(a, b)
    return F.when(F.size(a["hashes"]) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / F.nullif(F.size(x), F.lit(0)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key`` (after the last: the first).

    Rows are dealt to ranges between actual keys; each range also gets a copy of the row that
    opens the next one, so one shuffle is enough. ``key`` must be unique and not null.
    """
    ranges = max(2, shuffle_partitions(docs.sparkSession))
    cuts = docs.agg(F.min(key), F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10_000)).first()
    if cuts[0] is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    starts = sorted({cuts[0], *cuts[1]})
    wide = max(1, int(len(starts) ** 0.5))
    # two short lists in a row are searched instead of one long one
    blocks = [starts[i : i + wide] for i in range(0, len(starts), wide)]
    heads = F.array(*[F.lit(b[0]) for b in blocks])
    inner = F.array(*[F.array(*[F.lit(x) for x in b]) for b in blocks])
    block = F.size(F.filter(heads, lambda x: x <= F.col(key)))
    inside = F.filter(F.element_at(inner, block), lambda x: x <= F.col(key))
    own = (block - 1) * wide + F.size(inside) - 1
    opens = F.element_at(inside, -1) == F.col(key)
    previous = F.pmod(own - 1 + len(starts), F.lit(len(starts)))
    dealt = docs.withColumn(
        "_place",
        F.explode(
            F.when(opens, F.array(F.struct(own.alias("part"), F.lit(0).alias("copy")), F.struct(previous.alias("part"), F.lit(1).alias("copy"))))
            .otherwise(F.array(F.struct(own.alias("part"), F.lit(0).alias("copy"))))
        ),
    )
    order = Window.partitionBy("_place.part").orderBy("_place.copy", key)
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("_place.copy = 0").drop("_place")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts of (doc_id, text), and how they react to an edit.

    The edit replaces the last quarter of a text's characters by the opening of the next
    document. Null texts count as empty; further columns are ignored; doc_id is unique.
    """
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    base = base.withColumn("kept", sketch(F.col("text")))
    both = with_next(base, "doc_id", ["text", "kept"])
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - changed), F.substring(F.col("next_text"), F.lit(1), changed))
    both = both.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "kept", "next_kept")
    both = both.withColumn("edited_kept", sketch(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("kept")).alias("fingerprint"),
        fingerprint(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )
