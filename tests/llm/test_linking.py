import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import jaccard_join, queries, sketches, top_scores
from ledgerlens.llm.components import components


def word_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_force(docs):
    sets = {d: word_set(t) for d, t in docs}
    root = {d: d for d in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {(d, len(s), top(d)) for d, s in sets.items()}


def made_up_texts(rng):
    """Made-up texts: families of near copies, some linked only through others, plus odd rows."""
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(12, 90))]
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    common = " ".join(f"c{i}" for i in range(30))
    texts += [f"{common} {rng.random()} {rng.random()}" for _ in range(40)]
    return texts + [None, "", " \n\t", "one", "ONE", "one two three four", "a b c d e", "A B\tC d  e", "é É"]


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(5)
    docs = list(enumerate(made_up_texts(rng)))
    rng.shuffle(docs)
    df = spark.createDataFrame([(d, t, "k", 1) for d, t in docs], "doc_id long, text string, key string, n int").repartition(5)
    assert {tuple(r) for r in jaccard_join.similar_documents(df).collect()} == brute_force(docs)


def test_similar_documents_of_a_table(spark, data_dir):
    docs = queries.table(spark, f"{data_dir}/sf0.001", "documents")
    expected = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert {tuple(r) for r in jaccard_join.similar_documents(docs).collect()} == expected


def test_rows_with_null_and_repeated_ids(spark):
    texts = [(None, "a b c d e f g"), (None, "a b c d e f g"), (4, "one two three four five six"), (4, "one two three four five six"), (3, "x y z"), (None, "x y z"), (7, None), (None, "")]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = [tuple(r) for r in jaccard_join.similar_documents(df).collect()]
    expected = [(None, 3, None)] * 2 + [(4, 2, 4)] * 2 + [(3, 1, 3), (None, 1, 3), (7, 0, 7), (None, 0, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = [tuple(r) for r in corpus_pipeline.without_near_copies(spark, df, "").collect()]
    assert sorted(kept, key=str) == sorted([texts[i] for i in (0, 2, 4, 6, 7)], key=str)


def test_long_texts_on_both_sides_of_the_limit(spark):
    """Made-up texts of thousands of words, whose wide bitmaps differ in length."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(2100)]
    docs = [(0, base), (1, base[:1990]), (2, base[:1700]), (3, base[:1560]), (4, base[500:]), (5, base[:400]), (6, base[:600])]
    docs = [(d, " ".join(w)) for d, w in docs]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in jaccard_join.similar_documents(df).collect()} == brute_force(docs)


def test_prefixes_are_shuffled_in_shares():
    """Each share holds about as many entries, and together they are the whole prefixes."""
    texts = [" ".join(f"w{d * 1000 + i}" for i in range(404)) for d in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(texts)], ["doc_id", "text"])
    frequency = np.zeros(jaccard_join.FREQUENCY_BUCKETS, np.int64)
    shares = []
    for turn in range(jaccard_join.TURNS):
        found = pa.Table.from_batches(jaccard_join._prefixes(75, frequency, turn)([batch]))
        shares.append(set(zip(found["key"].to_pylist(), found["pos"].to_pylist())))
    whole = set.union(*shares)
    assert len(whole) == sum(map(len, shares)) == 20 * 101
    assert {pos for _, pos in whole} == set(range(101))
    assert max(map(len, shares)) < 0.6 * len(whole)


def test_pipeline_hands_few_texts_to_python_at_once(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(3000).selectExpr("id AS doc_id", "'a text' AS text").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    try:
        changed = corpus_pipeline.with_pseudonyms(spark, docs, "")
        assert [r.n for r in changed.mapInArrow(sizes, "n long").collect()] == [1000] * 3
        spark.conf.set(setting, 500)  # a smaller setting stays
        corpus_pipeline.with_pseudonyms(spark, docs, "")
        assert spark.conf.get(setting) == "500"
    finally:
        spark.conf.set(setting, before)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(empty).count() == 0
    assert sketches.edited_likeness(empty).count() == 0


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_components_of_a_chain(spark, edges_per_task):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30], "a long, b long").repartition(7)
    found = components(edges, edges_per_task)
    assert sorted(tuple(r) for r in found.collect()) == [(i, 0 if i <= 30 else 31) for i in range(61)]


def test_large_group_split_into_blocks(spark, monkeypatch):
    """Made-up edits of one text: some close to each other, many close to none."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    docs = []
    for d in range(150):
        edited = list(words)
        for _ in range(rng.randrange(7)):
            edited[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        docs.append((d, " ".join(edited)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert {tuple(r) for r in jaccard_join.similar_documents(df).collect()} == brute_force(docs)


def test_edited_likeness(spark):
    long_text = " ".join(f"w{i}" for i in range(2000))
    texts = {3: long_text, 5: "ü" * 9, 9: None, 12: long_text, 40: "a b c d e f g h"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in sketches.edited_likeness(df).collect()}
    ids = sorted(texts)
    for d, after in zip(ids, ids[1:] + ids[:1]):
        import hashlib

        text, other = texts[d] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        assert got[d].n_chars == len(text)
        assert got[d].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].fingerprint == got[12].fingerprint
    assert 0.6 < got[3].near_edited < 0.9 and got[3].near_next == 0


def test_merged_sketches_estimate_containment(spark):
    whole = " ".join(f"w{i}" for i in range(4000))
    part = " ".join(f"w{i}" for i in range(400))
    row = spark.createDataFrame([(whole, part)], "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    inside, alike = row.select(sketches.containment(b, a), sketches.likeness(a, b)).first()
    assert inside == 1.0 and 0.05 < alike < 0.15
    halves = [" ".join(f"w{i}" for i in r) for r in (range(2002), range(1998, 4000))]
    row = spark.createDataFrame([(whole, *halves, "w1 w2", "")], "a string, b string, c string, d string, e string")
    a, b, c, d, e = (sketches.sketch(F.col(x)) for x in "abcde")
    again, short, none = row.select(sketches.merged(b, c) == a, sketches.likeness(d, a), sketches.likeness(e, e)).first()
    assert again and short == 0 and none == 1


def test_likeness_of_whole_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = [r.text or "" for r in docs.orderBy("doc_id").select("text").collect()]
    errors = []
    for row, text, other in zip(sketches.edited_likeness(docs).orderBy("doc_id").collect(), texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        sets = []
        for t in (text, text[: len(text) - cut] + other[:cut]):
            words = re.sub("[A-Z]", lambda m: m[0].lower(), t).split()
            sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
        union = len(sets[0] | sets[1])
        errors.append(abs(row.near_edited - (len(sets[0] & sets[1]) / union if union else 1)))
    assert np.mean(errors) < 0.03 and np.mean(np.array(errors) > 0.2) < 0.005


def test_best_matches_equal_sorting(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]  # many ties
    odd = [(2000, None), (2050, [float("nan")] * 8), (2100, [1.0]), (2150, [None] * 8)]
    df = spark.createDataFrame([(a, b, 1) for a, b in rows + odd], "vec_id long, embedding array<float>, score int")
    ids = np.array([r[0] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % 50 == 0):
        order = [j for j in np.lexsort((ids, -(x @ x[i]))) if j != i][:5]
        expected |= {(ids[i], k + 1, ids[j], x[i] @ x[j]) for k, j in enumerate(order)}
    assert {tuple(r) for r in top_scores.best_matches(df).collect()} == expected


def test_best_matches_with_few_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_scores.best_matches(df).orderBy("rank").collect()] == [(0, 1, 1, 131072), (0, 2, 2, -65536)]
    assert top_scores.best_matches(df.limit(0)).count() == 0


def test_best_matches_of_a_table(spark, data_dir):
    table = queries.table(spark, f"{data_dir}/sf0.1", "embeddings")
    rows = table.select("vec_id", "embedding").orderBy("vec_id").collect()
    ids = np.array([r[0] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % 50 == 0):
        order = [j for j in np.lexsort((ids, -(x @ x[i]))) if j != i][:5]
        expected |= {(ids[i], k + 1, ids[j], x[i] @ x[j]) for k, j in enumerate(order)}
    assert {tuple(r) for r in top_scores.best_matches(table).collect()} == expected
