import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing, piece_scan, queries, token_matrices
from ledgerlens.llm.tokens import WordEncoder, vocabulary_path

# made-up texts with odd spacing, scripts and symbols
TEXTS = ["It's  a\ttest\n\nof 123 things", "", None, "naïve ÉCOLE 你好 👩‍💻", "don't<|endoftext|>stop", "a" * 300, "x y z\r\nq", " ", "é ▁"]


@pytest.fixture(scope="module")
def table(spark):
    long_text = " ".join(f"word{i}" for i in range(9000))
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, long_text])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(2)


def test_packed_pieces_cover_every_id_once(spark, table):
    rows = packing.pack_documents(table).collect()
    encoder = Tokenizer.from_file(vocabulary_path())
    for doc, text, _ in table.collect():
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    windows = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in windows.values())


def test_documents_go_to_the_smallest_tier_that_holds_them():
    sizes = [sum(p[2] for p in w) for w in packing.pack_lengths([300] * 2000)]
    assert max(sizes) == 512 and sizes.count(512) > 1000
    lengths = [3000] * 50 + [1500] * 50 + [700] * 100 + [400] * 200 + [90] * 300
    windows = packing.pack_lengths(lengths)
    assert sum(p[2] for w in windows for p in w) == sum(lengths)
    for w in windows[:-8]:  # the last ones take what remains
        longest = max(p[2] for p in w)
        assert sum(p[2] for p in w) == max(256, 1 << (longest - 1).bit_length())
    assert {4096, 2048, 1024, 512} <= {sum(p[2] for p in w) for w in windows}


def test_steps_hold_one_window_length():
    windows = packing.pack_lengths([5000, 100, 3000, 70, 4096, 1] * 40)
    step = packing.steps(windows, 4)
    sizes = {}
    for w, s in zip(windows, step):
        sizes.setdefault(s, []).append(sum(p[2] for p in w))
    assert all(len(set(v)) == 1 and len(v) <= 4 for v in sizes.values())


def test_matrices_give_documents_back(spark, table):
    encoder = Tokenizer.from_file(vocabulary_path())
    found = {}
    for r in token_matrices.token_matrices(table, row_tokens=512).collect():
        ids, places = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 512 and r.cu_seqlens[-1] == r.n_tokens
        for a, b, doc, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_starts):
            assert places[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    for doc, text, _ in table.collect():
        ids = sum((found[doc][k] for k in sorted(found[doc])), [])
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, token_matrices.END_ID]


def test_best_fit_takes_the_tightest_row():
    rows = token_matrices.best_fit([6, 5, 4, 3, 2, 25], 10)
    assert sorted(sum(p[2] for p in r) for r in rows) == [5, 10, 10, 10, 10]


def test_pieces_round_trip(spark, table):
    encoded = piece_scan.encode_pieces(table, chunk=700, block=5)
    assert encoded.where("part > 0").count() > 10
    back = dict(piece_scan.decode_pieces(encoded).collect())
    assert back == {doc: (text or "").replace("▁", " ") for doc, text, _ in table.collect()}


def test_long_rows_with_null_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(300))
    df = spark.createDataFrame([(None, text), (None, text + " end"), (5, text), (5, text)], "doc_id long, text string")
    rows = piece_scan.encode_pieces(df, chunk=700).collect()
    whole = {d: sum(r.n_tokens for r in piece_scan.encode_pieces(df.where("doc_id is null" if d is None else "doc_id = 5").limit(1), chunk=10**6).collect()) for d in (None, 5)}
    parts = -(-(len(text) + 1) // 700)
    assert len([r for r in rows if r.doc_id == 5]) == 2 * parts
    assert sum(r.n_tokens for r in rows if r.doc_id == 5) == 2 * whole[5]
    assert sum(r.n_tokens for r in rows if r.doc_id is None) == 2 * whole[None] + 1


def test_chunks_reach_the_best_score(spark):
    pieces = piece_scan.Pieces(piece_scan.model_path())
    for text in ("internationalization" * 30, "the cat sat on the mat " * 20, "ab" * 200 + " x" * 50):
        marked = piece_scan._marked(text)
        best = pieces.total(marked)
        for size in (17, 40, 133):
            chunks = [(marked[i : i + size], marked[i + size : i + size + 64]) for i in range(0, len(marked), size)]
            matrices = [pieces.transfer(*c) for c in chunks]
            total = matrices[0]
            for m in matrices[1:]:
                total = piece_scan.compose(total, m)
            assert total[0, 0] == pytest.approx(best)
            cuts = piece_scan.crossings(matrices)
            spans = [(c + a)[i : len(c) + j] for (c, a), i, j in zip(chunks, cuts, cuts[1:])]
            assert "".join(spans) == marked
            assert sum(pieces.total(s) for s in spans) == pytest.approx(best)
            assert b"".join(map(pieces.encode, spans)) == pieces.encode(marked)


def test_best_segmentation_of_all(spark):
    """Made-up short words against every way to cut them."""
    from itertools import combinations

    pieces = piece_scan.Pieces(piece_scan.model_path())
    for word in ("▁unhappy", "▁ab你x", "▁▁tokens", "▁éclair"):
        ways = [[0, *cut, len(word)] for n in range(len(word)) for cut in combinations(range(1, len(word)), n)]
        assert pieces.total(word) == pytest.approx(max(sum(pieces.step(word, a, b) for a, b in zip(w, w[1:])) for w in ways))


def test_whole_tables_and_empty_ones(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    docs = queries.table(spark, odd, "documents")
    assert packing.pack_documents(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    for make in (packing.pack_documents, token_matrices.token_matrices, piece_scan.encode_pieces):
        assert make(docs.limit(0)).count() == 0


def test_an_encoder_remembers_a_bounded_number_of_words():
    # made-up words: two in every text, the others in one
    texts = [f"the price word{i} other{i}" for i in range(200)]
    small, whole = WordEncoder(vocabulary_path(), 20), Tokenizer.from_file(vocabulary_path())
    for text in texts:
        assert np.frombuffer(small.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(small.known) <= 20 and {b"the", b"price"} <= small.known.keys()
