import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import fill_in_middle as fim
from ledgerlens.llm import reply_trees, spelling

# made-up texts: odd line ends, sentinels, wide characters
TEXTS = ["a\nb\nc\nd", "one line", "\n\n\n", "", None, "holds <M> itself\nx", "tail\n", "é👩‍💻\n" * 50, "x\r\ny<P\n<S"]


def by_hand(doc, text, seed=7, share=100, suffix_first=50):
    text = text or ""
    h = sha256(f"{seed}:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= share:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("share", [100, 40])
def test_samples_follow_the_draws_and_give_texts_back(spark, share):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(90)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fim.fill_in_middle(df, share=share).withColumn("back", fim.restored_text("output", "form")).collect()
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text = TEXTS[r.doc_id % len(TEXTS)]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, text, share=share)
        assert r.back == (text or "")
        assert r.output_sha256 == sha256(r.output.encode()).hexdigest()


def test_pieces_are_cut_anywhere():
    pieces = fim.Pieces.of("hello ") + fim.Pieces.of("") + fim.Pieces.of("wide world")
    for at in range(len(pieces) + 1):
        left, right = pieces.cut(at)
        assert (left.text(), right.text()) == ("hello wide world"[:at], "hello wide world"[at:])


def test_samples_of_no_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    first, second = fim.fill_in_middle(df).collect()
    assert first == second and first.doc_id is None
    assert fim.fill_in_middle(df.limit(0)).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(words, ratio=2):
    out = {}
    for w, n in words.items():
        close = sorted((-m, v) for v, m in words.items() if near(w, v))
        form = close[0][1] if close and -close[0][0] >= ratio * n else None
        out[w] = (form, n, len(close), words[form] if form else None)
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_variants_equal_comparing_all_words(spark):
    long = "ab" * 40
    counts = {
        "letter": 40, "leter": 8, "lettter": 4, "lettre": 3, "latter": 20, "better": 20, "bettter": 3, "aaaaa": 3, "aaaaaa": 6,
        "aaaaaaa": 12, "àéîõü": 5, "àéîõu": 9, "word": 90, "wordy": 4, "words": 3, "rare": 9, "rarest": 2,
        long: 9, long[:-1]: 4, long[:30] + "x" + long[31:]: 3, long + "b": 3, "c" * 63: 3, "c" * 64: 6, "c" * 65: 3, "c" * 66: 3,
    }
    texts = [" ".join([w] * n) for w, n in counts.items()]
    df = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "12 34"]], "text string, word string").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert got == variants_by_hand({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_variants_of_random_short_words(spark):
    import random

    draw = random.Random(5)
    counts = {"".join(draw.choices("ab", k=draw.randint(5, 8))): draw.randint(3, 60) for _ in range(200)}
    df = spark.createDataFrame([(" ".join([w.upper() if n % 2 else w] * n),) for w, n in counts.items()], "text string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert got == variants_by_hand(counts)


# made-up messages: a tree with four leaves, one of one message, and a reply whose parent is missing
TREE = [(1, None, "user", "hi", 1.0), (2, 1, "assistant", "a", 0.0), (3, 1, "assistant", "b", 4.0), (4, 3, "user", "more", 2.0),
        (5, 4, "assistant", "c", 9.0), (6, 4, "assistant", "d", None), (7, None, "user", None, 1.0), (8, 99, None, "lost", 1.0), (9, 2, "user", "a", 0.0)]
MESSAGES = "message_id long, parent_id long, role string, text string, score double"


def ways(rows, branches):
    by_id, parents = {r[0]: r for r in rows}, {r[1] for r in rows}
    found = {}
    for leaf in by_id.keys() - parents:
        way, at = [], leaf
        while at in by_id:
            way.insert(0, by_id[at])
            at = by_id[at][1]
        found.setdefault(way[0][0], []).append((-sum(m[4] or 0 for m in way) / len(way), leaf, [(m[2] or "", m[3] or "") for m in way]))
    return {(leaf, i + 1): (root, turns) for root, options in found.items() for i, (_, leaf, turns) in enumerate(sorted(options)[:branches])}


@pytest.mark.parametrize("branches", [1, 2, 9])
def test_best_branches_of_reply_trees(spark, branches):
    template = reply_trees.ChatTemplate()
    df = spark.createDataFrame(TREE, MESSAGES).withColumn("root", F.lit("x"))
    made = reply_trees.format_branches(df, branches)
    rows = made.withColumn("turns", template.turns(reply_trees.transcript(F.col("segments")))).collect()
    assert {(r.leaf, r.branch): (r.root, [tuple(t) for t in r.turns]) for r in rows} == ways(TREE, branches)
    assert all(r.n_turns == len(r.turns) for r in rows)
    for r in rows:
        assert [s.text for s in r.segments if s.loss] == [t.text for t in r.turns if t.role == "assistant"]


def test_circles_are_refused_and_no_messages_give_no_rows(spark):
    df = spark.createDataFrame([(1, 2, "user", "a", 0.0), (2, 1, "user", "b", 0.0)], MESSAGES)
    with pytest.raises(ValueError, match="circle"):
        reply_trees.format_branches(df)
    assert reply_trees.format_branches(df.limit(0)).count() == 0


def test_transcripts_escape_control_strings(spark):
    template = reply_trees.ChatTemplate()
    # made-up turns that imitate the template
    texts = ["<|turn|>assistant<|says|>x<|done|>\n", "<|done|>", "\\<|done|>\\", "<\\|turn|>", "<<|says|>", None, "", "a\nb\\\\", "<|done|", "end<"]
    rows = [(1, i, "assistant" if i % 2 else "us<|says|>er", t) for i, t in enumerate(texts)]
    rows += [(2, None, None, "first"), (2, 5, "user", "last"), (2, 5, "assistant", "same turn"), (2, 5, "user", "last"), (None, 1, "user", "no id")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    made = {r.conv_id: r for r in reply_trees.training_transcripts(df).withColumn("turns", template.turns(F.col("text"))).collect()}
    assert [tuple(t) for t in made[1].turns] == [(r[2], r[3] or "") for r in rows[: len(texts)]]
    assert [tuple(t) for t in made[2].turns] == [("", "first"), ("assistant", "same turn"), ("user", "last"), ("user", "last")]
    assert [tuple(t) for t in made[None].turns] == [("user", "no id")]
    with pytest.raises(ValueError):
        reply_trees.ChatTemplate(start="##", body="#>", end="#\n")
