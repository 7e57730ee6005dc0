import gzip
import glob
import itertools
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import page_text, pseudonyms, queries, toxicity, warc

KEY = b"k" * 32


def test_pseudonyms_keep_format_and_links():
    # all values are made up for this test
    text = "Ann ann.b@mail.example.com, 4539 1488 0343 6467; +1 (212) 555-0101 on 2021-02-28 at 10.0.0.1. GB82 WEST 1234 5698 7654 32 ann.b@mail.example.com 1234567890123456"
    new = pseudonyms.pseudonymize_text(text, KEY)
    for value in ("ann.b@", "4539 1488", "555-0101", "2021-02-28", "10.0.0.1", "5698"):
        assert value not in new
    assert new.endswith(" 1234567890123456")  # has no valid check digit
    assert [w for w in new.split() if "@" in w][0].rstrip(",") == [w for w in new.split() if "@" in w][1]
    card = new.split(", ")[1].split(";")[0]
    digits = card.replace(" ", "")
    assert len(card) == 19 and pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert new.startswith("Ann ") and pseudonyms.pseudonymize_text("on 1 May, 12 men, v1.2", KEY) == "on 1 May, 12 men, v1.2"


def test_personal_values_in_many_notations():
    # all values are made up for this test
    for before, value, after in (
        ("on ", "28/02/2001", "."), ("", "02/28/2001", ""), ("am ", "28.02.2001", ", "), ("", "28 February 2001", ""), ("", "Feb. 28th, 2001", " "), ("le ", "1er mars 2001", ""),
        ("el ", "28 de febrero de 2001", ""), ("", "2001-02-28", "T10:00:00Z"), ("IBAN ", "ES91 2100 0418 4502 0005 1332", " BIC CAIX"), ("token=\"", "abcdefgh1", "\""),
        ("password: ", "hunter2x", ""), ("api_key=", "a1b2c3d4e5", " x"), ('"client_secret": "', "Zx81qqqq", '"'),
    ):
        new = pseudonyms.pseudonymize_text(before + value + after, KEY)
        assert new.startswith(before) and new.endswith(after) and value not in new, (value, new)
    same = [pseudonyms.date(d, KEY) for d in ("2001-02-28", "28/02/2001", "02/28/2001", "28 February 2001")]
    year, month, day = same[0].split("-")
    assert same[1:3] == [f"{day}/{month}/{year}", f"{month}/{day}/{year}"] and same[3].startswith(f"{int(day)} ") and same[3].endswith(year)
    for kept in ("31/02/2001", "30 February 2001", "the secret: everything changes", "ES92 2100 0418 4502 0005 1332"[:9]):
        assert pseudonyms.pseudonymize_text(kept, KEY) == kept


def test_numbers_that_fail_their_check_stay():
    for text in (
        "ISBN 978-3-16-148410-0", "at 1700000000000 ms", "version 10.2.3.4", "order 4111 1111 1111 1112",
        "std::abc::def", "2001:zz::1", "at 12:30:45",
    ):
        assert pseudonyms.pseudonymize_text(text, KEY) == text


def test_tokens_keys_and_further_numbers():
    # all values are made up for the test
    body = "Ab3dE6gH" * 6
    for before, value, after in (
        ("use ghp_", body[:36], " here"), ("Authorization: Bearer ", body[:24], "\n"), ("eyJ", f"{body[:12]}.{body[:20]}.{body[:9]}", ""),
        ("-----BEGIN RSA PRIVATE KEY-----", f"\n{body}\n{body}\n", "-----END RSA PRIVATE KEY-----"), ("call 0", "171 2345678", "."),
    ):
        new = pseudonyms.pseudonymize_text(before + value + after, KEY)
        assert new.startswith(before) and new.endswith(after) and len(new) == len(before + value + after)
        changed = new[len(before) : len(new) - len(after)]
        assert changed != value and [c.isdigit() for c in changed] == [c.isdigit() for c in value]
    short, whole = (pseudonyms.pseudonymize_text(a, KEY) for a in ("from 2001:db8::1 on", "from 2001:0db8:0:0:0:0:0:1 on"))
    assert short == whole != "from 2001:db8::1 on"


def test_every_part_of_a_long_value_changes():
    long = "k" * 500
    new = pseudonyms.permute_symbols(long, pseudonyms.LOWER, b"t", KEY)
    assert len(new) == 500 and all(new[i : i + 20] != long[:20] for i in range(0, 480, 20))
    other = pseudonyms.permute_symbols("j" + long[1:], pseudonyms.LOWER, b"t", KEY)
    assert other[-20:] != new[-20:]


def test_permutations_are_one_to_one():
    assert len({pseudonyms.permute_symbols(f"{i:03d}", "0123456789", b"t", KEY) for i in range(1000)}) == 1000
    days = {pseudonyms.date(f"2020-{m:02d}-{d:02d}", KEY) for m in range(1, 13) for d in range(1, 29)}
    assert len(days) == 12 * 28 and pseudonyms.date("2020-02-30", KEY) == "2020-02-30"
    account = pseudonyms.account("GB82WEST12345698765432", KEY)
    assert pseudonyms._mod97(account[:2], account[2:4], account[4:]) == 1


def test_pseudonyms_of_a_table(spark, data_dir):
    docs = queries.table(spark, os.path.join(data_dir, "odd"), "documents")
    new = pseudonyms.pseudonymize(docs, "k")
    assert new.columns == docs.columns and new.count() == docs.count()
    assert new.where("text is null").count() == docs.where("text is null").count()


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = queries.table(spark, folder, "labels").where("toxic is not null")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.85
    assert hits / sum(r.predicted for r in rows) > 0.85


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.fit_toxicity(docs, labels).score(docs).collect()] == [0.5] * 3


def test_words_that_are_toxic_only_together(spark):
    """Made-up texts: each of the four words is as common in toxic as in clean ones, two pairs are toxic."""
    rng = random.Random(3)
    rows = []
    for i in range(1600):
        a, b = rng.randrange(2), rng.randrange(2)
        words = [f"{x}{y}" for x, y in itertools.product("klmnprst", ("ab", "eb", "ib", "ob"))]
        rows.append((i, " ".join([*rng.sample(words, 8), ("red", "blue")[a], ("fox", "owl")[b], str(i)]), int(a == b)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held = model.score(table.where(toxicity.held_out())).collect()
    assert sum((r.score >= model.threshold) == bool(r.toxic) for r in held) > 0.9 * len(held)


def test_without_labels_nothing_is_toxic(spark, scratch):
    docs = spark.createDataFrame([(i, f"plain words {i}") for i in range(8)] + [(8, None), (9, "")], "doc_id long, text string")
    for n, labels in enumerate(([], [(i, 1) for i in range(10)])):
        folder = f"{scratch}/{n}"
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        docs.write.parquet(f"{folder}/documents.parquet")
        assert corpus_pipeline.without_toxic(spark, docs, folder).count() == 10
        assert queries.toxicity_scores(spark, folder).where("predicted = 1").count() == 0
        assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == 10


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Accept</div>
<article><header><h1>Head &amp; tail</h1></header><p>One <b>two</b><br>three<p>Four&nbsp;<i>fi</i>ve<div class="share">Share</div></article>
<div id=comments><p>First!</div><aside>More</aside><script>var a = "<p>";</script><footer>(c)</footer></body></html>"""


def test_main_text_of_an_article():
    assert page_text.main_text(PAGE) == "Head & tail\nOne two three\nFour five"
    assert page_text.main_text(None) == page_text.main_text("<") .strip("<") == ""


def test_names_of_holders_are_no_furniture():
    page = '<body class="no-sidebar sidebar"><article class="post category-social comments-open share"><p>Kept</p><div class="widget-text">Too</div><div class="wide share">Share</div></article>'
    assert page_text.main_text(page) == "Kept\nToo"


def test_repeated_branches_of_a_site_go(spark):
    rows = [(i, "http://a.example/x", f"<body><div class=top>Welcome</div><div class=story><p>Story {i} is new</div></body>") for i in range(12)]
    rows += [(90, None, None), (91, "http://b.example", "<div class=top>Welcome</div>")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} is new" for i in range(12)} | {90: "", 91: "Welcome"}


def test_statistics_decide_inside_articles_too(spark):
    """Repeated lines of an article go; main text beside a teaser stays, and so does an article under many addresses."""
    page = "<body><article class=teaser><p>Read our guide</p></article><div id=post-{0}><p>Story {0} is new</p><p>All rights reserved.</p></div></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)]
    rows += [(20 + i, "http://b.example/x", f"<article><p>Piece {i}</p><p>Follow us</p></article>") for i in range(12)]
    rows += [(40 + i, f"http://b.example/y?{i}", "<article><p>Often stored</p><p>Follow us</p></article>") for i in range(30)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} is new" for i in range(12)} | {20 + i: f"Piece {i}" for i in range(12)} | {40 + i: "Often stored" for i in range(30)}


def test_derived_records_refer_to_their_response(spark, scratch):
    http = "HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + PAGE + "<a href='/é'>é</a>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", http, 1), ("<urn:uuid:2>", None, None, None, 2)]
    made = warc.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http string, block int"))
    found = {(r.refers_to, r.warc_type): r for r in made.collect()}
    assert len(found) == 4 and len({r.record_id for r in found.values()}) == 4
    text = found["<urn:uuid:1>", "conversion"]
    assert "Head & tail" in text.block and text.source_headers == "HTTP/1.1 200 OK\r\nX: 1"
    assert text.block_digest == warc.digest(text.block.encode()) and text.content_length == len(text.block.encode())
    assert "outlink: /é" in found["<urn:uuid:1>", "metadata"].block
    warc.write_archive(made.where(F.col("target_uri").isNotNull()).coalesce(1), f"{scratch}/out")
    data = gzip.open(glob.glob(f"{scratch}/out/*.gz")[0]).read()
    seen = 0
    while data:  # read the archive by its declared lengths
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert head.startswith(b"WARC/1.1\r\n") and b"WARC-Refers-To: <urn:uuid:1>" in head and rest[size : size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4 :], seen + 1
    assert seen == 2


def test_credentials_keep_their_form_and_stay_distinct():
    # made-up credentials
    few = {pseudonyms.secret(f"{i:02x}", b"k") for i in range(256)}
    assert few == {f"{i:02x}" for i in range(256)}
    assert not pseudonyms.secret("ab8ca1b325bc4f85", b"k").strip("0123456789abcdef")
    assert pseudonyms.secret("HUNTER2x", b"k") != "HUNTER2x"
