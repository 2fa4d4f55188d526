"""Web pages: main text and the archive, on small pages made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import random
import time

from pyspark.sql import functions as F

from lakeload.llm import archive, html


def test_main_text_without_template_and_furniture(spark):
    share = "<div><p>Read more on this site every day</p></div>"
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<article><h1>Title {0}</h1><p>Caf&eacute; &amp;\n  tea {0}<br>more<p>Second {0}</p>{1}</article>"
        "<div class='comments'>reader {0}</div><aside>x</aside><form>f</form><footer>end</footer></body>"
    )
    rows = [(n, "https://a.example.org/x", page.format(n, share)) for n in range(8)]
    rows += [(100, None, None), (101, "not a url", ""), (102, "https://b.example.org/", "<p>only <b>this</b>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html.main_text(pages).collect()}
    assert all(got[n] == f"Title {n}\nCafé & tea {n} more\nSecond {n}" for n in range(8))
    assert (got[100], got[101], got[102]) == ("", "", "only this")


def test_copies_of_an_article_are_not_template(spark):
    page = "<nav><a>Home {0}</a></nav><div class='ad'>Buy {0}</div><article><h1>{1}</h1><p>Text of {1}</p></article>"
    rows = [(n, "https://a.example.org/x", page.format(n, "copied" if n < 8 else f"page {n}")) for n in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html.main_text(pages).collect()}
    assert got == {n: f"{t}\nText of {t}" for n in range(12) for t in ["copied" if n < 8 else f"page {n}"]}


def test_recurring_words_in_a_sentence_stay(spark):
    page = (
        "<body><span>Home</span><article><p>Unique sentence {0}, written by <b>Staff</b> on day {0}.</p>"
        "<p><i></i>Before {0} <a><div>Read more</div></a>after {0}</p></article></body>"
    )
    pages = spark.createDataFrame([(n, "https://a.example.org/", page.format(n)) for n in range(8)], "page_id long, url string, html string")
    for row in html.main_text(pages).collect():
        n = row["page_id"]
        assert row["text"] == f"Unique sentence {n}, written by Staff on day {n}.\nBefore {n}\nafter {n}"


def test_a_paragraph_ends_at_the_next_block_however_deep():
    for depth in (3, 9, 50):
        assert html.PageReader().read(f"<p class='ad'>Buy{'<i>' * depth}<div>Main text here</div>") == ["Main text here"]


def test_random_pages_equal_how_they_were_made(spark):
    """Each page is made of blocks that are its own, its site's, or of a kind that is never main text."""
    rng = random.Random(9)
    site = ["<div><p>All about us</p></div>", "<section><h2>Top <b>stories</b></h2><p>Weather</section>", "<p><a>Terms</a> <a>Imprint</a></p>"]
    others = ["<nav><a>Menu {0}</a></nav>", "<div class='related'><p>See {0}</p></div>", "<form>Name {0}<input></form>", "<script>x = '<p>{0}';</script>"]
    rows, expected = [], {}
    for n in range(60):
        lines = []
        for k in range(rng.randint(1, 8)):
            words = f"text {n} {k}"
            made = rng.choice(["<p>{0}</p>", "<p>{0}", "<div>{0} by <b>Staff</b></div>", "<ul><li>{0}<li>second {0}</ul>", "<h2><i>{0}</i></h2>", "<div><div><i>{0}</div></div>"])
            lines.append((made, words))
        order = [(made.format(words), words, made) for made, words in lines]
        for part in [*site, *(o.format(n) for o in rng.sample(others, 2))]:
            order.insert(rng.randint(0, len(order)), (part, None, ""))
        texts = []
        for _, words, made in order:
            if words:
                texts += [words, f"second {words}"] if "<li>" in made else [f"{words} by Staff" if "Staff" in made else words]
        rows.append((n, "https://a.example.org/", "<html><body>" + "".join(part for part, *_ in order)))
        expected[n] = "\n".join(texts)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html.main_text(pages).collect()} == expected


def test_unclosed_elements_take_linear_time():
    def seconds(count: int) -> float:
        page = "<i>" * count + "<b>x</b>" * count + "</u>" * count
        start = time.process_time()
        html.PageReader().read(page)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.01)


def test_an_empty_table_has_no_texts(spark):
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archive_restores_every_record(spark, scratch_dir):
    rows = [(1, "u1", "same é"), (2, "u2", "same é"), (3, None, None), (4, "u4", ""), (5, "u5", "other"), (5, "u5", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    target = f"{scratch_dir}/archive"
    archive.write_archive(pages, target, "page_id", "url", F.col("html").cast("binary"))
    got = archive.read_archive(spark, target).collect()
    assert sorted((r["id"], r["record_type"], r["refers_to"]) for r in got) == [
        (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None), (5, "response", None),
    ]
    assert spark.read.parquet(f"{target}/payloads").count() == 3
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in got:
        assert bytes(r["payload"]) == texts[r["id"]] and r["payload_bytes"] == len(texts[r["id"]])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(texts[r["id"]]).digest()).decode()
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and block[length:] == b"\r\n\r\n"
        assert block[:length].endswith(b"\r\n\r\n" + (texts[r["id"]] if r["record_type"] == "response" else b""))


def test_captures_without_an_id_are_archived(spark, scratch_dir):
    rows = [(1, "u1", "same"), (2, "u2", "same"), (None, "u3", "same"), (None, "u4", "other"), (None, "u5", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    target = f"{scratch_dir}/archive"
    archive.write_archive(pages, target, "page_id", "url", F.col("html").cast("binary"))
    got = archive.read_archive(spark, target).orderBy("uri").collect()
    assert [(r["id"], r["uri"], bytes(r["payload"]).decode()) for r in got] == rows
    assert [r["record_type"] for r in got] == ["response", "revisit", "response", "response", "response"]
    assert spark.read.parquet(f"{target}/payloads").count() == 2
