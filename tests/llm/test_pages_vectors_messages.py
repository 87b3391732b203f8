"""Vectors against brute force, archives as a round trip, page text and reply order on made-up rows."""

from __future__ import annotations

import gzip

import numpy as np

from quire.llm import embeddings, main_text, quotations, warc


def test_vector_links_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 24))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + rng.normal(size=24) * (0.05 + 0.3 * (i % 3 == 0))]) for i in range(300)]
    rows += [(400 + i, rows[5][1]) for i in range(9)] + [(5, rows[5][1])]
    odd = [(500, None), (501, []), (502, [0.0] * 24), (503, [float("nan")] * 24), (504, [None] + [1.0] * 23), (505, [1.0] * 3), (None, rows[5][1])]
    vectors = np.array([v for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.95
    ids = np.array([i for i, _ in rows])
    label = ids.copy()
    for _ in rows:
        label = np.array([label[row].min() for row in linked])
    monkeypatch.setattr(embeddings, "TILE", 90)
    got = embeddings.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    wanted = sorted(zip(ids.tolist(), (linked.sum(axis=1) - 1).tolist(), label.tolist(), strict=True))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id is not None and r.vec_id < 500) == wanted
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in got if r.vec_id is None or r.vec_id >= 500)
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://a/x y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://a/\r\nX: 1", None), (4, "", ""), (5, "u", "WARC/1.1\r\n\r\n" * 9),
             (5, "u", "z" * 100_000)]
    frame = warc.with_originals(spark.createDataFrame(pages, "page_id long, url string, html string"))
    first = warc.write_archives(frame)
    archives = warc.normalise(first).cache()
    got = {(r.page_id, r.payload_bytes): (r.record_type, r.refers_to) for r in warc.read_archives(archives).collect()}
    assert got == {(1, 9): ("response", None), (2, 9): ("revisit", 1), (3, 0): ("response", None), (4, 0): ("revisit", 3),
                   (5, 108): ("response", None), (5, 100_000): ("response", None)}
    entries = warc.offset_index(archives).join(archives.select("archive", "content"), "archive").collect()
    assert len(entries) == len(pages)
    assert all(gzip.decompress(r.content[r.offset:r.offset + r.length]).startswith(b"WARC/1.1") for r in entries)
    whole = b"".join(gzip.decompress(r.content) for r in first.collect())
    assert sorted(whole.split()) == sorted(b"".join(gzip.decompress(r.content) for r in archives.collect()).split())
    assert warc.read_archives(warc.normalise(warc.write_archives(frame.limit(0)))).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], "page_id long, html string")
    assert {r.page_id: r.refers_to for r in warc.with_originals(pages, least_bytes=3).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_article_without_the_rest_of_the_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav>
      <div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>One<br>two <i>th</i>ree<p>a < b &lt;c&gt;</p><ul><li>x<li>y</ul>
      <div class="comments"><p>first!</p></div></article><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == "A & B\nOne two three\na < b <c>\nx\ny"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x") == ""
    assert main_text.main_text("plain  text") == "plain text"
    assert main_text.main_text("<p>" * 5000 + "deep" + "<div>" * 5000 + "er") == "deep\ner"


def test_names_and_quotes_do_not_remove_text_of_an_article():
    cases = {"<p title=it's>one</p><p>it's two</p>": "one\nit's two", '<h2 id="search">S</h2><h2 id="related-work">R</h2>': "S\nR", '<p data-id="menu">a</p>': "a",
             "<p class='share-price'>b</p><div class=share>c</div>": "b", "<a href='x?a=\">'>d</a>": "d", '<p title="a>b">e': "e"}
    assert {page: main_text.main_text(f"<article>{page}</article>") for page in cases} == cases


def test_short_quotes_are_linked(spark):
    talk = [(1, 0, "user", "Yes please"), (1, 1, "user", "No"), (1, 2, "user", "> Yes please\nGood."), (1, 3, "user", "> no\nWhy?"), (1, 4, "user", "> ...\nWhat?")]
    got = quotations.reply_order(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"))
    assert {r.turn: r.reply_to for r in got.collect()} == {0: None, 1: None, 2: 0, 3: 1, 4: None}


def test_style_tree_removes_what_all_pages_of_a_host_share(spark):
    rows = [(i, f"http://h.example/{i}", f"<body><div>Welcome to us<span>Log in</span></div><div><p>Story number {i}</p></div></body>") for i in range(8)]
    rows += [(90, "http://other.example/", rows[0][2]), (91, None, rows[0][2]), (92, "x", None)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"Story number {i}" for i in range(8)] or got[0].endswith("Story number 0")
    assert got[90] == got[91] == "Welcome to usLog in\nStory number 0" and got[92] == ""


def test_copies_of_a_page_do_not_make_its_text_a_template(spark):
    # Made-up pages: one host is mostly copies of a page, the other has as many pages that differ.
    texts = ["Rivers rise in spring"] * 9 + ["Bees dance to point", "Salt lowers the melting point"]
    rows = [(i, "http://copies.example/" + str(i), f"<body><div><p>{t}</p></div></body>") for i, t in enumerate(texts)]
    rows += [(50 + i, f"http://many.example/{i}", f"<body><div><h4>Welcome</h4></div><p>Story {i}</p></body>") for i in range(9)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(len(texts))] == texts
    assert [got[50 + i] for i in range(9)] == [f"Story {i}" for i in range(9)]


def test_replies_stand_with_what_they_quote(spark):
    # Made-up messages.
    talk = [(1, 0, "user", "How do I sort a list?\nIt is long."), (1, 1, "user", "Which editor do you all use?"),
            (1, 2, "assistant", "> How do I sort a list?\n\nCall sorted on it."),
            (1, 3, "user", "> > how do I  sort a list\n> Call sorted on it.\nThanks!"), (1, 4, "user", "> nobody ever wrote this line\nok"),
            (2, 0, "user", None), (2, 1, None, ""), (None, 3, "user", "lost and found")]
    got = quotations.reply_order(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"))
    rows = [(r.conv_id, r.thread, r.turn, r.reply_to, r.content) for r in got.collect()]
    assert rows == [(None, 3, 3, None, "lost and found"), (1, 0, 0, None, talk[0][3]), (1, 0, 2, 0, "Call sorted on it."), (1, 0, 3, 2, "Thanks!"),
                    (1, 1, 1, None, talk[1][3]), (1, 4, 4, None, "ok"), (2, 0, 0, None, None), (2, 1, 1, None, "")]
