import hashlib
import os
import random
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import bpe, html_text, queries


def test_round_trip_equals_the_tokenizer(spark, documents, odd):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    digest = lambda x: hashlib.sha256(x).hexdigest()
    for row in queries.encoded_documents(spark, odd).collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()))
        assert row.decoded_sha256 == digest(plain.decode(ids, skip_special_tokens=False).encode())


def test_unusual_characters(monkeypatch):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    codec, rng = bpe.Codec(bpe.read_tokenizer()), random.Random(6)
    texts = ["", "<|endoftext|>", "a <|endoftext|>\n b", "x" * 9000, "don't we'll ½ Ⅷ\x1c\x85 　 _a_"]
    ranges = [(32, 127), (1, 0x250), (0x250, 0xD7FF), (0xE000, 0x1FFFF)]
    texts += ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(60)) for _ in range(400)]
    ids = codec.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert codec.decode(ids) == texts


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="menu">
<nav><ul><li>Home</ul></nav><!-- x --><div class='ad box'>Buy<p>now</div>%s<aside>More</aside><section id="comments"><p>First!</p></section>
<form><label>Mail</label></form><footer>&copy; us</footer>"""


@pytest.mark.parametrize("html, text", [
    (PAGE % "<article><header><h1>A &amp; B</h1></header><p>One\n  <b>tw</b>o<br>three<p>x &lt; y</p><div class=share>Share</div></article>",
     "A & B One two three x < y"),
    (PAGE % "<article><div class='post-header'><h1>Title</h1></div><p class=social>Social</p><div id='related-work'>Work</div><div class='box ad'>Buy</div></article>",
     "Title Social Work"),
    (PAGE % "<main><p hidden>no</p><p>1 < 2 yes</main>", "1 < 2 yes"), ("plain text", "plain text"), ("", ""), (None, ""), ("<p", "<p"),
    (PAGE % "", ""),
])
def test_main_text(spark, html, text):
    row = html_text.extract_text(spark.createDataFrame([(1, "http://a.b/c", html, "clash")], "page_id int, url string, html string, text string"))
    assert row.collect() == [(1, "http://a.b/c", text)]


@given(*[st.lists(st.sampled_from("abcd"), max_size=14)] * 2)
def test_shared_lines_are_a_longest_common_subsequence(mine, other):
    best = [[0] * (len(other) + 1) for _ in range(len(mine) + 1)]
    for i, a in enumerate(mine):
        for j, b in enumerate(other):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    shared, rest = sorted(html_text.template_lines(mine, other)), iter(other)
    assert len(shared) == best[-1][-1] and all(mine[i] in rest for i in shared)


def test_long_and_broken_pages_are_read_in_seconds():
    start = time.process_time()
    for html in ("<a ", "<!", "<a '", "<script ", "<div>", "<b></x>", '<a "x<a b'):
        html_text.page_lines(html * (1_000_000 // len(html)))
    html_text.page_lines("<div>" * 100_000 + "</p>" * 100_000)
    html_text.template_lines([str(i % 7) for i in range(20_000)], [str(i % 5) for i in range(20_000)])
    assert time.process_time() - start < 30


def test_template_lines_of_the_nearest_page_go(spark):
    page = "<div>Our site</div><div>%s</div><div>Call us</div>"
    rows = [(i, f"http://{'big' if i % 4 else 'b'}.example/{i % 7}/{i}", page % f"Story {i} of its own") for i in range(60)]
    rows += [(100, "http://alone.example/", page % "Alone"), (101, None, page % "No address"), (102, "http://copy.example/1", page % "Same long story"),
             (103, "http://copy.example/2", page % "Same long story"), (1, rows[1][1], rows[1][2])]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert [texts[i] for i in range(2, 60)] == [f"Story {i} of its own" for i in range(2, 60)]
    assert texts[100] == "Our site Alone Call us" and texts[101] == "Our site No address Call us"
    assert texts[102] == texts[103] == "Our site Same long story Call us"


def test_template_goes_however_much_of_the_page_it_is(spark):
    article = "<div>Our site</div><article>Story %s</article><div>Call us</div>"
    menu = "<div>A long list of all that this site has to offer</div><div>And more of it</div><div>%s</div>"
    rows = [(i, f"http://article.example/{i}", article % i) for i in range(3)]
    rows += [(i, f"http://menu.example/{i}", menu % f"No {i}") for i in range(3, 6)]
    rows += [(i, f"http://copies.example/{i // 40}/{i}", menu % f"No {i // 40}") for i in range(80, 200)]
    rows += [(i, f"http://one.example/{i}", "<p>The only line") for i in (200, 201)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{i: f"Story {i}" for i in range(3)}, **{i: f"No {i}" for i in range(3, 6)},
        **{i: f"No {i // 40}" for i in range(80, 200)}, 200: "The only line", 201: "The only line"}
