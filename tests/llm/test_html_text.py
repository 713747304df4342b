import re
import time
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import html_text as ht
from carelake.llm.block_labeller import INPUT, Labeller, batch
from carelake.llm.html_blocks import blocks

# A made-up page with unclosed tags, markup in attributes, and furniture of several kinds.
PAGE = """<!doctype html><html><head><title>T</title><style>p > b {}</style></head><body><header><p>Site name</p></header>
<div class='cookie-notice'>We use cookies on this site for many reasons.</div><main><h1>Heading &amp; more</h1><!-- <p>no</p> -->
<p title="a > b">First  <b>bold</b>\n text<br>next &lt;line&gt;<p>Second&nbsp;paragraph with more words in it to read.<script>x("<p>no</p>")</script></main>
<section class="comments"><p>I read this and have an opinion about it.</p></section><aside>Other stories</aside><footer>&copy; us</footer></body></html>"""


def test_blocks():
    said = [text for text, path, _ in blocks(PAGE) if not ht.is_furniture(path)]
    assert said == ["Heading & more", "First bold text next <line>", "Second paragraph with more words in it to read."]
    assert blocks(None) == blocks("") == [] and blocks("a < b")[0][0] == "a < b" and blocks("<p>x")[0][:2] == ("x", ("p",))


def test_gradients():
    rng = np.random.default_rng(0)
    x, mask = batch([rng.normal(size=(n, INPUT)).astype(np.float32) for n in (1, 4, 3)])
    x, y, model = x.astype(float), rng.integers(0, 2, mask.shape), Labeller()
    p = lambda: model.probabilities(x, mask)
    loss = lambda: -(np.log(np.where(y, p(), 1 - p())) * mask).sum() / mask.sum()
    for name, grad in model.gradients(x, mask, y).items():
        at = tuple(rng.integers(n) for n in grad.shape)
        before = model.w[name][at]
        model.w[name][at] = before + 1e-5
        up = loss()
        model.w[name][at] = before - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(grad[at], abs=1e-6)
        model.w[name][at] = before


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.page_id: r for r in ht.run_html_text(spark, folder).collect()}
    right, pages = 0, spark.read.parquet(f"{folder}/pages.parquet").collect()
    for r in pages:
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        lines = [" ".join(unescape(re.sub(r"<[^>]*>", "", x)).split()) for x in re.split(r"</?p>|</?h1>", article)]
        right += got[r.page_id].text == "\n".join(x for x in lines if x)
    print("pages as expected:", right, "of", len(pages))
    assert len(got) == len(pages) and right >= 0.99 * len(pages)
    model = ht.fit_labeller(spark.read.parquet(f"{folder}/pages.parquet"))
    odd = spark.createDataFrame([(PAGE, "x"), (None, "x"), ("", "x"), ("<p>" + "word " * 300_000, "x")], "html string, text string")
    texts = [r.t for r in odd.select(ht.main_text(F.col("html"), model).alias("t")).collect()]
    print(texts[0])
    assert texts[1:3] == ["", ""] and len(texts[3]) == 1_499_999
    assert "Heading & more\nFirst bold text next <line>\nSecond" in texts[0] and "opinion" not in texts[0] and "cookies" not in texts[0]


def test_long_pages_are_learned_from(spark):
    said = "".join(f"<p>Paragraph {k} of a long story with some words in it to read.</p>" for k in range(600))
    rows = [(f"<html><body><nav><p>Menu {i}</p><p>Home</p></nav><article>{said}</article><footer><p>Imprint {i}</p></footer></body></html>",) for i in range(30)]
    pages = spark.createDataFrame(rows, "html string")
    texts = [r.t for r in pages.select(ht.main_text(F.col("html"), ht.fit_labeller(pages)).alias("t")).collect()]
    assert all(t.count("\n") == 599 and "Menu" not in t and "Imprint" not in t for t in texts)


def test_pages_without_text(spark, monkeypatch):
    monkeypatch.setattr(ht, "SAMPLE_CHARS", 1)
    bare = spark.createDataFrame([("<br>",), ("<hr>",), ("<script>1</script>",)], "html string")
    assert [r.t for r in bare.select(ht.main_text(F.col("html"), ht.fit_labeller(bare)).alias("t")).collect()] == [""] * 3
    one = bare.unionByName(spark.createDataFrame([("<nav>Menu</nav><p>Some text to read</p>",)], "html string"))
    assert ht.fit_labeller(one).w["bias"] != 0


# Made-up pages of the same kind as the given ones, with layout classes and wrappers as content systems write them.
LAYOUTS = {
    "body class": ('<body class="single has-sidebar">', "</body>"), "wrapper": ('<body><div class="content-sidebar-wrap">', "</div></body>"),
    "form": ('<body><form id="aspnetForm">', "</form></body>"), "layout class": ('<body><div class="with-sidebar">', "</div></body>")}


@pytest.mark.parametrize("share", [0.1, 0.5, 1.0])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout_names_cost_no_article(spark, layout, share):
    words = np.random.default_rng(1).permutation([f"wort{k}" for k in range(400)])
    start, end = LAYOUTS[layout]
    rows, want = [], []
    for i in range(60):
        said = [" ".join(np.roll(words, i * 7 + k)[:25]) for k in range(6)]
        own, last = (start, end) if i < 60 * share else ("<body>", "</body>")
        rows.append((f"<html>{own}<nav><p>Menu {i}</p></nav><div>{''.join(f'<p>{p}</p>' for p in said)}</div><aside><p>Other news {i}</p></aside><footer>Imprint</footer>{last}</html>",))
        want.append("\n".join(said))
    pages = spark.createDataFrame(rows, "html string")
    got = [r.t for r in pages.select(ht.main_text(F.col("html"), ht.fit_labeller(pages)).alias("t")).collect()]
    assert got == want


def test_quotes_only_count_in_values():
    said = [text for text, _, _ in blocks("<p title=it's>One</p><p>Two</p><p title='a > b'>Three's</p><a href=\"x>Four</a><p>Five</p>")]
    assert said == ["One", "Two", "Three's", "Four", "Five"]


@pytest.mark.parametrize("piece", ["<a ", "<a x='", '<a x="<', "<", "<!--", "</p>", "<div>x", "<b>x", "<script>", "<a =\"'", "&amp", "<p><b>", "<div>x</p>"])
def test_time_grows_with_the_page_alone(piece):
    began = time.process_time()
    blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 5


def test_odd_and_empty_tables(spark, odd):
    assert ht.run_html_text(spark, odd).where("text IS NULL").count() == 0
    assert ht.fit_labeller(spark.createDataFrame([], "html string")).w["bias"] == 0
