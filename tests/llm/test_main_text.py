import random
import tracemalloc

import numpy as np

from allocstar.llm import main_text
from allocstar.llm.page_blocks import ARTICLE_MARK, OTHER_MARK, made_up_page, read_blocks

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head><body>
<div class="wrapper"><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp; chips</h1><p>First <b>bold</b>ly
  said.<p>Second&nbsp;one<br>here.</p><!-- no --></article>
<section class="comments"><div class="comment"><p>I liked this article very much indeed.</p></div></section>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/">Other story</a></li></ul></aside><form class="search"><p>Search here</p></form>
<footer>&copy; 2024</footer></div></body></html>"""


def test_article_of_a_page_and_odd_rows(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>unclosed <b>&lt;x", "x"), (5, "<article>" + "<p>word word</p>" * 5000 + "</article>", "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r for r in main_text.extract_main_text(df).collect()}
    assert got[1]["text"] == "Fish & chips\n\nFirst boldly said.\n\nSecond one here."
    assert (got[2]["text"], got[3]["text"], got[2]["n_chars"]) == ("", "", 0)
    assert got[4]["text"] == "unclosed <x"
    assert got[5]["text"] == "\n\n".join(["word word"] * 5000) and got[5]["n_chars"] == len(got[5]["text"])
    assert main_text.extract_main_text(df.limit(0)).count() == 0


def test_memory_grows_with_the_blocks_and_not_with_the_longest_page():
    model = main_text.trained_labeller()
    pages = [PAGE] * 300 + ["<article>" + "<p>word word</p>" * 20_000 + "</article>"]
    tracemalloc.start()
    texts = main_text.article_texts(model, pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    assert set(texts[:300]) == {"Fish & chips\n\nFirst boldly said.\n\nSecond one here."}
    assert texts[300].count("word word") == 20_000


def test_unseen_layouts_are_labelled_right():
    rng, right = random.Random(77), 0
    for _ in range(200):
        page = made_up_page(rng)
        want = "\n\n".join(b.text[1:].strip() for b in read_blocks(page) if b.text[0] == ARTICLE_MARK)
        right += main_text.article_texts(main_text.trained_labeller(), [page.replace(ARTICLE_MARK, "").replace(OTHER_MARK, "")])[0] == want
    assert right >= 180


def test_gradients_match_differences():
    rng, model = np.random.default_rng(0), main_text.Labeller(1)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    mask = np.array([[1, 1, 1], [1, 1, 0], [1, 0, 0]], dtype=float)
    names, dense = rng.random((3, 3, main_text.NAME_SLOTS)) < 0.02, rng.random((3, 3, main_text.WORD_SLOTS + main_text.SHAPE))
    labels = (rng.random((3, 3)) < 0.5).astype(float)

    def loss():
        p = model.probabilities(model._inputs("on", names, dense), model._inputs("back", names, dense), mask)
        return -(mask * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    for key, gradient in model.gradients(names.astype(float), dense, mask, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        middle = model.weights[key][at]
        model.weights[key][at] = middle + 1e-2
        up = loss()
        model.weights[key][at] = middle - 1e-2
        assert abs((up - loss()) / 2e-2 - gradient[at]) < 2e-3 + 0.02 * abs(gradient[at])
        model.weights[key][at] = middle
