import numpy as np
import pytest

from riskflow.llm import main_text as module
from riskflow.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy a very long advert text now.</div>
<article><h1>Short &amp; sweet</h1><p>First <b>bold</b>\n  paragraph of the text,<br>which goes on.</p><!-- note -->
<aside>Related things</aside><p>Ok.<p>Last one&nbsp;here.<form><p>Your mail</p><input name=x></form>
<section class="comments"><p>Great article, thanks for all of it!</p></section></article>
<footer>&copy; someone</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "Short & sweet First bold paragraph of the text, which goes on. Ok. Last one here."


def test_page_without_article():
    body = "<div><p>" + "</p><p>".join(["A fairly long paragraph with plenty of words in it."] * 4) + "</p></div>"
    page = f"<body><ul><li><a>x</a></li><li><a>y</a></li><li><a>z</a></li></ul>{body}<div id='cookie-notice'>Accept all</div></body>"
    assert main_text(page) == " ".join(["A fairly long paragraph with plenty of words in it."] * 4)


def made_up_page(rng, box="article", around="{}"):
    """A page made up for the test, and its main text."""
    blocks = [" ".join(f"w{rng.integers(99)}" for _ in range(n)) for n in [4, *rng.integers(3, 80, rng.integers(1, 12))]]
    article = f"<{box}><h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:]) + f"</{box}>"
    menu = "<ul>" + "".join(f"<li><a href=/{i}>item {i}</a></li>" for i in range(8)) + "</ul>"
    return (f"<html><body><nav>{menu}</nav><div class=ad>Buy two of these now</div>{around.format(article)}"
            f"<footer>all rights of someone</footer></body></html>"), " ".join(blocks)


@pytest.mark.parametrize("box", ["article", "div", "section"])
@pytest.mark.parametrize("around", ["{}", "<div class='layout has-sidebar'>{}<div class=sidebar>more to read</div></div>",
                                    "<form id=page><div>{}</div></form>"])
def test_finds_the_text_in_any_block(box, around):
    rng = np.random.default_rng(6)
    for _ in range(40):
        page, text = made_up_page(rng, box, around)
        if box == "article" or len(text) > 400:  # untagged short texts in a marked wrapper are boilerplate
            assert main_text(page) == text


def test_ratios_decide(monkeypatch):
    page, text = made_up_page(np.random.default_rng(1), "div")
    monkeypatch.setattr(module, "text_ratios", lambda lines, marked: np.ones(len(lines)))
    assert main_text(page) != text and text in main_text(page)


def test_paragraphs_end_without_end_tags():
    page = "<article><h1>Title</h1><p class=promo>Buy now<p>The first real paragraph.<ul><li class=ad>x<li>An item</ul></article>"
    assert main_text(page) == "Title The first real paragraph. An item"


def test_repeated_pages(spark):
    df = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE)], "page_id long, url string, html string")
    first, second = extract_main_text(df).collect()
    assert first == second and first.text == main_text(PAGE)


def test_odd_pages(spark):
    pages = [None, "", "plain text only", "<p>open <b>never closed", "</div></p>x</b>", "<article></article>", "<" * 50, "<p>a</p>" * 20_000]
    df = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert [got[i].text for i in range(6)] == ["", "", "plain text only", "open never closed", "x", ""]
    assert all(r.n_chars == len(r.text) for r in got.values()) and got[7].n_chars == 39_999
    assert extract_main_text(df.limit(0)).count() == 0
