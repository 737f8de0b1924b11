"""Main text of pages whose parts are known."""

from __future__ import annotations

import re
from html import unescape

from voltide.llm.main_text import extract_text, main_text

LONG = "A sentence that is long enough to count as text, with a few more words in it. "


def test_article_between_furniture():
    page = f"""<!DOCTYPE html><title>T</title><script>var t="</p>";</script><div id="cookieNotice"><p>{LONG}</div><header><p>{LONG}</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><article><header><h1>Ti &amp;\n tle</h1></header><p>One<br>two.<div class='ad'>{LONG}</div><p>X&nbsp;&lt;b&gt;<aside>{LONG}</aside>
      <p>End.<section id=comments><p>{LONG}</section><form><p>{LONG}</form></article><article><p>Teaser</article><!-- <p>no --><footer>{LONG}</footer>"""
    assert main_text(page) == "Ti & tle\nOne two.\nX <b>\nEnd."


def test_sections_of_an_article_stay_whatever_their_labels():
    sections = "".join(f'<section {label}><h2>{i}</h2><p>{LONG}</section>' for i, label in enumerate(['id="discussion"', 'class="related-work"', "class=sharePrice", 'id="search-methods"', 'class="social-history x"']))
    gone = f'<div class="share">{LONG}</div><div class="article-comments"><p>{LONG}</div><div class="related-articles"><p><a href=x>{LONG}</a></div><div id=ad-1>{LONG}</div><div class="related">{LONG}</div>'
    assert main_text(f"<article>{sections}{gone}</article>") == "\n".join(f"{i}\n{' '.join(LONG.split())}" for i in range(5))


def test_page_without_an_article_element():
    menu = "".join(f'<li><a href="/{i}">A long entry of the menu number {i}</a>' for i in range(9))
    page = f"<body><ul>{menu}</ul><p>x<p>y<p>z<h2>Head</h2><p>{LONG}<p>{LONG}{LONG}<p>Short.<p>{LONG}<ul>{menu}</ul><p>Imprint"
    text = " ".join(LONG.split())
    assert main_text(page) == f"z\nHead\n{text}\n{text} {text}\nShort.\n{text}".removeprefix("z\n")


def test_interrupted_article_without_an_article_element():
    menu = "".join(f'<div><a href="/{i}">A long entry of the menu number {i}</a></div>' for i in range(9))
    advert = f"<div class=advert><div>{LONG}</div><div>{LONG}</div><div>{LONG}</div></div>"
    text, items = " ".join(LONG.split()), [f"Item {i}" for i in range(12)]
    block, short = f"<div>{LONG}</div>", "".join(f"<div>{x}</div>" for x in items)
    assert main_text(f"<body>{menu}{block * 3}{advert}{block * 2}{menu}<div>Imprint</div>") == "\n".join([text] * 5)
    assert main_text(f"<body>{menu}{block * 2}{short}{block * 3}{advert}{block}{menu}") == "\n".join([text] * 2 + items + [text] * 4)
    assert main_text(f"<body>{block}{menu}{block * 9}") == "\n".join([text] * 9)


def test_odd_pages(spark):
    odd = [None, "", " ", "plain text only", "<p>Only.", "<article></article>", "<", "a < b <3", "<div class=\"x", "<p" * 5_000, "<p>w " * 20_000, "<!-- open", "<script>open", "</div></article>"]
    rows = spark.createDataFrame([(None, None, h, 1) for h in odd] * 2, "page_id long, url string, html string, text int")
    texts = [r.text for r in extract_text(rows).collect()]
    assert texts[: len(odd)] == texts[len(odd) :] and None not in texts
    assert texts[3:5] == ["plain text only", "Only."] and texts[7] == "a < b <3" and texts[10] == "\n".join(["w"] * 20_000)
    assert extract_text(rows.limit(0)).count() == 0


def test_pages_with_an_article_give_exactly_its_blocks(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_text(pages).collect():
        inside = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", inside)]
        assert r.text == "\n".join(filter(None, blocks))
