"""The main text of web pages, from how text is distributed over their lines.

Without its markup a page is a column of lines, one per block element.  Over a window of a few lines the
text lengths add up to a curve: it surges where the article begins and dives where it ends, while menus and
notices stay flat.  Elements whose names or labels say what they are weigh in on that curve: page furniture
counts as no text, and an element marked as the article counts as text throughout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.corpus import map_batches
from voltide.workspace import table_path

#: Lines per window, and the characters in it that tell text from furniture.
WINDOW, LEVEL = 3, 60

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|[^<]++|<""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
#: Elements that begin and end a line, of which these may hold others of their kind.
CONTAINERS = {"html", "body", "head", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "menu", "dialog", "ul", "ol", "dl", "table", "figure", "blockquote", "details", "fieldset", "button", "select"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "hr", "figcaption", "summary", "address", "caption"}
FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: Words in classes, ids and roles that name page furniture.
LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
    "cookie", "cookies", "dialog", "discussion", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "promoted", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Of these, words that sections of an article carry as well, such as ``related-work`` or ``share-price``.
COMMON = {"alert", "banner", "discussion", "login", "menu", "navigation", "notice", "promoted", "related", "replies", "search", "share", "sharing", "social", "widget"}


def _names(attributes: str) -> set[str]:
    """Classes, ids and roles in lower case, with dashes between their words."""
    found = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        found.update(["hidden"] if name.lower() == "hidden" else re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(values)).lower().split())
    return found


def _furniture(names: set[str], words: set[str], in_article: bool) -> tuple[bool, bool]:
    """Whether labels name page furniture, and whether that is open, so that each line's links have to tell.

    Within an article, common words count only as whole names, and a discussion may be a section or a forum.
    """
    found = words & LABELS
    if not in_article or not found <= COMMON:
        return bool(found), False
    return bool(names & (COMMON - {"discussion"})), bool(found)


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """The lines of a page outside its furniture: text, characters that aren't links, and the number of the article around it (0: none).

    Furniture leaves an empty line.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, int, bool]] = []  # container, whether it is furniture, article, whether its links tell
    linked, in_link, articles = 0, False, 0

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            hidden, article, open_ = opened[-1][1:] if opened else (False, 0, False)
            lines.append(("", 0, 0) if hidden or (open_ and 2 * linked > len(text)) else (text, max(0, len(text) - linked), article))
        parts.clear()
        linked = 0

    at = 0
    while match := TOKEN.match(html, at):
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            if match[0][:2] not in ("<!", "<?"):
                parts.append(match[0])
                linked += len(match[0]) * in_link
            continue
        if tag in BLOCKS:
            end_line()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        if tag in RAW and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in CONTAINERS and closing:
            names = [name for name, *_ in opened]
            if tag in names:
                del opened[len(names) - 1 - names[::-1].index(tag) :]
        elif tag in CONTAINERS:
            hidden, article, open_ = opened[-1][1:] if opened else (False, 0, False)
            names = _names(attributes) if attributes else set()
            labels = {word for name in names for word in re.split("[^a-z]+", name)}
            named, doubtful = _furniture(names, labels, article > 0)
            if tag in ("article", "main") and not article:
                articles += 1
                article = articles
            header = (tag == "header" or "header" in labels) and not article
            own = tag in FURNITURE or header or "hidden" in labels or (tag not in ("html", "body", "article", "main") and named)
            opened.append((tag, hidden or own or (tag == "article" and bool(labels & {"comment", "comments", "reply"})), article, open_ or doubtful))
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The lines between surge and dive around the densest part of the page and what continues it, joined by line breaks."""
    lines = page_lines(html or "")
    if not lines:
        return ""
    sizes = Counter()
    for text, _, article in lines:
        sizes[article] += len(text) * (article > 0)
    marked = max(sizes, key=sizes.get) or -1
    if marked > 0 and sizes[marked]:
        lines = [x if x[2] == marked else ("", 0, 0) for x in lines]
        return "\n".join(text for text, _, _ in _between(lines, [LEVEL * WINDOW if text else 0 for text, _, _ in lines], whole=True))
    return "\n".join(text for text, _, _ in _between(lines, [size for _, size, _ in lines], whole=False))


def _further(lines: list[tuple[str, int, int]], weights: list[int], dense: list[bool], beyond: range) -> int:
    """How many lines beyond a dense run belong to the same article.

    Furniture, short paragraphs and list items only interrupt it.  Links without text may be a menu, behind which
    something else begins; the article goes on where more text follows than there are such links.
    """
    reach = text = links = 0
    for n, i in enumerate(beyond, 1):
        if not weights[i]:
            links += len(lines[i][0])
        elif dense[i]:
            text += weights[i]
            if text > links:
                reach, text, links = n, 0, 0
    return reach


def _between(lines: list[tuple[str, int, int]], weights: list[int], whole: bool) -> list[tuple[str, int, int]]:
    """Lines with text from the surge to the dive; with ``whole`` from the first surge to the last dive."""
    curve = [sum(weights[max(0, i - WINDOW // 2) : i + WINDOW // 2 + 1]) for i in range(len(lines))]
    dense = [c >= LEVEL for c in curve]
    if not any(dense):
        return [x for x in lines if x[1]]
    if whole:
        surge, dive = dense.index(True), len(dense) - dense[::-1].index(True)
    else:
        surge = dive = curve.index(max(curve))
        while surge and dense[surge - 1]:
            surge -= 1
        while dive < len(dense) and dense[dive]:
            dive += 1
        surge, dive = surge - _further(lines, weights, dense, range(surge - 1, -1, -1)), dive + _further(lines, weights, dense, range(dive, len(lines)))
        # Menus at the edge of the window are all links.
        while surge < dive and not weights[surge]:
            surge += 1
        while surge < dive and not weights[dive - 1]:
            dive -= 1
    return [x for x in lines[surge:dive] if x[0]]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; the text of a missing or empty page is empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return map_batches(pages, extract, "page_id long, url string, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
