"""Main text of web pages, found by text density.

The parser's events give the page's lines (blocks of text) with their ratio of
text to tags. Smoothed over neighbouring lines, the ratio is high in the
article and low around it; a threshold between the two clusters selects lines.
The smallest element that holds nearly all of the selected text, and the rest
of the article around a long section, is the content region: its short lines
belong to it too, its menus, adverts and comments don't.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.documents import annotate
from clickpulse.sources.tables import read_table

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_LEFT_OUT = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
             "script", "select", "style", "svg", "template", "textarea", "title"}
# Words in an element's class, id or role that mark it as something other than the article.
_MARKS = set("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
             cookie cookies disclaimer discussion footer login masthead menu modal nav navbar navigation newsletter
             notice notices popup promo promoted recommended related replies reviews search share sharing sidebar
             signup social sponsor sponsored subscribe subscription toolbar widget""".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
# Elements that are parts of an article, however much of its text they hold.
_PARTS = {"section", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tr", "blockquote", "pre", "figure", "details"}
NEARLY_ALL = 0.95
_SPACE = re.compile(r"\s+")


class _Lines(HTMLParser):
    """Collects lines as [text, tags, path of open elements, left out]."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        self.lines: list[list] = []
        self.parts: list[str] = []
        self.tags = self.elements = 0
        self.names = [""]  # by element number
        self.marked: dict[int, bool] = {}  # by element number: whether a whole name is a mark

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append([text, self.tags, [number for _, number, _ in self.open],
                               any(left_out for _, _, left_out in self.open)])
            self.tags = 0
        self.parts = []

    def _close(self, at: int) -> None:
        if any(tag not in _INLINE for tag, _, _ in self.open[at:]):
            self.end_line()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in _VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in _INLINE:
                self.end_line()
            return
        if tag not in _INLINE:
            self.end_line()
            names = [name for name, _, _ in self.open]
            if "p" in names:  # a block ends an open paragraph, and what is open in it
                self._close(len(names) - 1 - names[::-1].index("p"))
            elif names and names[-1] in _CLOSED_BY.get(tag, ()):
                self._close(len(names) - 1)
        values = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "aria-label"))
        marked = bool(_MARKS & set(re.split(r"[^a-z]+", values.lower())))
        hidden = any(name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", "")
                     for name, value in attrs)
        within = any(name in ("article", "main") for name, _, _ in self.open)
        self.elements += 1
        self.names.append("" if marked and tag == "article" else tag)  # comments can be articles too
        if marked and tag not in ("html", "body", "article", "main"):
            self.marked[self.elements] = bool(_MARKS & set(values.lower().split()))
        self.open.append((tag, self.elements, tag in _LEFT_OUT or hidden or tag == "header" and not within))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def smoothed(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian mean over neighbouring lines."""
    reach = int(3 * width)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return (np.convolve(ratios, weights)[reach:len(ratios) + reach]
            / np.convolve(np.ones(len(ratios)), weights)[reach:len(ratios) + reach])


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters; the threshold lies midway between their means."""
    values = np.log1p(smoothed(ratios))
    threshold = values.mean()
    for _ in range(50):
        dense = values >= threshold
        if dense.all():
            break
        moved = (values[dense].mean() + values[~dense].mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    return values >= min(threshold, values.max())


def _unmarked(lines: list[list], page: _Lines) -> list[list]:
    """Lines outside marked elements. A mark doesn't count on an element around the article, such as "has-sidebar".

    That is one around the largest article element; without any, one with most
    of the text and the main heading. If nothing else is left, no mark counts.
    """
    if not page.marked:
        return lines
    held: Counter = Counter()
    headed: set[int] = set()
    for text, _, path, _ in lines:
        for element in path:
            held[element] += len(text)
        if any(page.names[element] == "h1" for element in path):
            headed.update(path)
    article = max((element for element in held if page.names[element] in ("article", "main")), key=held.get, default=None)
    if article is not None:
        around = set(next(path[:path.index(article)] for _, _, path, _ in lines if article in path))
    else:
        most = sum(len(text) for text, *_ in lines) / 2
        around = {element for element, whole in page.marked.items()
                  if held[element] > most and (element in headed or not headed and not whole)}
    left_out = page.marked.keys() - around
    return [line for line in lines if left_out.isdisjoint(line[2])] or lines


def _region(lines: list[list], dense: np.ndarray, names: list[str]) -> int | None:
    """The element that holds the article, given each line's dense text; None for the whole page."""
    held: dict[int, float] = {}
    counts: Counter = Counter()
    for (_, _, path, _), size in zip(lines, dense.tolist()):
        counts.update(path)
        for element in path if size else ():
            held[element] = held.get(element, 0.0) + size
    total = dense.sum()
    articles = [element for element, size in held.items() if names[element] in ("article", "main") and size > total / 2]
    if articles:
        return max(element for element in articles if held[element] >= NEARLY_ALL * held[min(articles)])
    inmost = max((element for element, size in held.items() if size >= NEARLY_ALL * total), default=None)
    if inmost is None:
        return None
    path = next(path for _, _, path, _ in lines if inmost in path)
    path = path[:path.index(inmost) + 1]
    while path and (counts[path[-1]] == 1 or names[path[-1]] in _PARTS):  # a paragraph or a section, not a region
        path.pop()
    return path[-1] if path else None


def main_text(html: str | None) -> str:
    """The article's lines, joined by line breaks; empty for null, for empty pages, and where there is no text."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = _unmarked([line for line in page.lines if not line[3]], page)
    if not lines:
        return ""
    sizes = np.array([len(text) for text, *_ in lines], float)
    dense = dense_lines(sizes / np.array([max(tags, 1) for _, tags, *_ in lines]))
    region = _region(lines, sizes * dense, page.names)
    return "\n".join(text for text, _, path, _ in lines if region is None or region in path)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``doc`` (the page's columns, or those in ``keep``), the main ``text`` and its length ``n_chars``."""
    def compute(sources):
        return ((text, len(text)) for text in map(main_text, sources))

    return annotate(pages, compute, "text string, n_chars bigint", text=html, keep=keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"]).select(
        "doc.page_id", "doc.url", "text", "n_chars")
