"""Main text of web pages by tag-path ratios.

Text that shares a root-to-leaf tag path tends to be all content or all boilerplate. For each path,
text length and punctuation are summed and divided by its number of blocks; both ratios are smoothed
over the page, fused and thresholded. The element around all chosen blocks is the article, and every
block in it is kept, whatever its length, with the headline beside it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.tables import read_table, spread

ship_by_value(__name__)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img br td th".split())
#: Elements whose text never belongs to an article.
UNWANTED = frozenset("nav header footer aside form script style noscript template head title svg math iframe object "
                     "button select textarea menu dialog audio video canvas".split())
#: The same for words in class, id and role attributes.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "pager sidebar aside complementary header masthead footer contentinfo comment comments commentlist disqus respond "
    "reply replies related recommended share sharing social newsletter subscribe signup login search widget toolbar "
    "copyright disclaimer skip".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond reply replies".split())
#: An opening tag ends an open element of these kinds first, as browsers do.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
# Comments, declarations, elements whose content isn't markup, and tags with quoted attribute values.
# A comment or such element that never ends runs to the end of the page. Possessive repeats keep
# the search linear on broken markup.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*+>|<(?P<raw>script|style|textarea|title|noscript|iframe)\b(?:.*?</(?P=raw)\s*>|.*)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(?=/?[a-z])(?:[^>]*+>|.*)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


class _Blocks:
    """Splits a page into text blocks, each with its tag path and enclosing elements."""

    def __init__(self) -> None:
        self.open: list[tuple[str, int, bool]] = []  # tag, element number, unwanted
        self.tags: list[str] = []
        self.blocks: list[tuple[str, tuple[int, ...], str]] = []
        self.text: list[str] = []
        self.place: list[tuple[str, int, bool]] = []

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.blocks.append(("/".join(t for t, _, _ in self.place if t not in INLINE),
                                tuple(n for _, n, _ in self.place), text))
        self.text = []

    def _unwanted(self, tag: str, attributes: str) -> bool:
        if tag in UNWANTED:
            return True
        names = set()
        for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
            if key.lower() == "hidden":
                return True
            if key.lower() in ("class", "id", "role"):
                for name in "".join(values).split():
                    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
                    if not {"has", "with", "no", "without"} & set(parts):
                        names.update(parts)
        return bool(names & (COMMENT_NAMES if tag in ("html", "body", "main", "article") else UNWANTED_NAMES))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag in INLINE:
                self.text.append(" ")
            else:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            if any(t == "p" for t, _, _ in self.open):
                self._close("p")
        elif tag in ("td", "th"):
            self.text.append(" ")
        for other in CLOSES.get(tag, ()):
            self._close(other, stop=("ul", "ol", "dl", "table", "select"))
        self.open.append((tag, len(self.tags), (bool(self.open) and self.open[-1][2]) or self._unwanted(tag, attributes)))
        self.tags.append(tag)

    def _close(self, tag: str, stop: tuple[str, ...] = ("table", "article", "main", "body")) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in stop:
                return

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag, stop=())

    def _data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        if not self.text:
            self.place = list(self.open)
        self.text.append(data)

    def split(self, html: str) -> list[tuple[str, tuple[int, ...], str]]:
        done = 0
        for m in _MARKUP.finditer(html):
            if m.start() > done:
                self._data(html[done:m.start()])
            done = m.end()
            slash, tag, attributes = m.group(2, 3, 4)
            if tag:
                if slash:
                    self._end(tag.lower())
                else:
                    self._start(tag.lower(), attributes)
        self._data(html[done:])
        self._end_block()
        return self.blocks


def path_ratios(blocks, width: float = 1.0) -> np.ndarray:
    """Smoothed and fused text and punctuation ratio of each block's tag path."""
    length, marks, count = Counter(), Counter(), Counter()
    for path, _, text in blocks:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    around = np.exp(-0.5 * (np.arange(-2, 3) / width) ** 2)
    smooth = lambda x: np.convolve(np.concatenate([x[:1], x[:1], x, x[-1:], x[-1:]]), around / around.sum(), "valid")
    text = smooth(np.array([length[p] / count[p] for p, _, _ in blocks], float))
    punctuation = smooth(np.array([(marks[p] + 1) / count[p] for p, _, _ in blocks], float))
    return text * punctuation


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for null, empty and text-free pages."""
    parser = _Blocks()
    blocks = parser.split(html or "")
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    chosen = ratios >= min(ratios.std(), ratios.max())
    inside: dict[int, int] = defaultdict(int)
    for (_, elements, text), good in zip(blocks, chosen, strict=True):
        if good:
            for element in elements:
                inside[element] += len(text)
    total = sum(len(text) for (_, _, text), good in zip(blocks, chosen, strict=True) if good)
    around = [e for e, n in inside.items() if n >= 0.9 * total and parser.tags[e] not in INLINE and parser.tags[e] != "p"]
    named = [e for e in around if parser.tags[e] == "article"] or [e for e in around if parser.tags[e] == "main"]
    root = max(named or [e for e in around if inside[e] == total], default=None)
    title = None if named or root is None else _headline(parser.tags, blocks, root)
    return "\n".join(text for k, (_, elements, text) in enumerate(blocks) if root is None or root in elements or k == title)


def _headline(tags: list[str], blocks, root: int) -> int | None:
    """The last heading before element ``root`` that stands beside it, by itself or in a wrapper."""
    first = next(k for k, (_, elements, _) in enumerate(blocks) if root in elements)
    if any(tags[e] == "h1" for _, elements, _ in blocks if root in elements for e in elements):
        return None
    outer = blocks[first][1][:blocks[first][1].index(root)]
    held = Counter(e for _, elements, _ in blocks for e in elements)
    beside = next((e for e in reversed(outer) if held[e] > held[root]), None)  # wrappers of the root alone don't count
    for tag in ("h1", "h2"):
        for k in range(first - 1, -1, -1):
            elements = blocks[k][1]
            at = next((i for i, e in enumerate(elements) if tags[e] == tag), None)
            if at is not None and beside in (elements[:at] or (None,))[-2:]:
                return k
    return None


def extracted_text(html: Column) -> Column:
    """``main_text`` of each page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)
    return extract.asNondeterministic()(html)


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = spread(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return (pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
