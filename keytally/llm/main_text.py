"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped first, together with elements that by their name, class,
id or role are no part of an article.  A class, id or role no longer counts
once an ``<article>`` or ``<main>`` opens inside the element.  What is left is one line per block
element.  A line's weight is its length, outside of ``<article>`` and ``<main>``
without link text.  Weights are summed
over sliding windows of ``WINDOW`` lines: text starts where the sum surges from
zero and ends where it dives back.  Every stretch whose sum reaches
``SURGE_CHARS`` (or the page's highest sum, if less) is kept whole.  So are lines
between or after these that lie in the same element as most of the kept text, such
as a short last paragraph behind a list of links.

Defined cases: null and empty pages give an empty text.  Unclosed elements end
with their parent or the page, an unclosed comment or script with the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 3
SURGE_CHARS = 86

# As browsers read tags: a quote opens a value only behind "=", and a tag, comment
# or script that never ends takes in the rest of the page.  Nothing is tried twice.
_INSIDE = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|noscript|template|svg|iframe|title)(?=[\s/>])" + _INSIDE + r".*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)" + _INSIDE + r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: Elements that break lines.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that hold other blocks, by which lines belong together.
_LAYOUT = frozenset("article div main section".split())
#: Elements that never hold an article's text.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: The same by class, id or role; a name may have parts before or after, as in ``site-footer``.
ASIDE_NAMES = re.compile(
    r"(?:^|[-_])(?:ads?|advert(?:s|isements?|ising)?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notice|popup|promo(?:tion)?|related|replies|respond|"
    r"search|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[-_]?(?:\d+|area|bar|block|box|container|form|"
    r"inner|links|list|section|slot|unit|wrap(?:per)?)$)",
    re.I,
)
#: Names that only tell about other parts of the page, as in ``page-with-sidebar`` or ``content-sidebar-wrap``.
_ABOUT_OTHERS = re.compile(r"(?:^|[-_])(?:has|with|no|without)[-_]|(?:^|[-_])(?:content|main)[-_]sidebar[-_]?(?:box|container|inner|wrap(?:per)?)$", re.I)
#: Asides whose parts are often ``<article>`` elements of their own.
_HOLDS_ARTICLES = re.compile(r"(?:^|[-_])(?:comments?|related|replies|respond)(?:$|[-_])", re.I)
_KEPT = frozenset("article body html main h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _is_aside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element is an aside whatever it holds."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in _KEPT:
        return False
    return attributes.get("hidden", "false").lower() != "false" or bool(_NOT_SHOWN.search(attributes.get("style", "")))


def _aside_name(name: str, attributes: dict[str, str]) -> str:
    """The class, id or role that makes an element an aside, or an empty string."""
    if name in _KEPT:
        return ""
    names = (n for key in ("class", "id", "role") for n in attributes.get(key, "").split())
    return next((n for n in names if ASIDE_NAMES.search(n) and not _ABOUT_OTHERS.search(n)), "")


class Line(NamedTuple):
    text: str
    weight: int
    parent: int  # the layout element it lies in, 0 for the page itself


class _Skip:
    """An element that is left out, up to its end."""

    def __init__(self, name: str, named: str) -> None:
        self.name, self.named, self.depth = name, named, 1

    def ends_before(self, name: str, closing: bool, told: bool) -> bool:
        """Whether a tag shows that the element is over, or is no aside after all."""
        if self.name == "p":
            # Its end tag can be left out: any block ends it, and so does its parent's end.
            return name in BLOCKS and not (name == "p" and closing)
        if self.name == "li":
            self.depth += (name in ("ul", "ol")) * (-1 if closing else 1)
            return self.depth < 1 or self.depth == 1 and name == "li" and not closing
        around = name in ("article", "main") and not closing and bool(self.named)
        return around and not (told and _HOLDS_ARTICLES.search(self.named))

    def ends_with(self, name: str, closing: bool) -> bool:
        """Whether a tag is the element's end tag."""
        if self.name == "li":
            return name == "li" and closing and self.depth == 1
        if name == self.name:
            self.depth += -1 if closing else 1
        return self.depth < 1


def page_lines(html: str) -> list[Line]:
    """The text of every block outside asides."""
    lines: list[Line] = []
    parts: list[str] = []
    linked: list[str] = []
    layout: list[tuple[str, int]] = [("", 0)]
    skip, articles, links, elements = None, 0, 0, 0
    told = False  # whether the page's article has begun

    def end_line() -> None:
        nonlocal told
        text = " ".join(unescape("".join(parts)).split())
        if text:
            weight = len(text) if articles else max(0, len(text) - len(" ".join(unescape("".join(linked)).split())))
            lines.append(Line(text, weight, layout[-1][1]))
            told = told or weight >= SURGE_CHARS
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text and not skip:
            parts.append(text)
            if links:
                linked.append(text)

    at = 0
    for m in _TAG.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        name, closing = (m[4] or "").lower(), bool(m[3])
        if skip and name:
            if skip.ends_before(name, closing, told):
                skip = None
            elif skip.ends_with(name, closing):
                skip = None
                continue
        if skip:
            continue
        if name in BLOCKS:
            end_line()
        elif name in ("br", "td", "th"):
            add(" ")
        if name in _LAYOUT:
            if not closing:
                elements += 1
                layout.append((name, elements))
            elif layout[-1][0] == name:
                layout.pop()
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
            told = True
        elif name == "a":
            links = 0 if closing else 1
        if not closing and name and name not in _VOID:
            attributes = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(m[5] or "")}
            always = _is_aside(name, attributes, articles > 0)
            named = "" if always else _aside_name(name, attributes)
            if always or named:
                if name in _LAYOUT:
                    layout.pop()
                skip = _Skip(name, named)
    add(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The page's article, one line per block."""
    lines = page_lines(html or "")
    weights = [line.weight for line in lines]
    sums = [sum(weights[max(0, k - WINDOW + 1) : k + 1]) for k in range(len(lines))]
    needed = min(SURGE_CHARS, max(sums, default=0))
    kept = [False] * len(lines)
    start = 0
    while start < len(lines):
        if not sums[start]:
            start += 1
            continue
        end = start
        while end < len(lines) and sums[end]:
            end += 1
        if max(sums[start:end]) >= needed:
            last = end
            while not weights[last - 1]:
                last -= 1  # the window's tail holds no text
            kept[start:last] = [True] * (last - start)
        start = end
    held: Counter[int] = Counter()
    for line, k in zip(lines, kept, strict=True):
        held[line.parent] += line.weight * k
    home = max(held, key=held.get, default=0)
    begun = False
    out = []
    for line, k in zip(lines, kept, strict=True):
        begun = begun or k
        if k or begun and home and line.parent == home:
            out.append(line.text)
    return "\n".join(out)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text`` and ``n_chars``."""
    pages = pages.withColumn("html", F.col("html").cast("string"))
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("html")]
            columns = [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "text", "n_chars"])

    return pages.mapInArrow(run, StructType([*pages.select(*others).schema]).add("text", "string").add("n_chars", "long"))
