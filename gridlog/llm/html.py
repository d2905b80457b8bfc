"""Main text of web pages by the maximum-scoring run of their markup.

A page is read as a sequence of words and tags. Words score positive and tags negative; how
much a tag costs is learned from labelled pages: tags that stand mostly outside the main
text cost most. One linear scan finds the contiguous run with the highest total score.
The run is widened to the whole element around it, so that links, lists and short headings
at its ends stay. Inside it, elements that are never main text (menus, forms, adverts, notices,
comments and the like) are left out, and the rest becomes blocks of plain text.

Labelled pages come from any table of (html, main): here pages whose own markup names
their article serve as labels, a bounded number of them. The weights then apply to all
pages, also those without such markup.

Defined results: null and empty pages, and pages without words, have an empty text; an
element that is never closed ends with the element around it or the page, a paragraph also
at the next block, and a list item, cell or row at the next of its kind; repeated rows give
repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.llm.common import add_from_text

#: Labelled pages from which the weights are learned.
LABELLED_PAGES = 400

#: Most words that a tag may cost which can stand within a main text, such as those of links, lists and tables.
MOST_COST = 1.0

#: Elements that are never part of the main text.
LEFT_OUT = set("nav footer aside form script style noscript template svg math iframe object canvas audio video button select textarea dialog menu head title".split())
#: Class names, ids and roles that mark an element as something else than main text. Only whole names count.
LEFT_OUT_MARKS = set(
    """ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice notices
    alert popup modal overlay newsletter subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs
    sidebar aside related recommended share sharing social footer header masthead comment comments respond reply replies
    discussion disqus widget pager pagination toolbar skip
    ad-banner ad-container ad-slot cookie-banner cookie-consent cookie-notice newsletter-signup site-header site-footer
    page-footer site-navigation main-navigation nav-menu skip-link related-posts related-articles share-buttons social-share
    social-links comments-area comments-section comment-list comment-body comment-form disqus_thread contentinfo
    navigation-menu complementary""".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements whose text stands on its own; others (cells, links, emphasis) run on in their line.
BLOCKS = set(
    """p div section article main header h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr blockquote
    pre figure figcaption address hr center details summary fieldset body html""".split()
)
SPACED = {"br", "td", "th", "img", "wbr"} - {"wbr"}
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())

#: Elements that end an open paragraph.
ENDS_P = BLOCKS | HEADINGS | set("nav footer aside form dialog menu search".split())
#: Elements that the start of another one ends, and those that keep it from ending any further out.
_LISTS, _CELLS = BLOCKS - {"address", "div", "p"}, {"table", "template"}
ENDS = {
    "li": ({"li"}, _LISTS | {"td", "th", "menu", "nav", "aside", "footer"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _LISTS | {"td", "th", "menu", "nav", "aside", "footer"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, _CELLS | {"tr"})),
    "tr": ({"caption", "td", "th", "tr"}, _CELLS),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"caption", "td", "th", "tr", "thead", "tbody", "tfoot"}, _CELLS)),
}
P_ENDS = ({"p"}, _CELLS | {"td", "th", "caption", "button", "object"})

TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
      | <[!?/][^>]*>""",
    re.S | re.I | re.X,
)
MARKS = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def is_left_out(name: str, marks: set[str], inside: set[str]) -> bool:
    if name == "header":  # a page's header, but not the heading of its article
        return not inside & {"article", "main"}
    if name == "article":  # one inside another is a comment on it, if so marked
        return "article" in inside and bool(marks & LEFT_OUT_MARKS)
    return name in LEFT_OUT or name not in HEADINGS | {"body", "html", "main"} and bool(marks & LEFT_OUT_MARKS)


@dataclass(slots=True)
class Element:
    """An element of a page: its place in the page's parts, and the element around it."""

    name: str
    around: Element | None
    start: int
    end: int
    left_out: bool


def parse(html: str) -> list[tuple[str, str, Element]]:
    """The page as (kind, value, element around it): every text and every tag with its marks.

    The kind of a text inside a left-out element is "hidden".
    """
    out: list[tuple[str, str, Element]] = []
    page = Element("", None, 0, 0, False)
    elements, opened = [page], [page]
    at = 0
    for m in [*TOKENS.finditer(html), None]:
        text = html[at : m.start() if m else len(html)]
        if text:
            out.append(("text", text, opened[-1]))
        if m is None:
            break
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            out.append(("tag", "/" + name, opened[-1]))
            if any(e.name == name for e in opened):
                close(opened, name, len(out))
            continue
        if name in ENDS:
            end_open(opened, *ENDS[name], len(out))
        if name in ENDS_P:
            end_open(opened, *P_ENDS, len(out))
        marks = {w for found in MARKS.findall(m[4]) for w in "".join(found).lower().split()}
        out.append(("tag", " ".join([name, *sorted(marks & LEFT_OUT_MARKS)]), opened[-1]))
        if name not in EMPTY and not m[4].endswith("/"):
            left_out = is_left_out(name, marks, {e.name for e in opened})
            opened.append(Element(name, opened[-1], len(out) - 1, 0, left_out))
            elements.append(opened[-1])
    close(opened, "", len(out))
    keep_around_articles(elements, out)
    for e in elements[1:]:  # an element comes after the one around it
        e.left_out |= e.around.left_out
    return [("hidden" if kind == "text" and e.left_out else kind, value, e) for kind, value, e in out]


def keep_around_articles(elements: list[Element], parts: list[tuple[str, str, Element]]) -> None:
    """No element that contains the page's main element or its article is left out.

    Teasers and comments can be articles too: the page's own is the longest that stands in no
    left-out element, or else the longest that is not marked itself.
    """
    own = [e for e in elements if e.name == "main"]
    articles = [e for e in elements if e.name == "article" and " " not in parts[e.start][1]]
    if articles:
        within = {id(elements[0]): False}
        for e in elements[1:]:
            within[id(e)] = e.left_out or within[id(e.around)]
        length = [0, *accumulate(len(value) if kind == "text" else 0 for kind, value, _ in parts)]
        own.append(min(articles, key=lambda e: (within[id(e)], length[e.start] - length[e.end])))
    for e in own:
        while e:
            e.left_out = False
            e = e.around


def end_open(opened: list[Element], ended: set[str], kept: set[str], end: int) -> None:
    """Ends the outermost open element named in ``ended`` that lies inside the innermost one named in ``kept``."""
    last = None
    for at in range(len(opened) - 1, 0, -1):
        if opened[at].name in ended:
            last = at
        elif opened[at].name in kept:
            break
    while last and len(opened) > last:
        opened.pop().end = end


def close(opened: list[Element], name: str, end: int) -> None:
    """Ends the innermost open element of that name and all inside it."""
    while True:
        e = opened.pop()
        e.end = end
        if e.name == name:
            break


def tag_weights(pages: list[str]) -> dict[str, float]:
    """Costs of tags from pages whose markup names their article: the log of how much rarer they are inside it.

    Few labelled articles may hold a link, list or table, which says little about others. Only
    tags that start or end a left-out part can therefore cost more than ``MOST_COST``.
    """
    inside, outside = Counter(), Counter()
    for html in pages:
        within = 0
        for kind, value, _ in parse(html):
            if kind == "tag":
                if value in ("article", "main"):
                    within += 1
                elif value in ("/article", "/main"):
                    within -= 1
                else:
                    (inside if within else outside)[value] += 1
    a, b = sum(inside.values()) + 1, sum(outside.values()) + 1
    costs = {t: min(-0.01, log((inside[t] + 0.5) / a) - log((outside[t] + 0.5) / b)) for t in inside | outside}
    return {t: c if " " in t or t.lstrip("/") in LEFT_OUT else max(c, -MOST_COST) for t, c in costs.items()}


def widened(parts: list[tuple[str, str, Element]], start: int, end: int) -> tuple[int, int]:
    """The borders of the article around a run of parts, or else of the smallest element around it.

    Where that is the page itself, the run grows only to the ends of the blocks that it has begun.
    """
    whole = parts[start][2]
    while whole.around and whole.end < end:
        whole = whole.around
    article = whole
    while article and article.name != "article":
        article = article.around
    whole = article or whole
    if whole.name not in ("", "html", "body"):
        return whole.start, whole.end
    for e in (parts[start][2], parts[end - 1][2]):
        while e is not whole and e.around and e.around is not whole:
            e = e.around
        if e is not whole:
            start, end = min(start, e.start), max(end, e.end)
    borders = lambda part: part[0] == "tag" and part[1].lstrip("/").split(" ")[0] in BLOCKS | LEFT_OUT
    while start and not borders(parts[start]) and not borders(parts[start - 1]):
        start -= 1
    while end < len(parts) and not borders(parts[end - 1]) and not borders(parts[end]):
        end += 1
    return start, end


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the highest-scoring run and the element around it, joined by blank lines."""
    parts = parse(html or "")
    best, best_run, score, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, value, _) in enumerate(parts):
        if kind == "hidden":
            continue
        score += len(value.split()) if kind == "text" else weights.get(value, -0.5)
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, best_run = score, (start, i + 1)
    if not best:
        return ""
    blocks, block = [], []
    for kind, value, _ in [*parts[slice(*widened(parts, *best_run))], ("tag", "p", None)]:
        name = value.lstrip("/").split(" ")[0]
        if kind == "text":
            block.append(unescape(value))
        elif kind == "hidden":
            continue
        elif name in BLOCKS:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif name in SPACED:
            block.append(" ")
    return "\n\n".join(b for b in blocks if b)


def learn_weights(pages: DataFrame, labelled: int = LABELLED_PAGES) -> dict[str, float]:
    """Tag costs from the ``labelled`` pages with the smallest ids whose markup names an article.

    The ids are chosen first, so that only the chosen pages' markup leaves its task.
    """
    named = pages.where(F.col("page_id").isNotNull() & F.lower("html").rlike(r"<(article|main)\b"))
    ids = [r["page_id"] for r in named.select("page_id").orderBy("page_id").limit(labelled).collect()]
    chosen = named.where(F.col("page_id").isin(ids)).select("page_id", "html").orderBy("page_id", "html").limit(labelled)
    return tag_weights([r["html"] for r in chosen.collect()])


def extract(pages: DataFrame, weights: dict[str, float], html: str = "html", text: str = "text") -> DataFrame:
    """Replaces each page's markup by its main text."""

    def prepare():
        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([main_text(t.as_py(), weights) for t in texts], pa.string())]

        return compute

    return add_from_text(pages, html, prepare, [T.StructField(text, T.StringType())])
