"""The main text of web pages, by deducing the template that pages of one host share.

Elements and texts of a host's pages are grouped by how often each occurs on each page. Those of a group that occurs on
most pages of one layout, in the same order, belong to the template; what changes from page to page fills its slots. Groups
nest as their elements do. From the whole page inwards, the slot that holds most of the changing text is followed as long as one
does; the last of them is the main text's. Tags and names such as ``article`` or ``sidebar`` only tip the balance there.

Pages too few to share a template are read by tags and names alone: what their article holds, or all text if there is none, less
the parts set aside for menus, adverts and the like. These never set aside an element around the page's article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.rows import batches_of, rows

#: Pages of a host that are compared with each other; larger hosts are dealt into several such groups.
PAGES_PER_GROUP = 64
#: The list of larger hosts is broadcast if it is no longer than this; otherwise pages are shuffled once more to join it.
BROADCAST_HOSTS = 500_000
#: A text must be on so many different pages to count as part of the template.
TEMPLATE_PAGES = 3
#: And on such a share of the different pages of one layout.
TEMPLATE_SHARE = 0.75
#: Inside articles, on pages with so many different headlines. Pages with fewer may be versions of one article, whose common
#: paragraphs are its own text.
TEMPLATE_HEADLINES = 10

#: Quotes count only after an equals sign. Markup that never ends takes the rest of the page, so no page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr acronym".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FLOW = set("p h1 h2 h3 h4 h5 h6 li dd dt tr td th".split())
MAIN = {"article", "main"}
ASIDE = set("nav header footer aside form head menu dialog button select iframe object figure-nav".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement banner sidebar comment comments reply replies cookie cookies notice "
                  "consent nav navigation navbar menu footer header promo promotion related share sharing social newsletter "
                  "subscribe breadcrumb breadcrumbs popup modal sponsor sponsored widget disqus pagination login".split())
#: Words that may stand beside those in a name. Others change its meaning, as in ``with-sidebar`` or ``related-work``.
FILLING = set("site page main top bottom left right primary secondary global list item items box block bar wrapper wrap inner "
              "outer container area section slot unit links link buttons posts articles stories form message text".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())


#: How much more the text of an article, and how much less that of a set-aside element, counts in the choice of a slot.
HINT = 4


class Element:
    """An element of a page that holds blocks. ``role`` is equal for elements in the same place of different pages."""

    __slots__ = ("parent", "tag", "hint", "role", "children", "size")

    def __init__(self, parent: Element | None, tag: str, hint: float = 1) -> None:
        self.parent, self.tag, self.hint, self.size = parent, tag, hint, 0
        self.children: dict[str, list[Element]] = {}
        self.role = 0
        if parent is not None:
            alike = parent.children.setdefault(tag, [])
            self.role = hash((parent.role, tag, len(alike)))
            alike.append(self)


class Piece(NamedTuple):
    """A block of text: a hash of the elements around it, whether it is in an article and set aside, its text, and the
    innermost element."""

    path: int
    main: bool
    aside: bool
    text: str
    element: Element


def set_aside(tag: str, attributes: str, main: bool) -> bool:
    """Whether an element seems to be for something other than the page's own text, by its tag, or by a class or id.

    An article's own header holds its headline, so it is not set aside; headings in articles have ids to link to.
    """
    if tag in ASIDE:
        return not (tag == "header" and main)
    if tag in MAIN or tag in ("body", "html") or main and tag in HEADINGS:
        return False
    names = (set(re.findall("[a-z]+", name)) for m in NAMED.findall(attributes) for name in "".join(m).lower().split())
    return any(words & ASIDE_NAMES and words <= ASIDE_NAMES | FILLING for words in names)


def free_article(found: list[Piece], outer: list[int], articles: list[int]) -> list[Piece]:
    """The pieces with ``aside`` as a truth value; elements around the page's article are not set aside.

    Pieces name the innermost set-aside element they are in, ``outer`` has the one around each of these, and ``articles``
    those around each article; 0 is none. If all articles are in such elements, the fullest is the page's. Text outside
    that is longer than this article counts as well.
    """
    freed: set[int] = set()
    if articles and 0 not in articles:
        sizes: Counter[int] = Counter()
        for p in found:
            sizes[p.aside if p.main or not p.aside else -1] += len(p.text)
        at = fullest = max(dict.fromkeys(articles), key=lambda a: sizes[a])
        while at:
            freed.add(at)
            at = outer[at]
        if sizes[0] > sizes[fullest]:
            found = [p._replace(main=False) for p in found]
    aside = [False]
    for element in range(1, len(outer)):
        aside.append(element not in freed or aside[outer[element]])
    return [p._replace(aside=aside[p.aside]) for p in found]


def pieces(html: str) -> list[Piece]:
    """The page's blocks of text in order, each with white space as single spaces and character references decoded."""
    found: list[Piece] = []
    # Tag, in an article, set-aside element, path, element.
    stack: list[tuple[str, bool, int, int, Element]] = [("", False, 0, 0, Element(None, ""))]
    outer, articles = [0], []
    opened: Counter[str] = Counter()
    held: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            _, main, aside, path, element = stack[-1]
            found.append(Piece(path, main, aside, text, element))

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    at = 0
    for m in TOKEN.finditer(html):
        held.append(html[at:m.start()])
        at = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4] or ""
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
        if tag in VOID and tag != "hr":
            continue
        named_aside = tag in INLINE and not closing and set_aside(tag, attributes, stack[-1][1])
        if tag in INLINE and not named_aside and not (closing and opened[tag]):
            continue
        flush()
        if closing:
            while opened[tag] and close() != tag:
                pass
        elif tag != "hr":
            while tag in FLOW and stack[-1][0] == "p":
                close()
            _, main, aside, path, element = stack[-1]
            hint = HINT if tag in MAIN and not main else 1
            if tag in MAIN and not main:
                articles.append(aside)
            if set_aside(tag, attributes, main):
                outer.append(aside)
                aside, hint = len(outer) - 1, 1 / HINT
            stack.append((tag, main or tag in MAIN, aside, hash((path, tag)), Element(element, tag, hint)))
            opened[tag] += 1
    held.append(html[at:])
    flush()
    return free_article(found, outer, articles)


def different(pages: list[list[Piece]]) -> list[list[Piece]]:
    """The pages without copies, which say nothing about what changes."""
    return list({tuple(p[:4] for p in page): page for page in pages}.values())


def template_texts(pages: list[list[Piece]]) -> set[tuple[int, str]]:
    """The texts that belong to the template, each with the elements around it.

    Texts and element paths with the same occurrences on each page form a class. A class is
    valid if it is on ``TEMPLATE_SHARE`` of the pages, ``TEMPLATE_PAGES`` at least, and its members come in the same order
    on all of these; the texts of valid classes are the template's. Texts inside an article count only if there are
    ``TEMPLATE_HEADLINES`` different headlines.
    """
    distinct = different(pages)
    support = max(TEMPLATE_PAGES, TEMPLATE_SHARE * len(distinct))
    if len(distinct) < support:
        return set()
    vectors: dict[tuple[int, str], dict[int, int]] = defaultdict(dict)
    for i, page in enumerate(distinct):
        for token, n in Counter((p.path, t) for p in page for t in (p.text, "")).items():
            vectors[token][i] = n
    classes: dict[tuple[tuple[int, int], ...], list[tuple[int, str]]] = defaultdict(list)
    for token, vector in vectors.items():
        if len(vector) >= support:
            classes[tuple(vector.items())].append(token)
    found: set[tuple[int, str]] = set()
    for vector, members in classes.items():
        wanted = set(members)
        orders = {tuple(dict.fromkeys(t for p in distinct[i] for t in ((p.path, ""), (p.path, p.text)) if t in wanted))
                  for i, _ in vector}
        if len(orders) == 1:
            found |= {m for m in members if m[1]}
    headlines = {next((p.text for p in page if p.main and not p.aside), "") for page in distinct}
    if len(headlines) < TEMPLATE_HEADLINES:
        found -= {(p.path, p.text) for page in distinct for p in page if p.main}
    return found


def measure(page: list[Piece], template: set[tuple[int, str]]) -> Element:
    """The page's outermost element, after noting in each element how much changing text it holds."""
    root = page[0].element
    while root.parent is not None:
        root = root.parent
    within, at = [root], 0
    while at < len(within):
        within[at].size = 0
        within += [child for alike in within[at].children.values() for child in alike]
        at += 1
    for p in page:
        p.element.size += 0 if (p.path, p.text) in template else len(p.text)
    for element in reversed(within[1:]):
        element.parent.size += element.size
    return root


def main_slot(pages: list[list[Piece]], template: set[tuple[int, str]]) -> int | None:
    """The role of the element that holds the main text on pages of one layout; None if no slot stands out.

    Elements of one tag inside a slot have places of their own in the template if most pages have the same number of them.
    Otherwise they repeat as the text goes on, like paragraphs, and belong to one slot. Elements that hold one block of text
    each are never followed.
    """
    inside = [measure(page, template) for page in different(pages)]
    least, found = max(TEMPLATE_PAGES, TEMPLATE_SHARE * len(inside)), None
    while len(inside) >= least:
        places: list[list[Element]] = []
        for tag in {tag for element in inside for tag in element.children} - FLOW:
            n, pages_with = Counter(len(e.children.get(tag, ())) for e in inside).most_common(1)[0]
            if n and pages_with >= least:
                places += map(list, zip(*(e.children[tag] for e in inside if len(e.children.get(tag, ())) == n)))
        weights = [sum(e.size * e.hint for e in place) for place in places]
        loose = sum(e.size - sum(c.size for tag, alike in e.children.items() if tag not in FLOW for c in alike) for e in inside)
        if not places or 2 * max(weights) <= sum(weights) + loose:
            break
        inside = places[weights.index(max(weights))]
        found = inside[0].role
    return found if found is not None and inside[0].tag not in ("html", "body") else None


def text_in_slot(page: list[Piece], slot: int, template: set[tuple[int, str]]) -> str | None:
    """The changing text of a slot; None if the page lacks it. Names never set aside all of it."""
    known: dict[Element | None, bool] = {None: False}

    def within(element: Element) -> bool:
        passed = []
        while element not in known and element.role != slot:
            passed.append(element)
            element = element.parent
        known.update(dict.fromkeys(passed, known.get(element, True)))
        return known.get(element, True)

    held = [p for p in page if within(p.element)]
    kept = [p for p in held if not p.aside] or held
    return " ".join(p.text for p in kept if (p.path, p.text) not in template) if held else None


def main_text(page: list[Piece], template: set[tuple[int, str]]) -> str:
    """By tags and names: the changing text that is not set aside, of the article, or of all the page if it has none."""
    article = any(p.main and not p.aside for p in page)
    return " ".join(p.text for p in page if p.main == article and not p.aside and (p.path, p.text) not in template)


def main_texts(pages: list[list[Piece]]) -> list[str]:
    """The main text of each of a host's pages.

    Pages that begin and end inside the same elements are of one layout and share a template, besides what most of all pages
    share; empty pages have none.
    """
    layouts: dict[tuple[int, int], list[list[Piece]]] = defaultdict(list)
    for page in pages:
        if page:
            layouts[page[0].path, page[-1].path].append(page)
    common = template_texts([p for p in pages if p])
    templates = {layout: common | template_texts(alike) if len(layouts) > 1 else common for layout, alike in layouts.items()}
    slots = {layout: main_slot(alike, templates[layout]) for layout, alike in layouts.items()}

    def text_of(page: list[Piece]) -> str:
        layout = page[0].path, page[-1].path
        text = None if slots[layout] is None else text_in_slot(page, slots[layout], templates[layout])
        return main_text(page, templates[layout]) if text is None else text

    return [text_of(page) if page else "" for page in pages]


_TEXTS = pa.schema([("key", pa.int64()), ("text", pa.string())])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for _, group in groupby(rows(batches, 100), key=itemgetter(0, 1)):
        keys, pages = [], []
        for _, _, key, html in group:
            keys.append(key)
            pages.append(pieces(html or ""))
            if len(pages) >= 5 * PAGES_PER_GROUP:  # many pages with one key; those held back are enough for a template
                done = 4 * PAGES_PER_GROUP
                yield from zip(keys[:done], main_texts(pages[:done]))
                keys, pages = keys[done:], pages[done:]
        yield from zip(keys, main_texts(pages))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: its key and ``text``, which is empty if there is none.

    Blocks of text are joined by one space in page order. A null page counts as empty. Pages without a host are compared
    with each other. Repeated rows get equal texts. Other columns are not looked at; an empty table gives no rows.

    Hosts with more than ``PAGES_PER_GROUP`` pages are dealt into groups of about that size by their keys, so no host fills a
    task, and a host's texts do not depend on the other hosts. Pages are shuffled once, unless ``BROADCAST_HOSTS`` is exceeded.
    """
    inputs = pages.select(
        F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit("")).alias("host"),
        F.col(key).cast("long").alias("key"), F.col(html).cast("string").alias("html"))
    sizes = inputs.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    groups = sizes.where(F.col("n") > PAGES_PER_GROUP).select("host", F.ceil(F.col("n") / PAGES_PER_GROUP).alias("groups"))
    if groups.count() <= BROADCAST_HOSTS:
        groups = F.broadcast(groups)
    part = F.pmod(F.xxhash64("key"), F.coalesce("groups", F.lit(1)))
    dealt = inputs.join(groups, "host", "left").select("host", part.alias("part"), "key", "html")
    grouped = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "key")
    return grouped.mapInArrow(lambda b: batches_of(_extract(b), _TEXTS), "key long, text string").withColumnRenamed("key", key)
