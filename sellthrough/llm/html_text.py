"""Extract the main text of web pages by the container that most pages of their host agree on.

Each page votes for the container of its article: the article or main element around most of its
text, or else the outermost container that adds only text of the article, such as the headline.
Containers are named by their path of tags and classes with numbers taken out.  The path with
most votes on a host is then used for all of its pages, so that a short article beside a long
unmarked sidebar is still found.  What often stands beside that path on a host is known too, so
that a page built differently is told from one with a short article, and goes by its own vote.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellthrough.llm.common import saved

MAIN_SHARE = 0.7      # the article lies around the innermost container with at least this share of the text
OWN_SHARE = 0.5       # a page goes by its own vote if its host's path holds less than this share of that text
LINKED_BLOCKS = 3     # linked headlines, authors and the like that an article may have; more are a menu
BESIDE_SHARE = 0.1    # containers beside the article are known from this share of the pages that voted for its path

# A tag that never ends takes the rest of the page.  What a part has matched it keeps, so that no page,
# however it is cut off, is read more than once.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)"""
                 r"""|<[!?][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""(?<![-\w])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DEEPEST = 512         # elements nested deeper are taken as neighbours, as browsers do
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template svg math".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article body div main section table td".split())
# A start tag that ends an open element of the listed kinds, unless one of the walls lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
WALLS = frozenset("ul ol dl table div article section main body".split())
NO_CONTENT_TAGS = frozenset("aside button dialog footer head menu nav select".split())
# Words in an element's class, id or role that mark it as something beside the article.
NO_CONTENT_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted promotion related respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split())
# Words that say nothing but what kind of element it is.
FORM_WORDS = frozenset("area bar block box button buttons container form inner item items link links list section wrap wrapper".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Those of them that also name layouts, as in "with-sidebar", and so may stand on what holds the article.
LAYOUT_WORDS = frozenset(
    "ad ads banner breadcrumb breadcrumbs footer masthead menu nav navbar navigation sidebar social toolbar "
    "widget".split())

# Words in a container's classes that mark it as a part of the article.
ARTICLE_WORDS = frozenset(
    "article body byline conclusion content dek entry excerpt headline heading intro introduction lead lede post "
    "standfirst story subtitle summary teaser text title".split())


@dataclass
class Mark:
    """An element named like something beside the article, and what it holds."""

    wrapper: bool           # only names of several words mark it, so it may lie around the article
    layout: bool            # and those words name layouts
    start: int              # unlinked letters of the page before it
    letters: int = 0        # and in it


@dataclass
class Element:
    """An open element: its path, whether it lies outside the article, and its blocks' numbers."""

    tag: str
    path: str
    aside: bool
    number: int = 0
    outside: bool = False
    mark: Mark | None = None


@dataclass
class Page:
    """Blocks of text outside menus and the like, with the containers around each."""

    blocks: list[tuple[str, tuple[int, ...], int]] = field(default_factory=list)   # text, containers, link letters
    paths: list[str] = field(default_factory=list)                                # path of each container
    names: list[str] = field(default_factory=list)                                # its tag and classes


def _attribute(values: tuple[str | None, ...]) -> str:
    return next(filter(None, values), "")


def _is_outside(tag: str, within: list[Element]) -> bool:
    """Whether an element's tag alone says that it is not part of an article."""
    return tag in NO_CONTENT_TAGS or tag == "header" and not any(e.tag in ("article", "main") for e in within)


def _is_marked(tag: str, attribute: str, name: list[str], in_article: bool) -> bool:
    """Whether a name tells of something beside the article.

    Headings are often named after their text, and so are sections of an article, as in
    "related-work": there, and in paragraphs, all of the name must tell so.
    """
    if NO_CONTENT_WORDS.isdisjoint(name) or tag in TEXT_TAGS and attribute == "id":
        return False
    return not (tag in TEXT_TAGS or in_article and attribute == "id") or (NO_CONTENT_WORDS | FORM_WORDS).issuperset(name)


def _mark(tag: str, attributes: str, letters: int, in_article: bool = False) -> Mark | None:
    """The mark of an element whose names or tag say that it may lie beside the article."""
    if tag == "form":
        return Mark(True, True, letters)
    if tag in ("html", "body", "main", "article", "header") or not attributes:
        return None
    names = [(found[1].lower(), [word.lower() for word in WORD.findall(name)])
             for found in NAMES.finditer(attributes) for name in _attribute(found.groups()[1:]).split()]
    marked = [name for attribute, name in names if _is_marked(tag, attribute, name, in_article)]
    if not marked:
        return None
    wrapper = all(len(name) > 1 for name in marked)
    return Mark(wrapper, wrapper and all(LAYOUT_WORDS.issuperset(NO_CONTENT_WORDS.intersection(n)) for n in marked), letters)


def _around_article(marks: list[Mark], holders: list[int], letters: int, is_empty: bool) -> frozenset[int]:
    """Numbers of the marked elements that hold the article after all."""
    found = {k for k, m in enumerate(marks) if k in holders or m.layout and 2 * m.letters > letters}
    if is_empty and not found:
        found = {k for k, m in enumerate(marks) if m.wrapper}
    return frozenset(found)


def parse(html: str, around: frozenset[int] | None = None) -> Page:
    """The text blocks of a page; unclosed and stray tags are mended as browsers do.

    Elements named like something beside the article are left out, unless they hold its article or
    main element or, named like a layout, most of the unlinked text.  These are found in a first
    pass and are then given by their numbers as ``around``.
    """
    page = Page(paths=[""], names=[""])
    stack = [Element("", "", False)]
    holders: tuple[int, ...] = (0,)
    held: list[str] = []
    links = 0
    position, in_link = 0, False
    marks: list[Mark] = []
    letters = 0                                   # unlinked, in all but elements whose tag is outside the article
    articles: dict[str, list[int]] = {}           # marked elements around the first article and main element

    def opened(tag: str, attributes: str) -> Element:
        above = stack[-1]
        element = Element(tag, above.path, above.aside, outside=above.outside or _is_outside(tag, stack))
        element.aside |= element.outside
        if not element.outside:
            if mark := _mark(tag, attributes, letters, bool(articles) and any(e.tag in ("article", "main") for e in stack)):
                element.mark = mark
                marks.append(mark)
                element.aside |= len(marks) - 1 not in (around or ())
            elif tag in ("article", "main") and tag not in articles and not (tag == "article" and _mark("", attributes, 0)):
                articles[tag] = [k for k, m in enumerate(marks) if any(e.mark is m for e in stack)]
        return element

    def left(elements: list[Element]) -> None:
        for element in elements:
            if element.mark:
                element.mark.letters = letters - element.mark.start

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(held).split())
        if text:
            page.blocks.append((text, holders, min(links, len(text))))
        held.clear()
        links = 0

    def close(depth: int) -> None:
        nonlocal holders
        end_block()
        outermost = next((e.number for e in stack[depth:] if e.number), None)
        if outermost:
            holders = holders[:holders.index(outermost)]
        left(stack[depth:])
        del stack[depth:]

    def add(end: int) -> None:
        nonlocal links, letters
        if end > position and not in_link and not stack[-1].outside:
            letters += len(html[position:end].strip())
        if end > position and not stack[-1].aside:
            text = unescape(html[position:end])
            held.append(text)
            links += len(text) * in_link

    while match := TAG.search(html, position):
        add(match.start())
        position = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, position)
            position = end.end() if end else len(html)
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br" or tag == "hr":
            held.append(" ")
        if tag in VOID:
            if tag == "hr":
                end_block()
            continue
        if tag not in BLOCKS:        # only those that lie outside the article are kept track of
            if closing and stack[-1].tag == tag:
                left([stack.pop()])
            elif not closing:
                element = opened(tag, attributes)
                if stack[-1].tag == tag or element.outside > stack[-1].outside or element.mark:
                    stack.append(element)
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth)
            elif tag == "p":
                end_block()
            continue
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag == "p" or stack[k].tag in ENDS.get(tag, ()):
                close(k)
                break
            if stack[k].tag in WALLS:
                break
        end_block()
        if len(stack) >= DEEPEST:
            close(DEEPEST - 1)
        element = opened(tag, attributes)
        path = element.path
        if tag in CONTAINERS:
            found = CLASS.search(attributes)
            classes = sorted({re.sub(r"\d+", "", c) for c in _attribute(found.groups()).split()} - {""}) if found else []
            name = ".".join([tag, *classes])
            element.path = "/".join(filter(None, [path, name]))
            if not element.aside:
                element.number = len(page.paths)
                page.paths.append(element.path)
                page.names.append(name)
                holders = (*holders, element.number)
        stack.append(element)
    add(len(html))
    end_block()
    left(stack)
    if around is None and marks:
        holders_of_article = articles.get("main", articles.get("article", []))
        if found := _around_article(marks, holders_of_article, letters, not page.blocks):
            return parse(html, found)
    return page


def _is_article_part(name: str) -> bool:
    return any(word.lower() in ARTICLE_WORDS for word in WORD.findall(name.partition(".")[2]))


def main_container(page: Page, known_beside: frozenset[str] = frozenset()) -> tuple[int, int]:
    """Number of the container of the page's article, and the length of its unlinked text.

    Blocks in containers with the paths ``known_beside`` do not count.  0 stands for the whole page.
    """
    blocks = page.blocks
    if known_beside:
        blocks = [b for b in blocks if known_beside.isdisjoint(page.paths[h] for h in b[1])]
    letters = [0] * len(page.paths)
    around = {0: (0,)}
    for text, holders, links in blocks:
        for depth, holder in enumerate(holders):
            letters[holder] += len(text) - links
            if holder not in around:
                around[holder] = holders[:depth + 1]
    if not letters[0]:
        return 0, 0
    best = max(k for k, n in enumerate(letters) if n >= MAIN_SHARE * letters[0])
    chain = around[best]
    if marked := [h for h in chain if page.names[h].partition(".")[0] in ("article", "main")]:
        best, outers = marked[-1], marked[:-1]
    else:
        outers = chain[:-1]
    # Blocks by how far down the chain they lie, each with its first container apart from the chain.
    branches: dict[int, list[tuple[str, int, int | None]]] = {}
    for text, holders, links in blocks:
        depth = bisect_left(range(min(len(holders), len(chain))), True, key=lambda d: holders[d] != chain[d])
        branches.setdefault(depth, []).append((text, links, holders[depth] if depth < len(holders) else None))
    at = chain.index(best)
    for outer in reversed(outers):
        above = chain.index(outer)
        added = [block for depth in range(above + 1, at + 1) for block in branches.get(depth, ())]
        linked = sum(2 * links > len(text) for text, links, _ in added)
        if linked > LINKED_BLOCKS or not all(_is_article_part(page.names[h]) for *_, h in added if h):
            break
        if added:
            best = outer
        at = above
    return best, letters[best]


def vote(page: Page) -> tuple[str, int, list[str]]:
    """Path of the article's container, its text's length, and the paths of containers beside it."""
    best, letters = main_container(page)
    path = page.paths[best]
    inside = {h for _, holders, _ in page.blocks if best in holders for h in holders}
    beside = {next((page.paths[h] for h in holders if h not in inside), path)
              for _, holders, _ in page.blocks if best not in holders}
    return path, letters, sorted(beside - {page.paths[h] for h in inside})


def main_text(page: Page, path: str | None, beside: Iterable[str] = ()) -> str:
    """The blocks inside all containers with a path.

    The page's own vote counts where it lacks the path, or where the path holds clearly less of the
    text that does not lie in containers known to stand ``beside`` it.
    """
    wanted = {k for k, p in enumerate(page.paths) if p == path}
    held = [b for b in page.blocks if wanted & set(b[1])]
    own, letters = main_container(page, frozenset(beside) if held else frozenset())
    if not held or sum(len(text) - links for text, _, links in held) < OWN_SHARE * letters:
        held = [b for b in page.blocks if own in b[1] and not (held and any(page.paths[h] in beside for h in b[1]))]
    return "\n\n".join(text for text, *_ in held)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [vote(parse(html.as_py() or "")) for html in batch.column(1)]
        paths, letters, beside = zip(*votes) if votes else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(paths, pa.string()), pa.array(letters, pa.int64()),
             pa.array(beside, pa.list_(pa.string()))], names=["host", "path", "letters", "beside"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse(html.as_py() or ""), path.as_py(), beside.as_py() or ())
                 for html, path, beside in zip(batch.column(2), batch.column(3), batch.column(4))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page.

    Returns the id, url, text and n_chars, one row per input row.  A text is the article's blocks
    joined by an empty line, with white space inside a block turned into single spaces.  Null and
    empty pages have an empty text; a page that is cut off inside a tag ends before that tag.  Pages whose url names no host, and pages with little or nothing
    in the path their host agrees on, go by their own vote.  Ties between paths go to the one with more
    text, then to the first by name.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col(url), HOST, 1)), F.lit(""))
    hosted = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    votes = saved(hosted.where("host is not null and html <> ''").select("host", "html")
                  .mapInArrow(_votes, "host string, path string, letters long, beside array<string>")
                  .where("letters > 0"), "page-votes")
    paths = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("letters").alias("letters"))
    order = F.struct((-F.col("votes")).alias("votes"), (-F.col("letters")).alias("letters"), "path")
    chosen = saved(paths.groupBy("host").agg(F.min(order).alias("best"))
                   .select("host", "best.path", (-F.col("best.votes")).alias("votes")), "host-paths")
    # Only what stands on a good part of a host's pages is kept, which bounds the list.
    beside = (votes.select("host", "path", F.explode("beside").alias("other")).groupBy("host", "path", "other").count()
              .join(chosen, ["host", "path"]).where(F.col("count") >= BESIDE_SHARE * F.col("votes"))
              .groupBy("host").agg(F.sort_array(F.collect_list("other")).alias("beside")))
    agreed = saved(chosen.join(beside, "host", "left").select("host", "path", "beside"), "host-layouts")
    kinds = dict(hosted.dtypes)
    return (hosted.join(agreed, "host", "left").select("id", "url", "html", "path", "beside")
            .mapInArrow(_texts, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long")
            .withColumnsRenamed({"id": id, "url": url}))
