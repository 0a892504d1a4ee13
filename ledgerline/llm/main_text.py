"""Main text of web pages, without page furniture and site templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices, texts
from ledgerline.sources.writer import materialize

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
_SPACE = re.compile(r"[\s]+")
#: Elements without content, and those whose content is not markup.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in _RAW}
#: Elements that are never main text.
_FURNITURE = frozenset("head nav header footer aside form button select dialog menu object canvas audio video map template svg".split()) | _RAW
#: The same by role, and by class names and ids.
_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|form|dialog|alert|menu)", re.I)
_NAMES = re.compile(r"(?:^|(?<=[\s\"']))(?:class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: Words of which a name must hold one to mean furniture.
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs header footer sidebar "
    "cookie cookies consent notice popup modal newsletter subscribe share sharing social related recommended comment comments disqus replies login signup search".split()
)
#: Words that may stand beside them. Any other word gives the name another meaning: has-sidebar, no-comments, social-studies.
_PLAIN_WORDS = frozenset(
    "area articles bar body block box btn button buttons container form global google icons inner item items links list main media mobile module outer overlay panel posts "
    "primary secondary section site slot stories sub thread top bottom unit widget widgets wrap wrapper".split()
)
#: Words that do so except beside "header", since the header of an article holds its title.
_ARTICLE_WORDS = frozenset("article blog entry news page post story".split())
#: Elements that only their own name makes furniture.
_NEVER_SKIPPED = frozenset(("body", "html", "article", "main"))
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: Elements that stay inside the line; all others start a new block.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a following one of the same kind ends.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
    **dict.fromkeys(("tbody", "thead", "tfoot"), {"tbody", "thead", "tfoot", "tr", "td", "th"}),
}
#: Elements that end an open paragraph.
_ENDS_P = frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section "
    "summary table ul".split()
)
#: Elements that hold writing; a short one may recur on a site without being part of its template.
_WRITING = _INLINE | frozenset("article body br dd dt h1 h2 h3 h4 h5 h6 html li main p pre td th tr blockquote tbody".split())


@lru_cache(100_000)
def _means_furniture(name: str) -> bool:
    """Whether a single class name or id says that an element is furniture."""
    # Single letters are prefixes or sizes, as in c-footer and ad-300x250.
    words = {word for word in re.split(r"[\W\d_]+", name.lower()) if len(word) > 1}
    found = words & _FURNITURE_WORDS
    return bool(found) and words <= found | _PLAIN_WORDS | (frozenset() if "header" in found else _ARTICLE_WORDS)


def _named_furniture(attributes: str) -> bool:
    return any(_means_furniture(name) for value in _NAMES.findall(attributes) for name in value.strip("\"'").split())


class _Element:
    __slots__ = ("name", "parts", "article", "within")

    def __init__(self, name: str, within: int = 0):
        self.name, self.parts, self.article = name, [], name in ("article", "main")
        #: Number of the innermost furniture that holds the parts, 0 for none.
        self.within = within


def _end_open(stack: list[_Element], name: str) -> None:
    """Take off the stack what the start of an element ends although it has no end tag."""
    ends = _CLOSES.get(name, frozenset())
    # Cells and rows end with everything in them, list items only across plain containers.
    in_table = "td" in ends
    first = None
    for i in range(len(stack) - 1, 0, -1):
        other = stack[i].name
        if other in ends:
            first = i
        elif other == "table" or not (in_table or other in _INLINE or other in ("p", "div", "address")):
            break
    if first is not None:
        del stack[first:]
    if name in _ENDS_P:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name == "p":
                del stack[i:]
                break
            # Those that end paragraphs have none open around them.
            if stack[i].name in _ENDS_P or stack[i].name in ("td", "th", "caption", "button", "object"):
                break


def parse(html: str) -> _Element:
    """The element tree below the root; furniture is left empty, open elements end with their parent.

    An element around the page's article is no furniture, whatever its name. If
    the page marks several articles, those within the least furniture count, so
    that lists of comments or of other articles beside it stay out.
    """
    root = _Element("html")
    # By number: the element, the number of the furniture around it, how deep it is. Numbers, since references upwards would keep trees alive.
    skipped: list[tuple[_Element, int, int]] = [(root, 0, 0)]
    # For each kind, the numbers of the furniture around its elements.
    articles: dict[str, set[int]] = {"article": set(), "main": set()}
    stack, at = [root], 0
    while match := _MARKUP.search(html, at):
        start, (closing, name, attributes) = match.start(), match.groups()
        if start > at:
            stack[-1].parts.append(html[at:start])
        at = match.end()
        if not name:
            continue
        name = name.lower()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
            continue
        if stack[-1].name == "head" and name not in _RAW and name not in _VOID and name != "template":
            stack.pop()
        if name in _ENDS_P or name in _CLOSES:
            _end_open(stack, name)
        if name in _VOID:
            if name not in _INLINE:
                stack[-1].parts.append(None)
            continue
        if name in _RAW:
            # What looks like a tag in there is none, only the element's own end counts.
            if not attributes.endswith("/"):
                end = _RAW_END[name].search(html, at)
                at = end.end() if end else len(html)
            stack[-1].parts.append(None)
            continue
        named = bool(attributes) and _named_furniture(attributes)
        furniture = name in _FURNITURE or bool(attributes) and name not in _NEVER_SKIPPED and bool(named or _ROLES.search(attributes) or _HIDDEN.search(attributes))
        if furniture and attributes.endswith("/"):
            if name not in _INLINE:
                stack[-1].parts.append(None)
            continue
        within = stack[-1].within
        if furniture:
            element = _Element(name, len(skipped))
            skipped.append((element, within, skipped[within][2] + 1))
        else:
            element = _Element(name, within)
            # An article that is named a comment or an advert is not what its page is about.
            if name == "main" or name == "article" and not named:
                articles[name].add(within)
        stack[-1].parts.append(element)
        stack.append(element)
    if at < len(html):
        rest = html[at:]
        stack[-1].parts.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", rest))
    kept = {0}
    for places in articles.values():
        least = min((skipped[i][2] for i in places), default=0)
        for i in places:
            while i not in kept and skipped[i][2] <= least:
                kept.add(i)
                i = skipped[i][1]
    for i, (element, _, _) in enumerate(skipped):
        if i not in kept:
            element.parts = []
    return root


def _walk(root: _Element, dropped: frozenset[int] = frozenset(), seen: dict[int, int] | None = None) -> str:
    """Text of the blocks below an element, one per line.

    ``seen`` receives the hashes of subtrees that could belong to a template,
    with the length of their text; subtrees with hashes in ``dropped`` are left out.
    """
    blocks: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := _SPACE.sub(" ", unescape("".join(line))).strip():
            blocks.append(text)
        line.clear()

    # An explicit stack, since pages may nest deeper than Python calls can.
    todo: list = [(root, 0)]
    while todo:
        item, begun = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif begun:
            end()
            if item.name not in _WRITING:
                subtree = xxhash.xxh3_64_intdigest("\n".join([item.name, *blocks[begun - 1 :]])) >> 1
                if seen is not None and len(blocks) >= begun:
                    seen[subtree] = sum(map(len, blocks[begun - 1 :]))
                if subtree in dropped:
                    del blocks[begun - 1 :]
        else:
            if item.name not in _INLINE:
                end()
                todo.append((item, len(blocks) + 1))
            todo.extend((part, 0) for part in reversed(item.parts))
    end()
    return "\n".join(blocks)


def _articles(root: _Element) -> _Element:
    """The outermost article or main elements if the page marks any, else the page."""
    found, todo = _Element("html"), [root]
    while todo:
        item = todo.pop()
        if item.article:
            found.parts.append(item)
        else:
            todo.extend(x for x in reversed(item.parts) if isinstance(x, _Element))
    return found if found.parts else root


def main_text(html: str, dropped: frozenset[int] = frozenset(), seen: dict[int, int] | None = None) -> str:
    """The main text of one page, see :func:`extract_main_text`."""
    return _walk(_articles(parse(html)), dropped, seen)


#: Share of a page's text from which a container is what the page is about, though other pages repeat it.
LARGEST_BLOCK = 0.6


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        rows = []
        for key, host, html in zip(batch.column("page_key").to_pylist(), batch.column("host").to_pylist(), texts(batch.column("html"))):
            seen: dict[int, int] = {}
            text = main_text(html, seen=seen)
            page_text = xxhash.xxh3_64_intdigest(text) >> 1
            rows += [(key, host, subtree, page_text) for subtree, size in seen.items() if size < LARGEST_BLOCK * len(text)]
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["page_key", "host", "subtree", "page_text"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        found = [main_text(html, frozenset(x or ())) for html, x in zip(texts(batch.column("html")), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """Extract the article of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments go by element name, role and class name. What a site
    repeats without saying so is found by counting: subtrees of container
    elements (``div``, ``section``, ``ul``, ...) are hashed and counted per host,
    and those in at least ``min_pages`` different page texts are deleted, however
    large the host is. Copies of a page have one text and count once, so an
    article that recurs as a whole stays. So does a container with most of its
    page's text, as in pages that differ in a date or a counter only. Paragraphs
    and headings are never counted as template, however often they recur.

    ``pages`` needs page_id, url and html; other columns are ignored. A null or
    empty page has an empty text; pages without a host in their url form one
    group. Repeated rows give equal texts.

    Returns page_id, url and text: one line per block, character references
    decoded, white space inside a block as one space.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page_key"), host.alias("host"))
    subtrees = materialize(pages.mapInArrow(_subtrees, "page_key long, host string, subtree long, page_text long"), "page-subtrees")
    holders = subtrees.select("host", "subtree", "page_text").distinct()
    common = holders.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).select("host", "subtree")
    template = subtrees.join(common, ["host", "subtree"]).groupBy("page_key").agg(F.collect_set("subtree").alias("template"))
    return pages.drop("host").join(template, "page_key", "left").mapInArrow(_extract, _output(pages))


def _output(pages: DataFrame) -> str:
    kinds = dict(pages.dtypes)
    return f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
