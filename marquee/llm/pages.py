"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged into one tree of elements. Text that hardly differs from page to page has a low importance
there and belongs to the site, not to the page. An element is noise if it and all elements below it have a low importance,
so the text that goes is that of the leaves, and how the elements above them vary in layout never changes it. Tags and
class names settle what differs on every page and still belongs to the site, such as adverts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.checkpoints import save

#: Importance (0 to 1) below which text belongs to the site.
LEAST_IMPORTANCE = 0.2
#: Pages' worth of doubt that a text is the site's, elsewhere and within an article or main element. Repeats on few pages
#: can be chance: with these, 4 and 10 equal pages are enough.
_DOUBT, _CONTENT_DOUBT = 0.6, 2.0
BROADCAST_CONTENTS = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    # A tag without an end stops at the next one, so that no part of a page is read once per open bracket.
    r"""|<(/?)([a-z][a-z0-9]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)(?:>|(?=<)|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NUMBER = re.compile(r"\d+")
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
_CONTENT_TAGS = {"article", "main"}
#: Elements that come in runs of any length. All of a run are one place in the tree; other elements are told apart by order.
_ITEMS = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "article"}
_SITE_TAGS = {"head", "nav", "footer", "aside", "dialog", "menu"}
#: Tags that, like a class word, can also stand around the whole page.
_WEAK_SITE_TAGS = {"form", "header"}
#: Class names such as has-sidebar or comments-open tell the state of an element and not what it is.
_STATES = re.compile(r"(?<![^\s])(?:(?:has|no|with|without|show|hide|sticky)-[^\s]+|[^\s]+-(?:open|closed|enabled|disabled))(?![^\s])", re.I)
_SITE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|site-?header|masthead|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|contentinfo|complementary)(?=$|[\s_-])",
    re.I,
)
#: Words that say how an element is laid out. Within an article, a name is the site's only if it has no other words
#: besides: "related-posts" is, "share-price" may be what the article is about.
_LAYOUT_WORDS = re.compile(r"(?:area|bar|block|body|bottom|box|buttons?|container|content|form|icons?|inline|inner|items?|left|links?|list|outer|panel|posts?|right|section|site|slot|title|top|unit|widget|wrap|wrapper|\d+)", re.I)
_COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:responses|discussion)(?=$|[\s_-])", re.I)
_OPEN, _WEAK, _SITE = range(3)


@dataclass(slots=True)
class _Element:
    tag: str
    #: Key of the way to the element in the tree.
    path: int
    parent: int
    #: Whether its tag or names say that it belongs to the site: no, perhaps, or surely.
    mark: int
    #: Whether it is, or lies in, an article or main element.
    content: bool = False
    chars: int = 0
    #: How many elements of each kind it holds so far.
    inner: Counter[str] = field(default_factory=Counter)


def _digest(*parts: str) -> int:
    """A 64-bit key of some texts."""
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _names_site(names: str, in_content: bool) -> bool:
    """Whether class names or an id give an element to the site."""
    names = _STATES.sub(" ", names)
    if not in_content:
        return bool(_SITE_WORDS.search(names) or _COMMENT_WORDS.search(names))
    for name in names.split():
        rest = _COMMENT_WORDS.sub(" ", _SITE_WORDS.sub(" ", name))
        if rest != name and all(map(_LAYOUT_WORDS.fullmatch, re.findall(r"[^\s_-]+", rest))):
            return True
    return False


def _mark(tag: str, names: str, in_content: bool) -> int:
    if tag in _SITE_TAGS:
        return _SITE
    # An article may have a header of its own, with its title. Its class names often are the topics it is filed under.
    if tag in _WEAK_SITE_TAGS and not (tag == "header" and in_content):
        return _WEAK
    return _WEAK if names and tag not in _CONTENT_TAGS and _names_site(names, in_content) else _OPEN


def _parse(page: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its blocks of text in page order, each with its element's place."""
    elements, blocks = [_Element("", 0, 0, _OPEN)], []
    stack = [0]
    is_open: Counter[str] = Counter()
    text: list[str] = []

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append((stack[-1], words))
            elements[stack[-1]].chars += len(words)

    for token in _TOKEN.finditer(page):
        raw, closes, tag, attributes, chars = token.groups()
        if chars is not None:
            text.append(chars)
        elif tag is None or (tag := tag.lower()) in _INLINE:
            continue
        elif tag == "br":
            text.append(" ")
        else:
            flush()
            if closes:
                while is_open[tag]:
                    closed = elements[stack.pop()].tag
                    is_open[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in _VOID:
                last = elements[stack[-1]].tag
                if last in ("p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6") and (tag == last or last[0] in "ph"):
                    stack.pop()
                    is_open[last] -= 1
                names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes)) if attributes else ""
                above = elements[stack[-1]]
                # Numbers in names mostly count pages or posts.
                step = f"{tag}.{_NUMBER.sub('0', names)}" if names else tag
                if tag not in _ITEMS:
                    above.inner[step] += 1
                    step = f"{step}[{above.inner[step]}]"
                content = above.content or tag in _CONTENT_TAGS
                elements.append(_Element(tag, _digest(str(above.path), step), stack[-1], _mark(tag, names, above.content), content))
                stack.append(len(elements) - 1)
                is_open[tag] += 1
    flush()
    return elements, blocks


def _blocks(page: str) -> list[tuple[_Element, str]]:
    """Element and text of each block that no mark gives to the site, in page order.

    A weak mark does not count on an element that holds the page's longest article or, on a page without one, its main
    element or most of its text.
    """
    elements, blocks = _parse(page)
    site = [False] * len(elements)
    for k, element in enumerate(elements):
        site[k] = site[element.parent] or element.mark == _SITE
        if site[k]:
            element.chars = 0
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
    for tag in ("article", "main"):
        core = max((k for k, e in enumerate(elements) if e.tag == tag and e.chars), key=lambda k: elements[k].chars, default=0)
        if core:
            break
    around = {0}
    while core:
        around.add(core)
        core = elements[core].parent
    if len(around) == 1:
        around |= {k for k, e in enumerate(elements) if 2 * e.chars > elements[0].chars}
    for k, element in enumerate(elements):
        site[k] = site[k] or site[element.parent] or (element.mark == _WEAK and k not in around)
    return [(elements[k], words) for k, words in blocks if not site[k]]


def _host() -> Column:
    """Host of the page's url, or an empty text."""
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def _merged(blocks: list[tuple[_Element, str]]) -> dict[int, tuple[_Element, str]]:
    """An element and all text of each path."""
    merged: dict[int, tuple[_Element, list[str]]] = {}
    for element, words in blocks:
        merged.setdefault(element.path, (element, []))[1].append(words)
    return {path: (element, " ".join(words)) for path, (element, words) in merged.items()}


def _content_key(path: int, words: str) -> int:
    return _digest(str(path), words)


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page and path with text: host, keys of the path, its text there and the page, and the path's doubt."""
    for batch in batches:
        rows: list[tuple[str, int, int, int, float]] = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            merged = _merged(_blocks(page or ""))
            keys = {path: _content_key(path, words) for path, (_, words) in merged.items()}
            whole = _digest(*map(str, keys.values()))
            for path, (element, _) in merged.items():
                # The heading of an article is its title, even if many articles share it.
                if not (element.content and element.tag == "h1"):
                    rows.append((host, path, keys[path], whole, _CONTENT_DOUBT if element.content else _DOUBT))
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["host", "path", "content", "page", "doubt"])


def site_contents(pages: DataFrame) -> DataFrame:
    """Contents of low importance in the merged tree of each host: host, content.

    The importance of a path is the entropy of its contents, divided by the logarithm of its pages: 0 if all are equal,
    1 if all differ. That of a single content follows from its share of the pages in the same way, and both must be
    low: what only few pages have in a path of the site is their own. Pages with the same text count once, so copies
    of an article do not make it a part of the site.
    """
    found = pages.select(_host().alias("host"), "html").mapInArrow(_contents, "host string, path long, content long, page long, doubt double")
    counts = save(found.distinct().groupBy("host", "path", "doubt", "content").agg(F.count("*").alias("n")))
    totals = counts.groupBy("host", "path", "doubt").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("inner"))

    def low(importance: Column) -> Column:
        seen = F.col("pages") - 1
        return (F.col("doubt") + seen * importance) / (F.col("doubt") + seen) < LEAST_IMPORTANCE

    paths = totals.where("pages > 1").where(low(1 - F.col("inner") / F.col("pages") / F.log("pages"))).drop("inner")
    repeated = counts.where("n > 1").join(paths, ["host", "path", "doubt"])
    return repeated.where(low(1 - F.log("n") / F.log("pages"))).select("host", "content")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    Blocks keep their page order and are joined by one space; white space within a block becomes one space. A null or
    empty page has an empty text. Pages without a valid url share one site. Other columns are not looked at.
    """
    low = save(site_contents(pages))
    by_host = low.groupBy("host").agg(F.collect_set("content").alias("site_contents"))
    rows = pages.select("page_id", "url", "html", _host().alias("host"))
    rows = rows.join(F.broadcast(by_host) if low.count() <= BROADCAST_CONTENTS else by_host, "host", "left")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, dropped in zip(batch.column("html").to_pylist(), batch.column("site_contents").to_pylist()):
                dropped = set(dropped or ())
                blocks = _blocks(page or "")
                paths = {path for path, (_, words) in _merged(blocks).items() if _content_key(path, words) in dropped} if dropped else ()
                texts.append(" ".join(words for element, words in blocks if element.path not in paths))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.select("page_id", "url", "html", "site_contents").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
