"""Main text of web pages: site templates are found by repetition and deleted.

Every element outside the article is hashed with all it contains.  Spark counts on how many different
pages of its host each hash occurs, and elements that a good share of them have are part of the site's
template.  Pages with the same text count once, so copies of an article do not make it a template.  What
is a menu, form, advert, notice or comment by its tag or name goes as well, so a host with few
pages is cleaned too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, stored
from litspark.llm.textbytes import mix, running_hashes, signed, span_hashes

_MARKUP = re.compile(r"<(?:(!--)|[!?]|/(?![a-zA-Z])|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTE = re.compile(r"[\s/]*(=?[^\s/>=]*)\s*(=?)\s*")
_VALUE = re.compile(r"[^\s>]*")

#: Elements whose content is not text of the page.
_RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "object", "select"}
#: Elements that never hold the article's text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
#: Words in a class, id or role that mark such elements.
_ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsored", "subscribe"}
#: Words that say nothing about what such an element holds.
_PLAIN_NAMES = {
    "area", "bar", "block", "box", "button", "buttons", "container", "inner", "item", "items", "link", "links", "list", "panel",
    "section", "text", "widget", "wrapper"}
#: Asides that hold articles of their own, which are never the page's main one.
_OTHERS = {"aside", "comment", "comments", "disqus", "related"}
#: Such a word in a name tells what the element has inside: ``has-sidebar``, ``no-comments``.
_LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_]+[a-z0-9]+")
#: Elements that only mark up words inside a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr"}
#: Block elements without an end that matters: the next block ends them.
_LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "dt", "dd", "input", "link", "meta", "source", "col"}


@dataclass(slots=True)
class Element:
    """An element outside inline markup, with what holds for all that is in it."""
    tag: str
    start: int
    outer: Element | None
    end: int = 0
    key: int = 0
    main: bool = False
    """Lies in a marked article, or is one."""
    holds_main: bool = False
    doubtful: bool = False
    """Its name has a word for an aside, among others: inside an article, it is one if it recurs on the host."""
    hidden: bool = False
    """In some aside, the article's wrappers included."""
    cut: bool = False
    """In an aside within the article, or the article is in an aside that holds articles of its own."""
    wrapper: int = -1
    """Where the innermost aside around the article starts, forms left out."""
    n_wrappers: int = 0
    in_main_tag: bool = False


@dataclass
class Page:
    blocks: list[tuple[str, Element | None, int]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def _read_tag(source: str, at: int) -> tuple[int, list[str], bool]:
    """Where a tag ends, the names in its class, id and role, and whether it closes itself.

    A quote opens a value only after an equals sign.  A tag without an end takes the rest of the page.
    """
    names, length = [], len(source)
    while at < length and source[at] != ">":
        found = _ATTRIBUTE.match(source, at)
        at = found.end()
        if found[2]:
            quote = source[at:at + 1]
            if quote and quote in "\"'":
                end = source.find(quote, at + 1)
                if end < 0:
                    return length, names, False
                value, at = source[at + 1:end], end + 1
            else:
                value = _VALUE.match(source, at)[0]
                at += len(value)
            if found[1].lower() in ("class", "id", "role"):
                names += value.lower().split()
    return at + 1, names, source[at - 1] == "/"


def _aside_names(names: list[str]) -> tuple[set[str], bool]:
    """The words of some names that stand for an aside, and whether one name consists of such words."""
    found, whole = set(), False
    for name in names:
        words = {w for w in re.split(r"[^a-z0-9]+", _LAYOUT.sub("", name)) if w}
        asides = words & _ASIDE_NAMES
        found |= asides
        whole |= bool(asides) and words <= _ASIDE_NAMES | _PLAIN_NAMES
    return found, whole


def parse(source: str) -> Page:
    """Blocks of text with the element around each; unclosed and stray tags are tolerated.

    The time grows with the length of the page, however deep its elements are nested.
    """
    page, stack, words, at, length = Page(), [], [], 0, len(source)
    open_tags: Counter[str] = Counter()
    muted, depth, hidden_leaf = "", 0, False  # an inline element that is an aside, and a block that is one

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text and not hidden_leaf:
            page.blocks.append((text, stack[-1] if stack else None, _key(text)))

    while at < length:
        tag = _MARKUP.search(source, at)
        if not muted:
            words.append(source[at:tag.start() if tag else length])
        if not tag:
            break
        name = (tag[3] or "").lower()
        if not name:
            end = source.find("-->", tag.start() + 2) if tag[1] else source.find(">", tag.end())
            at = length if end < 0 else end + (3 if tag[1] else 1)
            continue
        at, names, closes_itself = _read_tag(source, tag.end())
        if name in _INLINE:
            if name == "br":
                words.append(" ")
            elif muted:
                depth += (name == muted) * (-1 if tag[2] else 1)
                muted = muted if depth else ""
            elif not tag[2] and names and _aside_names(names)[1]:
                muted, depth = name, 1
            continue
        if name in _RAW:
            if not tag[2] and not (name == "svg" and closes_itself):
                end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(source, at)
                at = _read_tag(source, end.end())[0] if end else length
            continue
        flush()
        muted, hidden_leaf = "", False
        outer = stack[-1] if stack else None
        if name in _LEAVES:
            hidden_leaf = not tag[2] and bool(names) and _aside_names(names)[1]
            continue
        if tag[2]:
            while open_tags[name]:
                element = stack.pop()
                element.end = at
                open_tags[element.tag] -= 1
                if element.tag == name:
                    break
            continue
        asides, whole = _aside_names(names) if names else (set(), False)
        starts_main = name in ("article", "main")
        inside = bool(outer and outer.main)
        element = Element(name, tag.start(), outer, length, main=inside or starts_main)
        aside = name in _ASIDE or (name == "header" and not element.main)
        if name not in ("html", "body", "article", "main"):
            aside |= whole if inside else bool(asides)
            element.doubtful = inside and bool(asides) and not aside
        element.hidden = aside or bool(outer and outer.hidden)
        if outer:
            element.cut, element.wrapper, element.n_wrappers = outer.cut, outer.wrapper, outer.n_wrappers
        if aside:
            element.cut |= inside or bool((asides | {name}) & _OTHERS)
            if not inside and name != "form":
                element.wrapper, element.n_wrappers = element.start, element.n_wrappers + 1
        element.in_main_tag = name == "main" or bool(inside and outer.in_main_tag)
        if starts_main and not inside:
            for around in reversed(stack):
                if around.holds_main:
                    break
                around.holds_main = True
        stack.append(element)
        open_tags[name] += 1
        page.elements.append(element)
    flush()
    if page.elements:
        letters = np.frombuffer(source.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        bounds = np.array([(e.start, e.end) for e in page.elements])
        keys = signed(span_hashes(running_hashes(mix(letters + np.uint64(1))), bounds[:, 0], bounds[:, 1]))
        for element, key in zip(page.elements, keys.tolist()):
            element.key = key
    return page


def _template_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements and blocks of each page that may belong to a template, and a hash of the page's text."""
    for batch in batches:
        ids, contents, keys = [], [], []
        for page_id, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = parse(source.as_py() or "")
            found = {e.key for e in page.elements if e.doubtful or not (e.main or e.holds_main)}
            found |= {key for _, around, key in page.blocks if not (around and around.main)}
            ids.append(page_id)
            contents.append(_key("\n".join(text for text, around, _ in page.blocks
                                           if not (around and around.hidden) or around.main)))
            keys.append(sorted(found))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), batch.column(2), pa.array(contents, pa.int64()),
                                          pa.array(keys, pa.list_(pa.int64()))], ["page_id", "host", "content", "keys"])


def main_text(source: str, template: set[int]) -> str:
    """The text blocks left after deleting the template and everything that is no article text.

    A page that marks its article (``article``, ``main``) is reduced to it.  A form or layout element around
    the article does not hide it: ``main`` always counts, and where every ``article`` lies in some aside, those
    in the fewest do if they are longer than the text outside.  Articles among comments or in an ``aside`` never do.
    Within an article an element goes if its tag or its whole name says that it is an aside, or if a part of the name does and
    the element is template.
    """
    page, deleted = parse(source), set()
    for element in page.elements:  # outer elements come first
        if id(element.outer) in deleted or (element.key in template and (element.doubtful or not element.main)):
            deleted.add(id(element))
    plain, marked, wrapped = [], [], {}
    for text, around, key in page.blocks:
        if id(around) in deleted:
            continue
        if not (around and around.main):
            if not (around and around.hidden) and key not in template:
                plain.append(text)
        elif not around.cut:
            if around.n_wrappers and not around.in_main_tag:
                wrapped.setdefault((around.n_wrappers, around.wrapper), []).append(text)
            else:
                marked.append(text)
    if not marked and wrapped:
        nearest = min(wrapped.items(), key=lambda item: (item[0][0], -sum(map(len, item[1]))))[1]
        if sum(map(len, nearest)) > sum(map(len, plain)):
            marked = nearest
    return "\n\n".join(marked or plain)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(source.as_py() or "", set(template.as_py() or ()))
                 for source, template in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = 10, min_share: float = 0.3) -> DataFrame:
    """``(id, url, text)`` for every page, without the template of its host.

    An element is template if at least ``min_pages`` different pages of the host have it, and these are at
    least ``min_share`` of the host's different pages.  Pages with the same text, menus and the like aside,
    are one page here.
    Inside a marked article only elements with a doubtful name can be template, so copies of an article survive.  White space inside
    a block becomes one space and blocks are joined by an empty line.  A null or empty page gives an empty
    text; pages without a url count as one host.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^[a-z]+://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(known_id(id_col).alias("_page"), F.col(html_col), host.alias("host"))
    seen = stored(rows.mapInArrow(_template_keys, "page_id long, host string, content long, keys array<long>"),
                  "page-elements").withColumn("host", F.xxhash64("host"))
    hosts = seen.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    seen = seen.select("page_id", "host", "content", F.explode("keys").alias("key"))
    recurring = (seen.select("host", "key", "content").distinct()
                 .groupBy("host", "key").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= min_pages)
                 .join(hosts, "host").filter(F.col("pages") >= min_share * F.col("all_pages")).select("host", "key"))
    template = seen.join(recurring, ["host", "key"]).groupBy("page_id").agg(F.collect_set("key").alias("template"))
    return (pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"),
                         known_id(id_col).alias("_page"))
            .join(template, F.col("_page") == F.col("page_id"), "left").select("_id", "_url", "_html", "template")
            .mapInArrow(_extract, "id long, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
