"""Main text of web pages, by deducing the template that pages of one host share.

A page is a tree of containers (elements that hold blocks), each named by its place, with texts in
them. Containers and texts of a host that occur equally often on the same pages form a class. A class
found on at least half of the pages belongs to the template if its members lie in containers that
do. Text that the template does not explain fills its slots. The main text is in the container that
holds nearly all slots of the host. Tags check this: menus, forms and the like are left out, and an
article that reaches into that container is taken whole, with the texts it shares with other pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm import urls

FEW_HOSTS = 20_000     # hosts whose templates are sent to all tasks; more are joined
FEWEST_PAGES = 3       # pages that show a token of a template; a text on two may be a copied passage
NEARLY_ALL = 0.8       # share of a container's text that one part must hold to stand for it

ROOT = 0               # the page itself, as a container

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")

#: Elements whose content is not markup or never shown as text.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes"}
#: Elements that do not end a block of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold other blocks.
_CONTAINER = {"html", "head", "body", "div", "section", "article", "main", "nav", "aside", "header", "footer", "form", "ul", "ol",
              "dl", "table", "figure", "details", "menu", "dialog", "fieldset", "center", "blockquote", "button", "select", "svg",
              "object", "template", "canvas", "audio", "video", "search"}
_FURNITURE = {"head", "nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "svg", "object", "template", "canvas",
              "audio", "video", "search"}
_FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu",
                    "menubar", "toolbar", "form"}
#: Words in a class or id that mark menus, sidebars, notices, adverts, forms and comments.
_FURNITURE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "sponsor", "sponsored",
                    "promo", "promotion", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "aside", "footer",
                    "masthead", "comment", "comments", "disqus", "respond", "replies", "cookie", "cookies", "consent", "gdpr", "notice",
                    "notices", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "share",
                    "sharing", "social", "related", "recommended", "widget", "toolbar", "pagination", "pager", "search", "alert"}
_HEADER_WORDS = {"header", "head", "top", "topbar"}


class Block(NamedTuple):
    """A block of text: the container it stands in, the outermost article around it (0: none), and
    whether it is ``furniture`` or in an ``article`` or the ``main`` element."""

    container: int
    article: int
    kind: str
    text: str


class Element(NamedTuple):
    """An open element: its tag, container, article, kind, and how many parts of each name it has."""

    tag: str
    container: int
    article: int
    kind: str
    parts: Counter[str]


def _kind(name: str, attributes: str, outer: str) -> tuple[str, str]:
    """Label of a container, and its kind: that of what surrounds it, or ``furniture``,
    ``article`` or ``main``."""
    found = {a.lower(): x or y or z for a, x, y, z in _ATTRIBUTE.findall(attributes)} if attributes else {}
    whole = name in ("html", "body", "article", "main")
    # pages number their elements, and name themselves in the classes of these four
    label = name if whole else _NUMBER.sub("0", ".".join([name, *sorted((found.get("class") or "").split())]))
    if outer == "furniture":
        return label, outer
    # the id of a section, or of anything in an article, is a place to link to
    names = found.get("class", "") + (" " + found.get("id", "") if name != "section" and outer != "article" else "")
    words = {w.lower() for w in _WORD.findall(names)}
    role = found.get("role", "").lower()
    if name in _FURNITURE or role in _FURNITURE_ROLES or (words & _FURNITURE_WORDS and (not whole or words & {"comment", "comments"} and name == "article")):
        return label, "furniture"
    if outer != "article" and (name == "header" or words & _HEADER_WORDS and not whole):
        return label, "furniture"
    if name == "article" or role == "article" or found.get("itemprop") == "articleBody":
        return label, "article"
    if (name == "main" or role == "main") and outer == "body":
        return label, "main"
    return label, outer


def _is_notice(attributes: str) -> bool:
    """Whether an element that holds no blocks is furniture: one of its classes is just such a word."""
    found = attributes and next((x or y or z for a, x, y, z in _ATTRIBUTE.findall(attributes) if a.lower() == "class"), "")
    return bool(found) and not _FURNITURE_WORDS.isdisjoint(found.lower().split())


def _name(*parts: object) -> int:
    """A 64-bit name, in the range of a long."""
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - 2 ** 63


def parsed(page: str) -> tuple[list[Block], dict[int, int]]:
    """Blocks of text of a page in order, and the parent of each container, parents first."""
    stack = [Element("", ROOT, 0, "body", Counter())]
    blocks: list[Block] = []
    parents = {ROOT: ROOT}
    held: list[str] = []
    at = 0

    def end_block() -> None:
        if text := " ".join("".join(held).split()):
            blocks.append(Block(stack[-1].container, stack[-1].article, stack[-1].kind, text))
        held.clear()

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            held.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        close, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in _RAW and not close:
            end = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        if name == "br":
            held.append(" ")
        if name not in _INLINE:
            end_block()
        if close:
            if name in _CONTAINER or name == stack[-1].tag:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name), 0)
                if depth:
                    del stack[depth:]
            continue
        if name not in _INLINE and stack[-1].tag not in _CONTAINER and len(stack) > 1:
            stack.pop()     # a block ends where the next one begins
        if name in _CONTAINER or name not in _VOID and name not in _RAW and _is_notice(attributes):
            outer = stack[-1]
            label, kind = _kind(name, attributes, outer.kind)
            outer.parts[label] += 1
            container = _name(outer.container, label, outer.parts[label])
            parents[container] = outer.container
            stack.append(Element(name, container, outer.article or (container if kind == "article" else 0), kind, Counter()))
    if at < len(page):
        held.append(html.unescape(page[at:]))
    end_block()
    return blocks, parents


def sizes(blocks: list[Block], parents: dict[int, int]) -> dict[int, int]:
    """Characters under each container, furniture left out."""
    out = dict.fromkeys(parents, 0)
    for block in blocks:
        if block.kind != "furniture":
            out[block.container] += len(block.text)
    for container in reversed(parents):
        if container != ROOT:
            out[parents[container]] += out[container]
    return out


def fullest(parents: dict[int, int], size: dict[int, int]) -> int:
    """The smallest container that holds nearly all text, going down from the root."""
    parts: dict[int, int] = {}      # the largest part of each container
    for container, parent in parents.items():
        if container != ROOT and size[container] > size.get(parts.get(parent, container), 0) - (parent not in parts):
            parts[parent] = container
    at = ROOT
    while at in parts and size[parts[at]] > 0 and size[parts[at]] >= NEARLY_ALL * size[at]:
        at = parts[at]
    return at


def deduce(found: pd.DataFrame) -> tuple[int, list[int]]:
    """Template of a host from its frequent tokens: the container with nearly all slots, and
    containers without any, which show the same text everywhere. A class whose members stand in
    containers that are not part of the template is not valid."""
    template: dict[int, int] = {ROOT: ROOT}
    texts: list[tuple[int, int]] = []
    # a container is on at least as many pages as what it holds, so its class comes first
    for _, members in sorted(found.groupby(["pages", "times", "first_sum", "second_sum"]), key=lambda x: (-x[0][0], -x[0][1])):
        inside = dict(zip(members["token"], members["parent"], strict=True))
        if all(parent in template or parent in inside for parent in inside.values()):
            shown = dict(zip(members["token"], members["is_text"], strict=True))
            template |= {token: parent for token, parent in inside.items() if not shown[token]}
            texts += [(token, parent) for token, parent in inside.items() if shown[token]]
    chars = dict(zip(found["token"], found["chars"], strict=True))
    slots = {container: chars[container] for container in template}
    for text, container in texts:
        slots[container] -= chars[text]
        while container != ROOT:
            container = template[container]
            slots[container] -= chars[text]
    return fullest(template, slots), sorted(c for c in template if slots[c] == 0 < chars[c])


def main_text(page: str | None, slot: int | None, repeated: set[int]) -> str:
    """Main text of a page, without furniture. It is what stands in the template's ``slot``, or, if that
    has less than half of the page's text or there is no template, in the articles, else in the page's own
    fullest container. Articles are taken whole. ``repeated`` containers are left out unless they hold
    most of the text: then pages share a story, not a notice."""
    blocks, parents = parsed(page or "")
    size = sizes(blocks, parents)
    found = [b for b in blocks if b.kind != "furniture"]
    marked = [b for b in found if b.kind == "article"] or [b for b in found if b.kind == "main"]
    if slot is None or 2 * size.get(slot, 0) < size[ROOT]:
        slot = None if marked else fullest(parents, size)
    inside, dropped = {slot}, set()
    for container, parent in parents.items():       # parents come first
        if parent in inside:
            inside.add(container)
        if container in repeated or parent in dropped:
            dropped.add(container)
    articles = {b.article for b in found if b.container in inside} - {0}
    part = marked if slot is None else [b for b in found if b.container in inside or b.article in articles]
    own = [b for b in part if b.container not in dropped]
    if 2 * sum(len(b.text) for b in own) < sum(len(b.text) for b in part):
        own = part
    return "\n".join(b.text for b in own)


def templates(pages: DataFrame) -> DataFrame:
    """Template of each host with at least three different pages, from all rows of pages
    (``host``, ``html``): ``host``, ``slot`` and ``repeated``. Pages that show the same text count
    once, so that copies of a page do not make its text a template."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, text in zip(batch["host"], batch["html"], strict=True):
                blocks, parents = parsed(text or "")
                page = _name(*(b.text for b in blocks if b.kind != "furniture"))
                rows += [(host, page, c, parents[c], False, 1, n) for c, n in sizes(blocks, parents).items()]
                shown = Counter((b.container, b.text) for b in blocks if b.kind != "furniture")
                rows += [(host, page, _name(c, t), c, True, n, n * len(t)) for (c, t), n in shown.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "parent", "is_text", "n", "chars"])

    seen = (pages.select("host", "html").mapInPandas(read, "host string, page long, token long, parent long, is_text boolean, n long, chars long")
            .groupBy("host", "page", "token", "parent", "is_text").agg(F.max("n").alias("n"), F.max("chars").alias("chars")))

    def vector(seed: int):  # equal for tokens that occur equally often on the same pages
        return F.sum(F.xxhash64("page", "n", F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFF)))

    counted = session.stored(seen.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("pages"), F.sum("n").alias("times"), F.sum("chars").alias("chars"), vector(1).alias("first_sum"), vector(2).alias("second_sum"))
        .filter(F.col("pages") >= FEWEST_PAGES), "tokens")
    total = counted.filter(F.col("token") == ROOT).select("host", F.col("pages").alias("all_pages"))
    frequent = counted.join(total, "host").filter("2 * pages >= all_pages")

    def template(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        slot, repeated = deduce(rows)
        return pd.DataFrame({"host": [key[0]], "slot": [slot], "repeated": [repeated]})

    return session.stored(frequent.groupBy("host").applyInPandas(template, "host string, slot long, repeated array<long>"), "templates")


def extracted(pages: DataFrame) -> DataFrame:
    """Main text of every row of pages (``page_id``, ``url``, ``html``): ``page_id``, ``url`` and
    ``text``.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by a line feed. NULL pages, and pages without such text, give an empty text."""
    rows = pages.select("page_id", "url", "html", urls.host(F.col("url")).alias("host"))
    found = templates(rows)
    found = F.broadcast(found) if found.count() <= FEW_HOSTS else found

    @F.pandas_udf("string")
    def extract(page: pd.Series, slot: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, int(s) if s else None, set(r) if r is not None else set())
                          for p, s, r in zip(page, slot, repeated, strict=True)], dtype=object)

    # as text, since a missing number would turn the others into floats
    return rows.join(found, "host", "left").select("page_id", "url", extract("html", F.col("slot").cast("string"), "repeated").alias("text"))
