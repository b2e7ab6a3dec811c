"""Main text of web pages, without what a site repeats on its pages.

Each page is read into a tree of elements. Two things go: elements that are no
content by their name, role or class (menus, footers, sidebars, notices,
adverts, forms, comments, scripts), and *site templates*: subtrees that recur on many
different pages of one host. To find those, every subtree's tags and text are
hashed, and Spark counts the hashes per host. A template is on a certain share of the host's
pages, so a text that a large site has under a few addresses is none. Within an article only containers
can be templates, and none that holds most of its text; headings and paragraphs always stay. What is left of the article
(or of the body, if there is none) is returned block by block.

Odd input: a null or empty page has an empty text. Broken markup is read as far as it
goes: an element that is never closed ends with its parent. Copies of a page count once
in the template counts; repeated rows each get their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import fresh, quoted
from kissa.llm.url_rules import url_host

# A subtree counts as a host's template from so many different pages on, and from such a share of them.
MIN_PAGES = 20
MIN_SHARE = 0.05
# On hosts with few pages half of these are enough, but never fewer than this.
FEWEST_PAGES = 4

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead
tr ul""".split())
CONTAINERS = set("aside details div dl figure ol section table ul".split())
# What an opening tag closes if it is open in the same container.
CLOSES = {**dict.fromkeys(BLOCKS, {"p"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
          "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
SCOPES = set("article aside blockquote body div footer form header html li main nav ol section table td th ul".split())
NO_CONTENT = set("""aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object
script select style svg template textarea title video""".split())
NO_CONTENT_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NO_CONTENT_CLASSES = set("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo
promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())


class Element:
    __slots__ = ("tag", "parts", "dropped")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.dropped = tag, dropped
        self.parts: list[Element | str] = []


class PageTree(HTMLParser):
    """The page as a tree; ``articles`` holds its outermost article (or main) elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.articles: list[Element] = []
        self.within = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        closed = CLOSES.get(tag)
        if closed:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closed:
                    self._end(i)
                    break
                if self.open[i].tag in SCOPES:
                    break
        element = Element(tag, self._no_content(tag, dict(attrs)))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)
            if tag in ("article", "main") and not element.dropped:
                if not self.within and not any(e.dropped for e in self.open):
                    self.articles.append(element)
                self.within += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._end(i)
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _end(self, i: int) -> None:
        self.within -= sum(e.tag in ("article", "main") and not e.dropped for e in self.open[i:])
        del self.open[i:]

    def _no_content(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        named = re.split(r"[^a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
        return (tag in NO_CONTENT or (tag == "header" and not self.within) or "hidden" in attrs
                or (attrs.get("role") or "").lower() in NO_CONTENT_ROLES or not NO_CONTENT_CLASSES.isdisjoint(named))


def subtree_hashes(tree: PageTree) -> dict[int, int]:
    """By identity of the element: the hash of its subtree's tags and text. Only possible templates that are not dropped."""
    found: dict[int, int] = {}
    in_article = {id(a) for a in tree.articles}
    # An explicit stack: markup may nest deeper than Python calls can.
    todo, done = [(tree.root, None, False)], {}
    article_size: dict[int, int] = {}
    held_text: list[tuple[int, int, int]] = []  # containers in articles: element, article, characters
    while todo:
        element, inside, ready = todo.pop()
        children = [p for p in element.parts if isinstance(p, Element) and not p.dropped]
        inside = inside or (id(element) if id(element) in in_article else None)
        if not ready:
            todo.append((element, inside, True))
            todo += [(c, inside, False) for c in children]
            continue
        digest, holds_article, size = xxhash.xxh64(element.tag.encode()), id(element) in in_article, 0
        for part in element.parts:
            if isinstance(part, str):
                words = " ".join(part.split())
                size += len(words)
                digest.update(words.encode("utf-8", "replace"))
            elif not part.dropped:
                value, held, length = done.pop(id(part))
                holds_article |= held
                size += length
                digest.update(value.to_bytes(8, "little"))
        value = digest.intdigest()
        done[id(element)] = value, holds_article, size
        if id(element) in in_article:
            article_size[id(element)] = size
        if not holds_article and element.tag not in ("html", "body") and (not inside or element.tag in CONTAINERS):
            found[id(element)] = value - (1 << 64 if value >> 63 else 0)
            if inside:
                held_text.append((id(element), inside, size))
    for element_id, article, size in held_text:
        if 2 * size > article_size[article]:
            del found[element_id]
    return found


def main_text(html: str | None, templates: set[int] = frozenset()) -> str:
    """The blocks of the page's articles, joined by an empty line, without subtrees whose hash is a template's."""
    if not html:
        return ""
    tree = PageTree(html)
    hashes = subtree_hashes(tree) if templates else {}
    blocks, block = [], []

    def flush() -> None:
        if text := " ".join("".join(block).split()):
            blocks.append(text)
        block.clear()

    todo: list[Element | str | None] = list(reversed(tree.articles or [tree.root]))
    while todo:
        part = todo.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            block.append(part)
        elif not part.dropped and hashes.get(id(part)) not in templates:
            if part.tag in BLOCKS:
                flush()
                todo.append(None)
            elif part.tag in ("br", "td", "th"):
                block.append(" ")
            todo += reversed(part.parts)
    flush()
    return "\n\n".join(blocks)


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(``page``, ``templates``): per distinct page the hashes of its subtrees that recur on its host.

    pages: ``host``, ``page`` (a hash of host and markup) and ``html``.
    """
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [sorted(set(subtree_hashes(PageTree(h.as_py())).values())) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lists, pa.list_(pa.int64()))],
                                             ["host", "page", "hashes"])
    found = (pages.where(F.col("html") != "").select("host", "page", "html")
             .mapInArrow(subtrees, "host string, page long, hashes array<long>").dropDuplicates(["page"])
             .select("host", "page", F.explode("hashes").alias("hash")))
    sizes = pages.where(F.col("html") != "").select("host", "page").distinct().groupBy("host").agg(F.count("page").alias("pages"))
    needed = F.greatest(F.lit(FEWEST_PAGES), F.least(F.lit(min_pages), F.col("pages") / 2), MIN_SHARE * F.col("pages"))
    common = (found.groupBy("host", "hash").count().where(F.col("count") >= FEWEST_PAGES).join(sizes, "host")
              .where(F.col("count") >= needed).select("host", "hash"))
    return (found.join(common, ["host", "hash"]).groupBy("page").agg(F.collect_list("hash").alias("templates")))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", min_pages: int = MIN_PAGES,
                 into: str = "text") -> DataFrame:
    """Add the main text of each page as the column ``into``; a column of that name is replaced."""
    @F.arrow_udf("string")
    def text(markup: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), set(t.as_py() or ())) for h, t in zip(markup, templates)], pa.string())

    host = url_host(quoted(url))
    page = F.xxhash64(host, quoted(html))
    templates = site_templates(pages.select(host.alias("host"), page.alias("page"), quoted(html).alias("html")), min_pages)
    key, found = (fresh([*pages.columns, into], n) for n in ("_page", "_templates"))
    templates = templates.select(F.col("page").alias(key), F.struct("templates").alias(found))
    return (pages.join(templates, page == quoted(key), "left")
            .withColumn(into, text(quoted(html), quoted(found)["templates"])).drop(key, found))
