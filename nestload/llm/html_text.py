"""Main text of web pages: site templates found by counting equal subtrees per host.

A site repeats its menus, notices and link lists on page after page. One scan hashes the
container elements of every page; Spark counts, per host, on how many different articles each
subtree stands. A second scan deletes the subtrees that recur and joins the text that is left.

Markup helps where a page is too rare to show its template: elements that are navigation,
forms, scripts and the like go by their tag, role, class or id, and if a page marks its
article, only that counts. Paragraphs, headings and list items never go for recurring alone: a
passage that many articles share is text. An article with many copies counts once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.linking import stored
from nestload.session import read_table

#: A subtree is a template if it stands beside so many different articles of its host.
LEAST_ARTICLES = 10

#: Elements that end a line of text and stay whole if they recur.
TEXT_BLOCKS = {"address", "blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "legend",
               "li", "p", "pre", "summary", "td", "th", "tr"}
#: Elements that hold blocks.
CONTAINERS = {"article", "aside", "body", "center", "details", "dialog", "div", "dl", "fieldset", "figure", "footer",
              "form", "head", "header", "hgroup", "html", "main", "menu", "nav", "ol", "search", "section", "table",
              "tbody", "tfoot", "thead", "ul"}
#: Elements whose content is no text of the page's article.
REMOVED = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "iframe", "menu",
           "nav", "noscript", "object", "script", "search", "select", "style", "svg", "template", "textarea", "video"}
REMOVED_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                 "navigation", "search", "toolbar"}
#: Words in a class or id that mark adverts, notices, menus, sidebars and reader comments.
REMOVED_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
                 "comments", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar",
                 "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sidebar", "social",
                 "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may stand in a page's head; any other starts its body.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Open items that the start of another one ends, if no list or table was opened between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}}
ITEM_SCOPES = {"p", "ul", "ol", "menu", "dl", "table", *ENDED_BY}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _is_removed(tag: str, attrs: dict) -> bool:
    """Whether tag, role, class or id say that an element is no part of an article."""
    if tag in ("html", "body"):
        return False
    if tag in REMOVED or "hidden" in attrs or attrs.get("aria-hidden") == "true" or attrs.get("role") in REMOVED_ROLES:
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
        if not REMOVED_WORDS.isdisjoint(words) and words[0] not in ("has", "is", "no", "with"):
            return True
    return False


class _Element:
    """An open element: where its blocks start, what its hash covers, and the line it interrupts."""

    __slots__ = ("tag", "kind", "first", "parts", "removed", "heading", "line")

    def __init__(self, tag: str, attrs: dict, first: int, removed: bool, line: list | None):
        role = attrs.get("role")
        self.tag, self.kind = tag, role if role in ("article", "main") else tag
        self.first, self.removed, self.heading, self.line = first, removed, False, line
        self.parts = [f"{tag} {attrs.get('class')} {attrs.get('id')}"]


class PageReader(HTMLParser):
    """Reads one page into blocks of text and hashes of its containers.

    An element's blocks are dropped when it ends, if it is no part of the article. One that
    holds the article stays, so a form around a page or a menu left open removes nothing.
    """

    def __init__(self, html: str, templates: frozenset = frozenset()):
        super().__init__(convert_charrefs=True)
        self.templates, self.hashes = templates, set()
        self.open, self.scopes, self.count = [], [], Counter()
        self.blocks, self.line = [], []
        self.articles: list[tuple[int, int]] = []
        self.feed(html)
        self.close()
        self._end_line()
        while self.open:
            self._end(closed=False)

    def text(self) -> str:
        """The article's blocks, or all that are left if the page marks no article."""
        spans = self.articles or [(0, len(self.blocks))]
        return "\n".join(b for first, last in spans for b in self.blocks[first:last])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.count["head"] and tag not in IN_HEAD:
            self._end_through("head")
        if tag in TEXT_BLOCKS or tag in CONTAINERS or tag == "hr":
            self._end_line()
            if self.scopes and self.scopes[-1] == "p":
                self._end_through("p")
            while self.scopes and self.scopes[-1] in ENDED_BY.get(tag, ()):
                self._end_through(self.scopes[-1])
        elif tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        named = dict(attrs)
        removed = _is_removed(tag, named)
        inline = tag not in TEXT_BLOCKS and tag not in CONTAINERS
        if inline and not removed:
            return      # its text belongs to the block around it
        self.open.append(_Element(tag, named, len(self.blocks), removed, self.line if inline else None))
        self.count[tag] += 1
        self.count["inner " + self.open[-1].kind] += 1
        if inline:
            self.line = []
        if inline or tag in ITEM_SCOPES:
            self.scopes.append(tag)
        if tag in HEADINGS:
            for element in reversed(self.open):
                if element.heading:
                    break
                element.heading = True

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in REMOVED:      # in HTML a slash ends no element; an empty script holds nothing
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in TEXT_BLOCKS or tag in CONTAINERS:
            self._end_line()
        if self.count[tag]:
            self._end_through(tag)

    def handle_data(self, data: str) -> None:
        self.line.append(data)

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.blocks.append(text)
            if self.open:
                self.open[-1].parts.append(text)

    def _end_through(self, tag: str) -> None:
        while self.open[-1].tag != tag:
            self._end(closed=False)
        self._end(closed=True)

    def _end(self, closed: bool) -> None:
        """End the innermost element; `closed` says that the page does so itself."""
        self._end_line()
        element = self.open.pop()
        self.count[element.tag] -= 1
        self.count["inner " + element.kind] -= 1
        if element.line is not None:
            self.line = element.line
        if element.line is not None or element.tag in ITEM_SCOPES:
            self.scopes.pop()
        digest = xxhash.xxh64_intdigest("\x1f".join(element.parts)) - (1 << 63)
        if self.open:
            self.open[-1].parts.append(str(digest))
        holds_article = bool(self.articles) and self.articles[-1][0] >= element.first
        removed, in_article = element.removed, self.count["inner article"] > 0
        if (element.tag in CONTAINERS and element.kind not in ("html", "body", "head", "main", "article")
                and len(self.blocks) > element.first and not holds_article):
            self.hashes.add(digest)
            removed |= digest in self.templates
        if element.tag == "header" and in_article and element.heading:
            removed = False         # an article's own header holds its title
        if element.kind == "article" and in_article:
            removed = True          # an article within an article is a reader's comment
        if removed and not (holds_article and not (closed and element.tag == "aside")):
            del self.blocks[element.first:]
            while self.articles and self.articles[-1][0] >= element.first:
                self.articles.pop()
        elif (element.kind == "article" or element.kind == "main" and not holds_article) and len(self.blocks) > element.first:
            self.articles.append((element.first, len(self.blocks)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: a digest of its article, and the hashes of its containers."""
    for batch in batches:
        articles, hashes = [], []
        for html in batch.column(2).to_pylist():
            page = PageReader(html or "")
            articles.append(xxhash.xxh64_intdigest(page.text()) - (1 << 63))
            hashes.append(sorted(page.hashes))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(articles, pa.int64()),
                                          pa.array(hashes, pa.list_(pa.int64()))], names=["page", "host", "article", "hashes"])


def site_templates(pages: DataFrame, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """(page, templates) of the pages that hold subtrees recurring on their host.

    `page` is `page_key()` of a page. Both steps group by host and subtree, never by host
    alone, so a host with a large share of all pages is counted by many tasks.
    """
    host = F.xxhash64(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)))
    seen = stored(pages.select(page_key().alias("page"), host.alias("host"), "html").mapInArrow(
        _scan, "page bigint, host bigint, article bigint, hashes array<bigint>"), "page-subtrees")
    subtrees = seen.select("page", "host", "article", F.explode("hashes").alias("subtree"))
    shared = (subtrees.groupBy("host", "subtree").agg(F.count_distinct("article").alias("articles"))
              .where(F.col("articles") >= least_articles).select("host", "subtree"))
    return stored(subtrees.join(stored(shared, "site-templates"), ["host", "subtree"])
                  .groupBy("page").agg(F.collect_set("subtree").alias("templates")), "page-templates")


def page_key() -> Column:
    """Tells pages apart by address and content, so that repeated rows are one page."""
    return F.xxhash64("url", "html")


def main_text(pages: DataFrame, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """page_id, url and the main text of every row of `pages` (page_id, url, html).

    Blocks are joined by a line feed, white space within them is one space, and character
    references are decoded. Null html, and a page that is all template, give an empty text.
    Pages without an address count as one host. Repeated rows are each returned; other columns
    are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [PageReader(html or "", frozenset(templates or ())).text()
                     for html, templates in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    templates = site_templates(pages, least_articles)
    marked = pages.select("page_id", "url", "html", page_key().alias("page")).join(templates, "page", "left")
    return marked.select("page_id", "url", "html", "templates").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
