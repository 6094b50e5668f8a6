"""Main text of web pages, without what a site repeats around it.

Elements that are furniture by name or role (menus, footers, forms, adverts,
comments and so on) are left out at once, unless the article itself lies in an
element that only a class, an id or a form tag marks so. Other containers are
compared across the site: each one's subtree is hashed, and a subtree that recurs
with a good part of all different articles of the same host belongs to the site's
template and is left out too. As a share of the site decides, more pages of a
site don't make a page lose more. Running text, lists and tables of an article are
never judged by how often they recur, so copied articles and common
ingredients stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from rillet.llm.common import small_side, written
from rillet.session import ship_package
from rillet.sources.tables import read_table

# A template subtree stands beside this share of a host's different texts, and so many at least.
LEAST_SHARE = 0.25
LEAST_ARTICLES = 10

# Elements whose content is never text of the article.
DROPPED = set("head title script style noscript template nav footer aside form button select option textarea iframe "
              "object svg canvas audio video dialog menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
             "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul caption".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ROOTS = ("article", "main")
# Parts of lists and tables: only the whole can belong to a template.
ITEMS = set("li dt dd tr td th tbody thead tfoot caption summary".split())
ARTICLE_TEXT = PROSE | ITEMS | set("ul ol dl table figure figcaption".split())
# Elements whose class or id can mark them as furniture.
CONTAINERS = set("div section ul ol dl table header details center fieldset figure".split())
# A new element of the first kind closes an open one of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "html", "body", "summary", "li", "dt", "dd"}
FURNITURE = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
                "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
                "pagination popup promo related respond sidebar signup social share sharing sponsored subscribe "
                "toolbar widget".split())
# Words beside these in the name of furniture, as in site-footer; others make it a name of content, as in share-price.
BESIDE = set("area articles bar block bottom box button buttons container content fixed form global group has icons inner "
             "item items left link links list main outer page posts primary right secondary section site sticky stories top "
             "with wrap wrapper".split())
# Articles in elements of these classes are by readers.
COMMENTS = set("comment comments disqus respond".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
# Their end tags also end all that is still open inside.
_ENDS_ALL = BLOCKS | DROPPED
_NO_P = BLOCKS - {"p"}
_NAMES = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    dropped: bool = False
    wrapper: bool = False  # may hold the article although it is dropped
    inside: bool = False  # in an article or main part
    parts: list = field(default_factory=list)


class _Tree(HTMLParser):
    """Builds the tree of a page, with omitted end tags as browsers understand them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open = defaultdict(int)  # open elements by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.at.tag in ("html", "body"):
            return
        if tag in VOID:
            self.at.parts.append("\x00" if tag == "hr" else " ")
            return
        if tag in CLOSES_P:
            self._close({"p"}, _NO_P)
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        dropped = self._is_furniture(tag, attrs)
        element = Element(tag, self.at, dropped, dropped and self._is_wrapper(tag, attrs), self.at.inside or tag in ROOTS)
        self.at.parts.append(element)
        self.at = element
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in _ENDS_ALL:
            self._close({tag}, set())
        else:
            self._close({tag}, BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _close(self, tags: set[str], until: set[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``until`` lies before it."""
        if not sum(map(self.open.__getitem__, tags)):
            return
        node = self.at
        while node.parent is not None and node.tag not in tags and node.tag not in until:
            node = node.parent
        if node.parent is not None and node.tag in tags:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or tag == "header" and not self.at.inside:
            return True
        if tag in ROOTS or tag in HEADINGS or not attrs:
            return False
        values = dict(attrs)
        names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
        return ("hidden" in values or (values.get("role") or "").lower() in FURNITURE_ROLES
                or tag in CONTAINERS and any(self._names_furniture(name) for name in names))

    def _names_furniture(self, name: str) -> bool:
        words = {word.lower() for word in _NAMES.split(name) if word}
        if not self.at.inside:
            words = {"masthead" if word == "header" else word for word in words}
        return not words.isdisjoint(FURNITURE) and all(word in FURNITURE or word in BESIDE for word in words)

    def _is_wrapper(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether furniture is only marked by its class, id or form tag, and holds no comments."""
        values = dict(attrs)
        names = f"{values.get('class') or ''} {values.get('id') or ''}".lower().split()
        return ((tag == "form" or tag not in DROPPED) and "hidden" not in values
                and (values.get("role") or "").lower() not in FURNITURE_ROLES and COMMENTS.isdisjoint(names))


def page_tree(html: str) -> Element:
    """The main element of a page: its longest article, else its main part, else the whole body.

    What lies in a wrapper that is marked as furniture is a candidate of its
    own beside what lies outside, and the longest text is taken.
    """
    tree = _Tree()
    tree.feed(html)
    tree.close()
    found: dict[int, dict[str, list[Element]]] = {0: {}}  # by the number of wrappers around
    nodes = [(tree.root, 0)]
    while nodes:
        node, depth = nodes.pop()
        if node.tag in ROOTS:
            found.setdefault(depth, {}).setdefault(node.tag, []).append(node)
        nodes += [(x, depth + x.dropped) for x in node.parts if isinstance(x, Element) and (not x.dropped or x.wrapper)]
    candidates = []
    for depth in sorted(found):
        candidates += reversed(next((found[depth][tag] for tag in ROOTS if tag in found[depth]), [tree.root]))
    return candidates[0] if len(candidates) == 1 else max(candidates, key=lambda x: sum(map(len, blocks(x))))


def subtree_hashes(root: Element) -> dict[Element, int]:
    """A hash of each element's tag, text and children, for elements that a template could repeat.

    These are whole containers. Inside an article or main part, containers that
    hold running text, lists or tables, or lie in them, are no candidates.
    """
    order, hashes, stack = [], {}, [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in node.parts if isinstance(x, Element) and not x.dropped]
    for node in reversed(order):
        inner = "\x01".join(f"{hashes[x]:x}" if isinstance(x, Element) else _SPACE.sub(" ", x)
                            for x in node.parts if not isinstance(x, Element) or not x.dropped)
        hashes[node] = xxh64_intdigest(f"{node.tag}\x02{inner}".encode("utf-8", "surrogatepass"))
    barred = {root}
    if root.tag in ROOTS:
        barred |= {node for node in order if node.tag in ARTICLE_TEXT}
        within = set(barred - {root})
        for node in order:  # parents come first
            if node.parent in within:
                within.add(node)
        for node in reversed(order):
            if node in barred and node is not root:
                barred.add(node.parent)
        barred |= within
    return {node: hashes[node] for node in order if node not in barred and node.tag in BLOCKS and node.tag not in ITEMS}


def blocks(root: Element, left_out: set[Element] = frozenset()) -> list[str]:
    """Texts of the blocks below ``root`` in page order, white space turned into single spaces."""
    found, text, stack = [], [], [(root, 0)]

    def end() -> None:
        if block := _SPACE.sub(" ", "".join(text)).strip():
            found.append(block)
        text.clear()

    while stack:
        node, at = stack.pop()
        if at == 0 and node.tag in BLOCKS:
            end()
        while at < len(node.parts):
            part = node.parts[at]
            at += 1
            if isinstance(part, Element):
                if not part.dropped and part not in left_out:
                    stack.append((node, at))
                    stack.append((part, 0))
                    break
            elif part == "\x00":
                end()
            else:
                text.append(part)
        else:
            if node.tag in BLOCKS:
                end()
    end()
    return found


def host_of(url: str | None) -> str:
    try:
        return urlsplit((url or "").strip()).netloc.rpartition("@")[2].lower()
    except ValueError:
        return ""


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def site_templates(pages: DataFrame, least_articles: int = LEAST_ARTICLES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(page_id, host, subtrees): hashes of the template subtrees on each page that has any.

    A subtree belongs to the template of a host if it is found with at least
    ``least_share`` of the host's different texts around it, and ``least_articles`` of them.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page_id, url, html in zip(*(batch.column(i) for i in range(3))):
                root = page_tree(html.as_py() or "")
                text = _signed(xxh64_intdigest("\n".join(blocks(root)).encode("utf-8", "surrogatepass")))
                # the page itself counts as a row without a subtree
                found += [(page_id.as_py(), host_of(url.as_py()), None if value is None else _signed(value), text)
                          for value in (None, *set(subtree_hashes(root).values()))]
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["page_id", "host", "subtree", "text"])

    rows = written(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        hashes, "page_id long, host string, subtree long, text long"), "subtrees")
    counts = rows.select("host", "subtree", "text").distinct().groupBy("host", "subtree").count()
    sites = counts.where("subtree is null").select("host", F.col("count").alias("texts"))
    common = (counts.where(F.col("subtree").isNotNull() & (F.col("count") >= least_articles)).join(sites, "host")
              .where(F.col("count") >= F.col("texts") * least_share).select("host", "subtree"))
    return (rows.join(small_side(written(common, "templates")), ["host", "subtree"]).groupBy("page_id", "host")
            .agg(F.collect_set("subtree").alias("subtrees")))


def main_texts(pages: DataFrame, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html).

    ``text`` joins the blocks of the article in page order by an empty line;
    character references are decoded. It is empty for NULL and empty pages and
    for those without an article. Repeated rows stay repeated, and rows
    without a page_id or url are treated like others. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    templates = written(site_templates(pages, least_articles).withColumnRenamed("page_id", "of"), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, subtrees in zip(batch.column("html"), batch.column("subtrees")):
                root, left_out = page_tree(html.as_py() or ""), set(subtrees.as_py() or ())
                if left_out:
                    left_out = {node for node, value in subtree_hashes(root).items() if _signed(value) in left_out}
                texts.append("\n\n".join(blocks(root, left_out)).encode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.binary()).cast(pa.string())],
                ["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    host = F.regexp_extract(F.lower(F.trim(F.coalesce("url", F.lit("")))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*)", 1)
    joined = source.join(small_side(templates), F.col("page_id").eqNullSafe(F.col("of")) & (host == F.col("host")), "left")
    return joined.select("page_id", "url", "html", "subtrees").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
