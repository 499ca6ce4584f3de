"""Main text of web pages, without what a site repeats around it.

Each page is cut into blocks of text along its mark-up. Menus, headers, footers,
adverts, forms and the like go by their tags, roles and class names. What remains
outside an ``article`` element is held against the site's other pages: the subtrees of
sections, lists and other elements that hold elements are hashed, the hashes are counted
per host, and a subtree that recurs on many of the host's different pages is deleted as
template. A single sentence, table cell or list item is never judged by itself: within something
that differs from page to page, it belongs to the page's text, however often it recurs.
An ``article`` element is its author's own mark of the content, so nothing
in it counts as template, however often a text is republished.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.skew import join_per_key
from ..sources.tables import read_table
from .batches import add_columns, stored
from .urls import host_and_path

#: A subtree is template on a host if this many of its different pages have it, however large the host is.
TEMPLATE_PAGES = 5

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object|audio|video|canvas)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>
      | <[a-zA-Z/!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of the same row.
CLOSES = [{"li"}, {"dt", "dd"}, {"option"}, {"tr"}, {"td", "th"}]
CONTAINERS = {"article", "aside", "blockquote", "body", "div", "dl", "footer", "form", "header", "main", "nav", "ol", "section", "table", "td", "th", "ul"}
#: Elements that can be a site's template, if they hold other such blocks and not just text.
SECTIONS = CONTAINERS - {"td", "th", "html", "body", "main"}
DROPPED_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe subscription signup sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies respond "
    "share sharing social related recommended widget toolbar pagination search complementary contentinfo masthead".split()
)
#: Words that a listed name is combined with in class names, such as "site-footer" or "comment-list"; "has-sidebar" is no such form.
NAME_PARTS = set(
    "site page main global top bottom left right primary secondary entry post wrapper wrap container box list item items section area block inner outer "
    "link links bar button buttons form zone slot unit icons text title body google desktop mobile".split()
)
#: Only outside an article: there, a header usually holds the article's own title.
SITE_HEADER = {"header"}
#: Articles in these are teasers or comments, never the page's own.
ASIDES = DROPPED_TAGS - {"form"}


def _named(value: str, names: set[str]) -> bool:
    """Whether a class name or id in ``value`` is one of ``names``, alone or in a known form."""
    for name in value.lower().strip("\"'").split():
        words = {w for w in re.split(r"[-_]+", name) if w and not w.isdigit()}
        if words & names and words <= names | NAME_PARTS:
            return True
    return False


def _dropped(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in ("body", "html", "article", "main") and not in_article:
        return False
    names = DROPPED_NAMES if in_article else DROPPED_NAMES | SITE_HEADER
    return tag in DROPPED_TAGS or not in_article and tag in SITE_HEADER or any(_named(value, names) for _, value in ATTRIBUTE.findall(attrs))


def _kept(blocks: list[tuple], holders: list[tuple[tuple, int, int]]) -> list[tuple]:
    """The blocks outside dropped elements; elements around the page's own article or main element are not dropped.

    That is the one with the most text, if no article stands outside dropped elements.
    """
    kept = [b for b in blocks if not b[3]]
    if not any(b[1] for b in kept):
        size = lambda holder: sum(len(b[0]) for b in blocks[holder[1] : holder[2]] if b[3] == holder[0])
        around = max(holders, key=size, default=((), 0, 0))[0]
        if not around:
            return kept
        kept = [b for b in blocks if set(b[3]) <= set(around)]
        # An article shorter than the rest may be a teaser, so the rest stays too.
        if 2 * sum(len(b[0]) for b in kept if b[1]) < sum(len(b[0]) for b in kept):
            return kept
    return [b for b in kept if b[1]] or kept


class _Element:
    """An open element: its tag and those above it, the starts of the dropped elements it is in, and what it held so far."""

    def __init__(self, tag: str, dropped: tuple[int, ...], in_article: bool, start: int, block: int, mark: str, above: int):
        self.tag, self.dropped, self.in_article, self.start, self.block = tag, dropped, in_article, start, block
        self.path = xxhash.xxh64_intdigest(tag.encode(), above)
        self.digest = xxhash.xxh64(mark.encode("utf-8", "surrogatepass"))
        self.children = 0


def page_blocks(html: str | None) -> tuple[list[dict], list[dict], bool]:
    """Blocks of text in page order, the subtrees outside articles that can be template, and whether the blocks are an article's.

    Each block has its ``text`` and its ``place`` among all blocks of the page, each subtree its ``hash`` and the
    places of its ``first`` block and of the one after its ``last``. Equal subtrees have equal hashes if the tags above
    them are equal too. If the page has an article with text, only the article's blocks are returned.
    """
    html = html or ""
    subtrees: list[dict] = []
    open_elements: list[_Element] = []
    open_tags: Counter[str] = Counter()
    blocks: list[tuple[str, bool, int, tuple[int, ...]]] = []
    holders: dict[int, tuple[tuple[int, ...], int, int]] = {}  # Articles and main elements by start: dropped elements around, first and last block.
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                inner = open_elements[-1] if open_elements else None
                blocks.append((text, bool(inner and inner.in_article), len(blocks), inner.dropped if inner else ()))
                if inner:
                    inner.digest.update(b"\n" + text.encode("utf-8", "surrogatepass"))

    def close(index: int) -> None:
        while len(open_elements) > index:
            done = open_elements.pop()
            open_tags[done.tag] -= 1
            if done.start in holders:
                holders[done.start] = (*holders[done.start][:2], len(blocks))
            if open_elements:
                open_elements[-1].digest.update(done.digest.digest())
                open_elements[-1].children += 1
            if done.children and done.tag in SECTIONS and not done.in_article and done.block < len(blocks):
                place = xxhash.xxh64_intdigest(done.digest.digest(), done.path)
                subtrees.append({"hash": place - (1 << 63), "first": done.block, "last": len(blocks)})

    def text(start: int, end: int) -> None:
        if end > start:
            parts.append(unescape(html[start:end]))

    at = 0
    for m in MARKUP.finditer(html):
        text(at, m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        end_block()
        if m["end"]:
            if open_tags[tag]:
                close(next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].tag == tag))
            continue
        ended = next((row for row in CLOSES if tag in row), {"p"})
        for i in range(len(open_elements) - 1, -1, -1):
            if open_elements[i].tag in ended:
                close(i)
                break
            if open_elements[i].tag in CONTAINERS:
                break
        if tag in VOID or m["attrs"].endswith("/") and tag not in CONTAINERS:
            continue
        around = open_elements[-1] if open_elements else None
        dropped, in_article = (around.dropped, around.in_article) if around else ((), False)
        if tag in ("article", "main") and not in_article and not any(open_tags[t] for t in ASIDES):
            holders[m.start()] = (dropped, len(blocks), len(blocks))
            in_article = tag == "article"
        elif _dropped(tag, m["attrs"], in_article):
            dropped = (*dropped, m.start())
        open_elements.append(_Element(tag, dropped, in_article, m.start(), len(blocks), m[0], around.path if around else 0))
        open_tags[tag] += 1
    text(at, len(html))
    end_block()
    close(0)
    kept = _kept(blocks, list(holders.values()))
    return [{"text": b[0], "place": b[2]} for b in kept], subtrees, any(b[1] for b in kept)


BLOCK = T.StructType().add("text", "string").add("place", "integer")
SUBTREE = T.StructType().add("hash", "long").add("first", "integer").add("last", "integer")


def extract_main_text(spark: SparkSession, pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of ``html_col``: the page's blocks, one per line.

    Character references are decoded and white space inside a block is one space. Null and
    empty pages have an empty text. Pages without a host are one site. Equal pages
    of a host count once, so a page published many times is no template. A column of ``pages`` named
    ``text`` is replaced, all others are kept.
    """
    def parse(texts):
        found = list(map(page_blocks, texts))
        return *map(list, zip(*found)), [xxhash.xxh64_intdigest((t or "").encode("utf-8", "surrogatepass")) - (1 << 63) for t in texts]

    # The page's own columns travel in one, so that no name can clash.
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]
    fields = [T.StructField("blocks", T.ArrayType(BLOCK)), T.StructField("subtrees", T.ArrayType(SUBTREE)), T.StructField("article", T.BooleanType()), T.StructField("page", T.LongType())]
    rows = pages.select(F.struct(*kept).alias("row"), host_and_path(F.col(url_col))[0].alias("host"), F.col(html_col).alias("html"))
    cut = stored(spark, add_columns(rows, [F.col("html")], fields, parse, drop=("html",)), "page-blocks")

    different = cut.groupBy("host", "page").agg(F.first("subtrees").alias("subtrees"), F.first("article").alias("article"))
    held = different.select("host", "page", "article", F.inline("subtrees")).withColumn("key", F.struct("host", "hash"))
    common = held.groupBy("key").agg(F.count_distinct("page").alias("pages"), F.count(F.lit(1)).alias("n")).where(F.col("pages") >= TEMPLATE_PAGES)
    # A subtree can be on most pages of a huge host.
    recurring = join_per_key(held.where("NOT article"), common, "key", "n")
    templates = recurring.groupBy("host", "page").agg(F.collect_list(F.struct("first", "last")).alias("templates"))

    lines = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")
    done = cut.where("article").select("row.*", lines(F.col("blocks")).alias("text"))
    judged = cut.where("NOT article").join(templates, ["host", "page"], "left")
    in_template = lambda b: F.exists("templates", lambda t: (t["first"] <= b["place"]) & (b["place"] < t["last"]))
    own = F.filter("blocks", lambda b: ~F.coalesce(in_template(b), F.lit(False)))
    return done.unionByName(judged.select("row.*", lines(own).alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    found = extract_main_text(spark, read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
