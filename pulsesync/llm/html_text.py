"""Main text of web pages by wrappers learnt from each host.

Pages of one host are made from a few layouts.  A layout is told by the way to
the element that holds the article.  Every page is read into blocks, each with
its place: the labels of the elements around it.  Blocks are then counted over
all pages of a layout that differ in their text.  A text that most pages with
this place have there is part of the template; other texts fill a slot.  So a
place may be missing from some pages, and may be repeated in a page.

Menus, headers, footers, sidebars, notices, adverts, forms and comments are left
out by element and by class, and the template's texts also inside the article.
What is left of it is kept, one line per block, with character references decoded
and white space made single.

Defined cases: null or empty markup gives an empty text.  A page without an
address shares the layouts of the empty host.  A page without an article element
is read from its body.  A text on fewer than three pages is never a template's,
nor is one of fewer than three words inside a marked article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.llm.tables import written
from pulsesync.llm.url_filter import url_parts

DEPTH = 100  # elements inside each other; deeper ones count as part of their parent
LEAST_PAGES = 3  # different pages that share a template's text
LEAST_WORDS = 3  # of a template's text inside a marked article: shorter ones, such as list items and cells, are equal by chance

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|<[/!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
ATTR = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SKIPPED = frozenset("nav footer aside form head button select dialog menu fieldset".split())
SURROUNDINGS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|newsletter|subscri\w+|"
    r"signup|login|share|sharing|social|related|recommend\w*|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|comments?|respond|replies|"
    r"footer|masthead|widgets?|toolbar|pagination|pager|search|complementary|contentinfo"
)
PLACES = r"site|page|main|global|primary|secondary|top|bottom|left|right|area|section|container|wrapper|wrap|inner|box|block|bar|list|links?|buttons?|form|icons?|posts?"
# a whole class name: "site-footer" and "cookie-notice" are surroundings, "no-sidebar" and "category-social" are not
SKIPPED_NAMES = re.compile(rf"(?:^|\s)(?:(?:{PLACES})[_-])*(?:{SURROUNDINGS})(?:[_-](?:{PLACES}|{SURROUNDINGS}))*(?:$|\s)", re.I)
ARTICLE = re.compile(r"(?:^|\s)(?:articlebody|article-?(?:body|content|text)|post-?(?:body|content)|entry-?content|story-?body)(?:$|\s)", re.I)


class Element:
    """An element, or a text if ``label`` is empty."""

    __slots__ = ("children", "label", "skip", "tag", "text")

    def __init__(self, tag: str = "", label: str = "", text: str = "", skip: bool = False):
        self.tag, self.label, self.text, self.skip = tag, label, text, skip
        self.children: list[Element] = []


def _opened(tag: str, attrs: str, inside_article: bool) -> Element:
    values = {k.lower(): v.strip("\"'") for k, v in ATTR.findall(attrs)} if attrs else {}
    names = " ".join(values.get(k, "") for k in ("class", "id", "role", "itemprop"))
    skip = tag in SKIPPED or tag == "header" and not inside_article or bool(names and SKIPPED_NAMES.search(names))
    skip = skip or "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
    is_article = tag in ("article", "main") or values.get("role") in ("main", "article") or bool(ARTICLE.search(names))
    kind = re.sub("[0-9]+", "", values.get("class", "")).split()[:1]  # later names often differ from page to page
    return Element(tag, f"{tag}.{''.join(kind)}{'!' if is_article else ''}", skip=skip and tag != "body")


def parsed(html: str) -> Element:
    """The element tree of a page; unclosed and misplaced tags are tolerated."""
    root = Element("html", "html")
    stack = [root]
    tags_end = html.rfind(">") + 1  # what follows is text, whatever it looks like
    for token in TOKEN.finditer(html, 0, tags_end):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            stack[-1].children.append(Element(text=unescape(token["text"])))
        elif tag == "br":
            stack[-1].children.append(Element(text=" "))
        elif not tag or tag in VOID or tag == "html":
            continue
        elif token["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                del stack[depth:]
        else:
            closed = CLOSES.get(tag, {"p"} if tag in BLOCKS else set())
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in closed:
                    del stack[k:]
                    break
                if stack[k].tag in BLOCKS and stack[k].tag not in ("tr",):
                    break
            element = _opened(tag, token["attrs"], any(e.label.endswith("!") for e in stack))
            if len(stack) < DEPTH or element.skip and not stack[-1].skip:
                stack[-1].children.append(element)
            else:
                element.children, element.skip = stack[-1].children, stack[-1].skip
                element.children.append(Element(text=" " if tag in BLOCKS else ""))
            stack.append(element)
    stack[-1].children.append(Element(text=unescape(html[tags_end:])))
    return root


def _size(node: Element) -> int:
    """Length of the text outside skipped parts of the node."""
    return len(node.text) + sum(_size(child) for child in node.children if not child.skip)


def article_elements(root: Element) -> tuple[str, list[Element]]:
    """The layout, and the elements that hold the article; the root if none is marked.

    The longest marked element is the article.  Every element around it that
    looks like surroundings makes it count a quarter, so a long comment does
    not win, but an article inside a form does.  Elements with its label that
    lie no deeper in surroundings belong to it, as on a page of several posts.
    """
    marked: list[tuple[float, int, int, str, Element]] = []

    def walk(node: Element, depth: int, skips: int, path: str) -> None:
        skips += node.skip
        if node.label.endswith("!"):
            marked.append((_size(node) / 4**skips, depth, skips, path, node))
        for child in node.children:
            if child.label:
                walk(child, depth + 1, skips, f"{path}/{child.label}")

    walk(root, 0, 0, "")
    if marked:
        _, _, limit, layout, best = max(marked, key=lambda m: m[:2])
        found: list[Element] = []

        def collect(node: Element, skips: int) -> None:
            skips += node.skip
            if node.label == best.label and skips <= limit:
                found.append(node)
            elif skips <= limit:
                for child in node.children:
                    collect(child, skips)

        collect(root, 0)
        return layout, found

    def keep_wrappers(node: Element) -> None:
        """Read forms and titled elements that hold more text than the rest."""
        for child in node.children:
            if child.skip and (child.tag == "form" or _has_title(child)) and _size(child) > _size(node):
                child.skip = False
            if child.label and not child.skip:
                keep_wrappers(child)

    keep_wrappers(root)
    return "", [root]


def _has_title(node: Element) -> bool:
    return node.tag == "h1" or any(_has_title(child) for child in node.children)


def page_blocks(html: str) -> tuple[str, list[tuple[str, str]]]:
    """The page's layout, and place and text of the article's blocks."""
    blocks: list[tuple[str, list[str]]] = [("", [])]

    def read(node: Element, path: str) -> None:
        if node.tag in BLOCKS:
            path = f"{path}/{node.label}"
            blocks.append((path, []))
        blocks[-1][1].append(node.text)
        for child in node.children:
            if not child.skip:
                read(child, path)
                if child.tag in BLOCKS:
                    blocks.append((path, []))

    layout, found = article_elements(parsed(html))
    for node in found:
        read(node, "")
        blocks.append(("", []))
    lines = ((path, " ".join("".join(block).split())) for path, block in blocks)
    return layout, [(path, line) for path, line in lines if line]


def _block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda *parts: int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
    for batch in batches:
        layouts, places, lines, ends = [], [], [], [0]
        for host, html in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
            layout, blocks = page_blocks(html.as_py() or "")
            layouts.append(number(host, layout))
            numbers = {path: number(path) for path in {path for path, _ in blocks}}
            least = LEAST_WORDS if layout else 1
            places += [numbers[path] if len(line.split(None, least - 1)) >= least else None for path, line in blocks]
            lines += [line for _, line in blocks]
            ends.append(len(lines))
        offsets = pa.array(ends, pa.int32())
        columns = [pa.array(layouts, pa.int64()), *(pa.ListArray.from_arrays(offsets, x) for x in (pa.array(places, pa.int64()), pa.array(lines, pa.string())))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["id", "url", "layout", "places", "lines"])


def _template_texts(pages: DataFrame) -> DataFrame:
    """``layout`` and ``fixed``, the keys of its template's blocks."""
    # pages with the same text under several addresses count once
    different = pages.select("layout", F.xxhash64("layout", "lines").alias("content"), "places", "keys").dropDuplicates(["layout", "content"])
    place_only = F.transform("places", lambda place: F.struct(place.alias("place"), F.lit(None).cast("bigint").alias("key")))
    with_text = F.arrays_zip(F.col("places").alias("place"), F.col("keys").alias("key"))
    blocks = different.select("layout", F.explode(F.array_distinct(F.concat(place_only, with_text))).alias("block")).select("layout", "block.*")
    counts = blocks.where("place is not null").groupBy("layout", "place", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    counts = written(counts, "html_text/counts")
    places = counts.where("key is null").select("layout", "place", F.col("n").alias("pages"))
    fixed = counts.where("key is not null").join(places, ["layout", "place"]).where(2 * F.col("n") > F.col("pages"))
    return written(fixed.groupBy("layout").agg(F.collect_set("key").alias("fixed")), "html_text/templates")


def extracted_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, address, ``text`` and ``n_chars`` of every page."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_parts(url_col)[0].alias("host"), F.col(html_col).alias("html"))
    kind = dict(rows.dtypes)["id"]
    blocks = written(rows.mapInArrow(_block_batches, f"id {kind}, url string, layout bigint, places array<bigint>, lines array<string>"), "html_text/blocks")
    keys = F.zip_with("places", "lines", lambda place, line: F.when(place.isNotNull(), F.xxhash64(place, line)))
    templates = _template_texts(blocks.withColumn("keys", keys))
    slots = F.filter("lines", lambda line, k: ~F.coalesce(F.array_contains("fixed", F.get("keys", k)), F.lit(False)))
    # pages that share most of their blocks are near copies, not filled templates
    copied = F.col("fixed").isNull() | (2 * F.size(slots) < F.size("lines"))
    text = F.array_join(F.when(copied, F.col("lines")).otherwise(slots), "\n")
    texts = blocks.withColumn("keys", keys).join(templates, "layout", "left").select("id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint")).withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
