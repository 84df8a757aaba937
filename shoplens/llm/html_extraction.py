"""Main text of web pages, with a style tree per site.

Pages of one site share a template.  Merging their element trees by path (tag and class
names from the root down) gives the site's style tree.  Two entropies measure how important
a node of that tree is:

- content: how evenly its text is spread over different wordings.  Text that is the same
  on every page has none, text that never repeats has the most;
- presentation: how much the number of such elements varies between pages.

A branch that scores low on both is template, and its text is removed from each page.  Every
branch is scored, inside articles too.  Pages of a site with equal texts count once, so that
copies of an article don't look like template.

Markup is the other sign.  Text in menus, footers, sidebars, forms, adverts, notices and reader
comments always goes.  For all other text, the place says how important it is before any page
is compared: most in a marked article or main part, least outside these on a page that has its
text in them.  The more different pages a site has, the less the place counts.

Character references are decoded, white space within a block becomes one space, and blocks
are joined in page order by one space.

Defined results: a null or empty page, or one without main text, gives an empty text; a null or
unreadable address makes a site of its own with all others of its kind; repeated rows give
repeated results; an empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .batches import texts_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<\Z",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAMES = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr input link meta param source track".split())
CLOSED_BY_SAME = frozenset("p li dt dd td th tr option".split())
NOISE_TAGS = frozenset("nav footer aside form button menu dialog head".split())
NOISE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation sidebar "
    "breadcrumb breadcrumbs footer cookie cookies consent notice newsletter subscribe popup modal share sharing social "
    "related recommended comment comments disqus login complementary contentinfo search".split()
)
# Words that may stand beside a noise word in one name, as in "site-footer"; any other word leaves the name in doubt.
BESIDE_NOISE = frozenset(
    "site page main header list box block section area wrapper container bar button buttons link links widget post posts "
    "item items inner slot unit x article text content title".split()
)
NEVER_NOISE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())

NEUTRAL, MAIN, ARTICLE, NOISE = range(4)
# A node's lowest two bits say where it lies; the list gives the importance of each place before pages are compared.
OUTSIDE, UNMARKED, MARKED = range(3)
IMPORTANCE = [0.2, 0.5, 1.0]


@lru_cache(maxsize=10_000)
def _noise_words(label: str) -> frozenset[str]:
    """The words of a whole class name, id or role, if together they name noise or a header."""
    words = frozenset(NAMES.findall(label))
    return words if words <= NOISE_NAMES | BESIDE_NOISE else frozenset()


def _role(tag: str, names: set[str], labels: set[str], parent: int) -> int:
    noise = frozenset() if tag in NEVER_NOISE else frozenset().union(*map(_noise_words, labels))
    if parent == NOISE or tag in NOISE_TAGS or noise & NOISE_NAMES:
        return NOISE
    if parent != ARTICLE and (tag == "header" or "header" in noise):
        return NOISE
    if tag == "article" or "articlebody" in names:
        return ARTICLE
    return max(parent, MAIN if tag == "main" or "main" in names else NEUTRAL)


def blocks(page: str) -> list[tuple[int, int, str]]:
    """``(path, place, text)`` of each text block outside noise, in page order.

    ``path`` is a hash of the tags and class names from the root to the block, ``place`` says
    whether it lies in an article, in a main part or in neither.
    """
    found: list[tuple[int, int, str]] = []
    stack: list[tuple[str, int, int]] = [("", 0, NEUTRAL)]
    parts: list[str] = []

    def flush() -> None:
        _, path, place = stack[-1]
        if parts and place != NOISE:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append((path, place, text))
        parts.clear()

    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        flush()
        if tag in VOID:
            continue
        if mark["end"]:
            if any(entry[0] == tag for entry in reversed(stack)):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in CLOSED_BY_SAME and stack[-1][0] == tag:
            stack.pop()
        names, labels = set(), set()
        if "=" in mark["attributes"]:
            for _, value in ATTRIBUTE.findall(mark["attributes"]):
                names.update(NAMES.findall(value.lower()))
                labels.update(value.lower().strip("\"'").split())
        _, path, place = stack[-1]
        step = xxhash.xxh64_intdigest(f"{path}/{tag}.{'.'.join(sorted(names))}") >> 1
        stack.append((tag, step, _role(tag, names, labels, place)))
    parts.append(page[at:])
    flush()
    return found


def style_nodes(found: list[tuple[int, int, str]]) -> tuple[int, list[tuple[int, str]]]:
    """What the page is about, as a hash, and ``(node, text)`` of each of its blocks.

    A node is a path of the site's style tree together with its place.
    """
    marked = sum(len(text) for _, place, text in found if place != NEUTRAL)
    elsewhere = OUTSIDE if 2 * marked > sum(len(text) for _, _, text in found) else UNMARKED
    nodes = [(path & ~3 | (elsewhere if place == NEUTRAL else MARKED), text) for path, place, text in found]
    own = [text for node, text in nodes if node & 3 != OUTSIDE]
    return xxhash.xxh64_intdigest("\n".join(own)) >> 1, nodes


def parse_pages(pages: DataFrame, page: str, key: str, url: str) -> DataFrame:
    """``key, url, site, subject, blocks`` of every page; equal subjects mean copies of one text."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.struct([("node", pa.int64()), ("text", pa.string())])
        for batch in batches:
            found = [style_nodes(blocks(text)) for text in texts_of(batch.column(3))]
            subjects = pa.array([subject for subject, _ in found], pa.int64())
            columns = [*batch.columns[:3], subjects, pa.array([nodes for _, nodes in found], pa.list_(block))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "url", "site", "subject", "blocks"])

    site = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), site.alias("site"), F.col(page).cast("string"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, url string, site string, subject long"
    return rows.mapInArrow(parse, f"{schema}, blocks array<struct<node:long,text:string>>")


def _entropy(rows: DataFrame, value: str) -> DataFrame:
    """``site, node, n, entropy`` of ``value`` within each node, from 0 (always the same) to 1 (never the same)."""
    counts = rows.groupBy("site", "node", value).agg(F.count(F.lit(1)).alias("times"))
    n = F.sum("times")
    entropy = (F.log(n) - F.sum(F.col("times") * F.log("times")) / n) / F.log(n)
    return counts.groupBy("site", "node").agg(n.alias("n"), F.when(n > 1, entropy).otherwise(1.0).alias("entropy"))


def _expected(node: Column) -> Column:
    """How important the place of ``node`` makes it."""
    return F.get(F.array(*map(F.lit, IMPORTANCE)), node.bitwiseAND(F.lit(3)).cast("int"))


def score_nodes(parsed: DataFrame, place_weight: float) -> DataFrame:
    """``site, node, importance``: the style tree of every site.

    The place counts as much as ``place_weight`` further pages would.
    """
    found = parsed.select("site", "subject", F.explode("blocks").alias("block"))
    found = found.select("site", "subject", F.col("block.node").alias("node"), F.xxhash64("block.text").alias("content")).distinct()
    content = _entropy(found, "content").select("site", "node", F.col("entropy").alias("content"))
    per_page = found.groupBy("site", "node", "subject").agg(F.count(F.lit(1)).alias("blocks"))
    presentation = _entropy(per_page, "blocks").withColumnRenamed("entropy", "presentation")
    others = F.col("n") - 1
    importance = (F.greatest("content", "presentation") * others + _expected(F.col("node")) * place_weight) / (others + place_weight)
    return content.join(presentation, ["site", "node"]).select("site", "node", importance.alias("importance"))


def extract_main_text(
    pages: DataFrame,
    page: str = "html",
    key: str = "page_id",
    url: str = "url",
    min_importance: float = 0.3,
    place_weight: float = 4.0,
) -> DataFrame:
    """``key, url, text, n_chars`` of every page."""
    parsed = written(parse_pages(pages, page, key, url), "parsed-pages")
    # Only nodes that the tree judges otherwise than their place does are sent back to the pages.
    tree = score_nodes(parsed, place_weight)
    judged = tree.where((F.col("importance") >= min_importance) != (_expected(F.col("node")) >= min_importance))
    judged = written(judged.groupBy(F.col("site").alias("__site")).agg(F.collect_set("node").alias("__judged")), "style-trees")
    joined = parsed.join(judged, F.col("site") == F.col("__site"), "left")
    otherwise = F.coalesce("__judged", F.array().cast("array<bigint>"))
    kept = F.filter("blocks", lambda b: (_expected(b["node"]) >= min_importance) != F.array_contains(otherwise, b["node"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return joined.select(F.col("key").alias(key), F.col("url").alias(url), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
