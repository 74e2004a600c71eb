"""Main text of web pages, with the recurring parts of each site removed.

The elements of every page are hashed with their text, and the hashes counted per
host. A subtree that recurs on many different pages of its host is template and
goes. What HTML itself marks as no content goes too: scripts, styles,
navigation, forms, asides, and elements named as adverts, notices or reader comments, unless they
hold most of the article, or of the page if it marks none. If a page marks its article,
only that counts as text. In articles, paragraphs can be template too; what is in an article is
counted once for each different article, so that one published on many pages stays.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.stored import checkpointed, small_side

#: A subtree is template if it is on this many pages of a host, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.1

# Comments, elements whose content is no markup, declarations, tags. A ">" in a quoted value doesn't end a tag.
_QUOTED = r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)"
_MARKUP = (
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)%s>"
)
_STRICT, _LOOSE = (re.compile(_MARKUP % values, re.S | re.I) for values in (_QUOTED, "([^>]*)"))
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_CONTENT = frozenset("head svg".split())
#: What can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("head meta link base basefont bgsound".split())
#: Elements beside the content, though some sites put the whole page into one, or forget to close it.
ASIDE = frozenset("nav footer aside form dialog menu button select object audio video canvas".split())
#: In an article, these are never template: their items often recur in content, such as sizes, colours and languages.
LISTS = frozenset("ul ol dl table thead tbody tfoot".split())
#: In an article, these can be template too.
LINES = frozenset("p blockquote pre figcaption".split())
#: Never judged by name: the ids of headings are made from their words.
UNNAMED = frozenset("body html article main h1 h2 h3 h4 h5 h6".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr figcaption body html main article".split())
#: Classes, ids and roles of elements that hold no article text.
NO_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored banner promo cookie cookies consent notice alert popup modal newsletter subscribe "
    "sidebar nav navigation navbar menu breadcrumb breadcrumbs footer complementary contentinfo search share sharing social related "
    "comment comments respond replies disqus disqus_thread comments-area comment-list".split()
)


class Element(NamedTuple):
    """A subtree: its hash, the blocks of text in it, and a hash of the article (or else the page) around it."""

    digest: int
    first: int
    last: int
    whole: int


class Page(NamedTuple):
    blocks: list[str]
    subtrees: list[Element]


def markup(source: str) -> Iterator[re.Match]:
    """Comments, tags and the like, in time that grows with the page, however broken it is.

    A quote that is never closed would hide all tags behind it. From there on, quotes are taken as any other character.
    """
    pattern, at, last = _STRICT, source.find("<"), source.rfind(">")
    while 0 <= at:
        found = pattern.match(source, at)
        if found is None and pattern is _STRICT and re.match("/?[a-zA-Z]", source[at + 1 : at + 3]):
            pattern = _LOOSE
            continue
        if found:
            yield found
        elif at > last:
            return
        at = source.find("<", found.end() if found else at + 1)


class Spans:
    """Hashes of any run of blocks, each from two sums over all blocks."""

    PRIME, BASE = (1 << 61) - 1, 1_000_003

    def __init__(self, blocks: list[str]):
        add = lambda total, block: (total * self.BASE + hash_text("", [block])) % self.PRIME
        self.sums = [*accumulate(blocks, add, initial=0)]
        self.powers = [*accumulate(blocks, lambda power, _: power * self.BASE % self.PRIME, initial=1)]

    def digest(self, name: str, first: int, last: int) -> int:
        span = (self.sums[last] - self.sums[first] * self.powers[last - first]) % self.PRIME
        return hash_text(name, [str(last - first), str(span)])


def read_page(source: str) -> Page:
    """Blocks of text of a page, in order, and the subtrees that could be template.

    Unclosed elements end with the one around them, paragraphs also at the next one, and a head with the first thing that
    can't be in it.
    """
    blocks: list[str] = []
    in_article: list[bool] = []
    # Characters outside links up to each block.
    prose = [0]
    subtrees: list[tuple[str, int, int, bool]] = []
    # First and last block of what stands aside, and of outermost articles, with whether these are in such an element.
    asides: list[tuple[int, int]] = []
    articles: list[tuple[bool, int, int]] = []
    # Open elements: name, first block, whether their text is left out, whether they stand aside.
    stack: list[tuple[str, int, bool, bool]] = []
    opened: Counter[str] = Counter()
    line: list[str] = []
    hidden = aside = article = plain = 0
    link = False

    def add(text: str) -> None:
        nonlocal plain
        line.append(text)
        if not link:
            plain += len(text.strip())

    def flush() -> None:
        nonlocal plain
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            if text:
                blocks.append(text)
                in_article.append(article > 0)
                prose.append(prose[-1] + plain)
            line.clear()
        plain = 0

    def close() -> None:
        nonlocal hidden, aside, article
        name, first, left_out, beside = stack.pop()
        opened[name] -= 1
        hidden -= left_out
        aside -= beside
        article -= name == "article"
        if first == len(blocks):
            return
        if beside:
            asides.append((first, len(blocks)))
        if name == "article" and not article:
            articles.append((aside == 0, first, len(blocks)))
        if name in LINES if article and name in PROSE | LISTS else name not in PROSE:
            subtrees.append((name, first, len(blocks), article > 0))

    at = 0
    for tag in markup(source):
        if stack and stack[-1][0] == "head" and ((tag[3] or "head").lower() not in IN_HEAD or source[at : tag.start()].strip()):
            close()
        if not hidden and tag.start() > at:
            add(source[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br" and not hidden:
                line.append(" ")
            elif name == "a":
                link = not tag[2] and "href" in tag[4].lower()
            continue
        flush()
        if tag[2]:
            if opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if stack and stack[-1][0] in ("p", "li", "dt", "dd") and (name == stack[-1][0] or stack[-1][0] == "p"):
            close()
        if name in VOID or (name == "svg" and tag[4].endswith("/")):
            continue
        names = {w for found in _NAMES.findall(tag[4]) for w in "".join(found).lower().split()}
        beside = name in ASIDE or (name == "header" and not article) or (name not in UNNAMED and not names.isdisjoint(NO_CONTENT_NAMES))
        opened[name] += 1
        stack.append((name, len(blocks), name in NO_CONTENT, beside))
        hidden += name in NO_CONTENT
        aside += beside
        article += name == "article"
    if not hidden:
        add(source[at:])
    flush()
    while stack:
        close()

    # What holds most of the main article, or of a page without one, does not stand aside.
    low, high = max(((free, prose[b] - prose[a], a, b) for free, a, b in articles if prose[b] > prose[a]), default=(0, 0, 0, len(blocks)))[2:]
    stays = [True] * len(blocks)
    for first, last in asides:
        held = prose[max(low, min(last, high))] - prose[min(high, max(first, low))]
        if 2 * held <= prose[high] - prose[low]:
            stays[first:last] = [False] * (last - first)
    # If there is an article, only that counts.
    marked = any(a and b for a, b in zip(in_article, stays, strict=True))
    if marked:
        stays = [a and b for a, b in zip(in_article, stays, strict=True)]
    place = [0, *accumulate(stays)]
    blocks = [b for b, stay in zip(blocks, stays, strict=True) if stay]
    texts = Spans(blocks)
    whole = [texts.digest("", 0, len(blocks))] * len(blocks)
    for _, a, b in articles:
        a, b = place[a], place[b]
        whole[a:b] = [texts.digest("", a, b)] * (b - a)
    spans = [(name, place[a], place[b]) for name, a, b, inner in subtrees if (inner or not marked) and place[a] < place[b]]
    return Page(blocks, [Element(texts.digest(name, a, b), a, b, whole[a]) for name, a, b in spans])


def hash_text(name: str, blocks: list[str]) -> int:
    """A 64-bit hash that is the same in every Python process."""
    return int.from_bytes(hashlib.blake2b("\n".join([name, *blocks]).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, source: str = "html") -> DataFrame:
    """Hashes of the subtrees that recur on each host: site, digests (array of long).

    Pages and articles with the same text count once, however often they are there.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites, texts, digests = [], [], []
            for site, text in zip(batch.column("_site").to_pylist(), batch.column(source).to_pylist(), strict=True):
                page = read_page(text or "")
                found = {(e.whole, e.digest) for e in page.subtrees}
                sites += [site] * (len(found) + 1)
                texts += [hash_text("", page.blocks), *(whole for whole, _ in found)]
                digests += [None, *(digest for _, digest in found)]  # NULL counts the page itself
            yield pa.RecordBatch.from_arrays([pa.array(sites, pa.string()), pa.array(texts, pa.int64()), pa.array(digests, pa.int64())], ["site", "page", "digest"])

    found = pages.select("_site", source).mapInArrow(subtrees, "site string, page long, digest long").distinct()
    counts = checkpointed(found.groupBy("site", "digest").agg(F.count("*").alias("n")))
    whole = counts.where("digest IS NULL").select("site", F.col("n").alias("pages"))
    often = counts.where((F.col("digest").isNotNull()) & (F.col("n") >= MIN_PAGES)).join(whole, "site").where(F.col("n") >= MIN_SHARE * F.col("pages"))
    return often.groupBy("site").agg(F.collect_set("digest").alias("digests"))


def extract_text(pages: DataFrame, source: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """Adds the main text of each page: its blocks in page order, one a line.

    White space in a block becomes one space, and character references are decoded. NULL and
    empty pages give an empty text, as do pages without content. Pages without a host form a site of their own. Other
    columns are kept; one named like the new one is replaced.
    """
    schema = T.StructType([f for f in pages.schema if f.name != text] + [T.StructField(text, T.StringType())])
    kept = [f"`{f.name}`" for f in schema[:-1]]
    named = pages.withColumns({"_site": host(F.col(url)), "_html": F.col(source)})
    templates = small_side(checkpointed(site_templates(named, "_html")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.column("_html").to_pylist(), batch.column("digests"), strict=True):
                page = read_page(page or "")
                blocks = page.blocks
                if template.is_valid and page.subtrees:
                    recurring = set(template.as_py())
                    gone = {i for e in page.subtrees if e.digest in recurring for i in range(e.first, e.last)}
                    blocks = [b for i, b in enumerate(blocks) if i not in gone]
                texts.append("\n".join(blocks))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], schema.names)

    joined = named.join(templates, F.col("_site") == F.col("site"), "left")
    return joined.select(*kept, "_html", "digests").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
