"""Main text of web pages: page trees of one host are merged, and branches of low importance removed."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is no text of the page, up to their end tag.
RAW = frozenset("script style title textarea noscript template iframe svg math object select".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are part of a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img".split())
# Elements that end an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset("article main".split())
# Elements that declare something else than the article.
ASIDE = frozenset("nav footer aside button dialog menu".split())
# Elements, and words in class, id and role names, that hint at something else but may also be around the whole page.
HINTS = frozenset("form head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "login menu modal nav navbar navigation newsletter notice popup promo related reply search share sidebar social "
    "sponsor sponsored subscribe widget".split())


@dataclass
class Block:
    """A run of text: the element path that holds it, its own element, and whether that is declared main content.

    ``hints`` is how many elements around it, up to the main content's, hint at something else.
    """

    path: str
    tag: str
    declared: bool
    text: str
    hints: int


def without_asides(blocks: list[Block], around: list[int]) -> list[Block]:
    """The blocks under no more hints than the page's main text, as hints around that speak of the page's layout.

    ``around`` has the number of hints around each element of main content.  On a page without such content,
    the main text is where most characters are.
    """
    if any(b.declared and not b.hints for b in blocks):
        return [b for b in blocks if b.hints <= (0 if b.declared else min(around))]
    held: dict[int, int] = defaultdict(int)
    for b in blocks:
        held[b.hints] += len(b.text)
    return [b for b in blocks if b.hints <= max(held, key=held.get)]


def blocks_of(source: str | None) -> list[Block]:
    """A page's text blocks in order, without those that their elements or names declare to be no content."""
    source = source or ""
    open_: list[tuple[str, str, bool, bool, int]] = []  # tag, path so far, aside, main, hints
    around: list[int] = []
    found: list[Block] = []
    line: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text and not (open_ and open_[-1][2]):
            holders = [o for o in open_ if o[0] not in INLINE]
            path, tag = (holders[-2][1] if len(holders) > 1 else "", holders[-1][0]) if holders else ("", "")
            found.append(Block(path, tag, bool(open_ and open_[-1][3]), text, open_[-1][4] if open_ else 0))

    def close(tag: str) -> None:
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] == tag:
                del open_[i:]
                return

    while match := TAG.search(source, at):
        line.append(source[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag == "br":
            line.append(" ")
        if tag not in INLINE:
            end_block()
        if match[1]:
            close(tag)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID:
            if tag in SELF_CLOSING and any(o[0] == tag for o in open_):
                close(tag)
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match[3])).lower() if match[3] else ""
            _, path, aside, main, hints = open_[-1] if open_ else ("", "", False, False, 0)
            aside |= tag in ASIDE or tag == "header" and not main
            hint = tag in HINTS or tag != "main" and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
            if tag in MAIN and not aside and all(o[0] != "article" for o in open_):
                if not main and not hint:
                    around.append(hints)
                hints = 0
            # Numbers in names, and all names around the main content, are often the page's own.
            path = f"/{tag}" if tag in MAIN else f"{path}/{tag} {re.sub('[0-9]+', '0', names)}".rstrip()
            open_.append((tag, path, aside, main or tag in MAIN, hints + hint))
    line.append(source[at:])
    end_block()
    return without_asides(found, around)


def number(text: str) -> int:
    """A text's hash as a signed 64-bit number."""
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def page_nodes(source: Column) -> Column:
    """Each block's place in the page's tree: its path, the layout of that path in this page, and its text, as hashes."""
    @F.pandas_udf("array<struct<path: long, layout: long, text: long, declared: boolean, size: int>>")
    def nodes(pages: pd.Series) -> pd.Series:
        out = []
        for page in pages:
            blocks = blocks_of(page)
            layouts = defaultdict(list)
            for b in blocks:
                layouts[b.path].append(b.tag)
            # A heading is one with the text under it, so "Ingredients" above different lists is no repeated text.
            texts = [b.text + after.text if b.tag in HEADINGS else b.text for b, after in zip(blocks, [*blocks[1:], *blocks[-1:]])]
            out.append([(number(b.path), number(" ".join(dict.fromkeys(layouts[b.path]))), number(text), b.declared, len(b.text))
                        for b, text in zip(blocks, texts)])
        return pd.Series(out, index=pages.index, dtype=object)

    return nodes(source)


def page_texts(source: Column) -> Column:
    """The texts of a page's blocks, in order and each on a line of its own."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(b.text for b in blocks_of(page)) for page in pages], index=pages.index, dtype=object)

    return texts(source)


def repeated_main_texts(pages: DataFrame, least: float) -> DataFrame:
    """(host, path, text, declared): texts in declared main content that nearly all pages of the host repeat at that node."""
    main = F.transform(F.filter("nodes", lambda n: n["declared"]), lambda n: F.struct(n["path"].alias("path"), n["text"].alias("text")))
    once = pages.select("host", main.alias("main")).where(F.size("main") > 0).dropDuplicates(["host", "main"])
    # A node itself is counted as a row without text.
    held = F.array_distinct(F.concat("main", F.transform("main", lambda n: F.struct(n["path"].alias("path"), F.lit(None).cast("long").alias("text")))))
    counts = once.select("host", F.explode(held).alias("n")).groupBy("host", "n.path", "n.text").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.where("c > 1")
    totals = counts.where(F.col("text").isNull()).select("host", "path", F.col("c").alias("m"))
    return counts.where(F.col("text").isNotNull()).join(totals, ["host", "path"]).where(
        1 - (F.col("c") - 1) / F.col("m") < least).select("host", "path", "text", F.lit(True).alias("declared"))


def unimportant_blocks(pages: DataFrame, least: float = 0.3, style_share: float = 0.2, least_pages: int = 4,
                       most_removed: float = 0.9) -> DataFrame:
    """(host, page_hash, places): the blocks whose branch of their host's merged tree has low importance.

    All pages of a host (columns host, page_hash, nodes) are merged into one tree, equal pages as one.  A text
    on a share p of a node's pages tells -log2(p) bits, at most 1: 0 if all pages have it, and 1 if no more than half do,
    however large the host is.  A block's importance mixes that with the entropy of its node's layouts, to the base of
    the number of pages.  A block goes if it has less than ``least`` and its node is on ``least_pages`` pages.

    Being declared main content raises a block's importance to 1 - (c - 1) / m, for c of m pages: it goes only if most pages
    with the node repeat it.  Pages with the same declared content count as one there, so an article that a host has many
    times stays.  A page keeps all its blocks if over ``most_removed`` of its text would go: it is then a near copy of others.
    """
    once = pages.select("host", "page_hash", "nodes").dropDuplicates(["host", "page_hash"])
    node = ["host", "path"]
    others = F.filter("nodes", lambda n: ~n["declared"])
    texts = once.select("host", F.explode(F.array_distinct(F.transform(others, lambda n: F.struct(n["path"].alias("path"), n["text"].alias("text"))))
                                          ).alias("n")).groupBy("host", "n.path", "n.text").agg(F.count(F.lit(1)).alias("c"))
    held = once.select("host", F.explode(F.array_distinct(F.transform(others, lambda n: F.struct(n["path"].alias("path"), n["layout"].alias("layout"))))
                                         ).alias("n")).groupBy("host", "n.path", "n.layout").agg(F.count(F.lit(1)).alias("k"))
    totals = held.groupBy(*node).agg(F.sum("k").alias("m"), F.sum(F.col("k") * F.log("k")).alias("klogk")).where(F.col("m") >= least_pages)
    content = F.least(F.lit(1.0), -F.log2(F.col("c") / F.col("m")))
    style = (F.log("m") - F.col("klogk") / F.col("m")) / F.log("m")
    low = texts.where("c > 1").join(totals, node).where(content * (1 - style_share) + style * style_share < least).select(
        *node, "text", F.lit(False).alias("declared"))
    low = low.unionByName(repeated_main_texts(once, least))
    blocks = once.select("host", "page_hash", F.aggregate("nodes", F.lit(0), lambda n, x: n + x["size"]).alias("all"),
                         F.posexplode("nodes").alias("place", "n")).select("host", "page_hash", "all", "place", "n.*")
    return blocks.join(low, [*node, "text", "declared"], "left_semi").groupBy("host", "page_hash").agg(
        F.collect_set("place").alias("places"), F.sum("size").alias("removed"), F.first("all").alias("all")).where(
        F.col("removed") <= F.col("all") * most_removed).select("host", "page_hash", "places")


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Each page's (page_id, url, text): its blocks joined by an empty line, without the unimportant ones.

    Character references are decoded and white space in a block becomes one space.  A page without
    source or without main text has an empty one.  Pages without a host in their address are merged as
    one host.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("source"),
                        F.xxhash64(source).alias("page_hash"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)).alias("host")
    low = unimportant_blocks(rows.select(host, "page_hash", page_nodes(F.col("source")).alias("nodes")))
    blocks = rows.select("page_id", "url", host, "page_hash", page_texts(F.col("source")).alias("texts"))
    important = F.filter(F.split("texts", "\n"), lambda text, place: ~F.array_contains("places", place))
    text = F.when(F.col("places").isNull(), F.replace("texts", F.lit("\n"), F.lit("\n\n"))).otherwise(F.array_join(important, "\n\n"))
    return blocks.join(low, ["host", "page_hash"], "left").select(
        F.col("page_id").alias(page_id), F.col("url").alias(url), text.alias("text"))
