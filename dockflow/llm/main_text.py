"""Main text of web pages, by markup and by what a host's pages share.

Markup makes the first choice: text in menus, footers, forms and the like goes, and of
a page with an article element only the article stays. What is left of every page is
compared across its host: runs of words that most of its pages share are boilerplate, and
all others stay, also those that a few pages quote from each other.

Runs are matched by hashes of all windows of ``RUN`` words. Shuffling a row per word
would move several times the input, so windows are first narrowed down: equal windows
have the same anchor, their least-hashed few words, so an anchor is on every page that has
the window. Anchors are counted on all pages, and only windows whose anchor is on most pages
of the host are counted themselves.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import textarrays as ta
from dockflow.llm.texts import saved

#: Words from which on a run that most pages of one host share is boilerplate.
RUN = 8
#: Fewer pages than this say nothing about a host.
FEWEST_PAGES = 3
#: Words of an anchor.
ANCHOR = 4
#: Bits of the table of shared anchors, and of each part of it that one task fills. A full
#: table lets more windows through to the comparison and changes no result.
BITS, PART_BITS = 1 << 26, 1 << 20
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
#: Elements that run on within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside form menu dialog button select head".split())
#: Classes, ids and roles of elements that are no main text. Only whole names count, since
#: ``has-sidebar`` or ``with-comments`` describe the layout around an article.
_ASIDE_NAMES = re.compile(
    r"(?:(?:site|page)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|contentinfo|disqus|footer|header|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[_-](?:area|bar|block|box|container|list|section|widget|wrapper|\d+))?",
    re.IGNORECASE)
#: Elements whose end tag may be left out, with the tags that begin after them then.
_CELL_ENDS = frozenset("td th tr tbody tfoot".split())
_ENDED_BY = {
    "p": frozenset("address article aside blockquote dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr li main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": _CELL_ENDS, "th": _CELL_ENDS, "tr": frozenset(["tr", "tbody", "tfoot"])}
#: Elements within which such tags belong to inner elements.
_SCOPES = frozenset("ul ol dl menu table button object".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Blocks hold no white space but blanks between their words.
_BLANK = np.arange(256) == 32
_LOW = np.uint64((1 << 32) - 1)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*\"?true", re.IGNORECASE)


def _unwanted(tag: str, attributes: str) -> bool:
    if tag in _VOID or tag in ("html", "body"):
        return False
    return tag in _ASIDE or bool(attributes) and (
        any(_ASIDE_NAMES.fullmatch(name) for found in _NAMES.findall(attributes) for name in " ".join(found).split())
        or bool(_HIDDEN.search(attributes)))


class _Skipped:
    """The elements open within a skipped one, which is the first, and where they begin."""

    def __init__(self, tag: str, at: int):
        self.tags, self.begins = [tag], [at]

    def ends_before(self, tag: str, closing: bool, inside: dict[str, int]) -> bool:
        """Whether the skipped element is over where this tag stands, without an end tag."""
        if not closing:
            return tag in _ENDED_BY.get(self.tags[0], ()) and _SCOPES.isdisjoint(self.tags)
        # An end tag of nothing that is open in here belongs to a parent.
        return tag not in self.tags and (
            self.tags[0] in _ENDED_BY and tag not in _INLINE and tag not in ("p", "br") or inside.get(tag, 0) > 0)

    def close(self, tag: str) -> None:
        if tag in self.tags:
            at = len(self.tags) - 1 - self.tags[::-1].index(tag)
            # The end of an inline element leaves the blocks in it open.
            end = at + 1 if at and tag in _INLINE else None
            del self.tags[at:end], self.begins[at:end]

    def article(self, end: int) -> tuple[int, list[int]]:
        """Length of the innermost open article or main element up to ``end``, and where it and those around it begin."""
        at = max((i for i, tag in enumerate(self.tags) if tag in ("article", "main")), default=-1)
        return (end - self.begins[at], self.begins[: at + 1]) if at >= 0 else (0, [])


def _walk(page: str, kept: list[int]) -> tuple[list[str], str, list[int]]:
    """Text blocks of the page, the element that holds them, and where the elements begin that hide the longest article.

    Elements that begin at ``kept`` are not skipped.
    """
    found: dict[str, list[str]] = {"article": [], "main": [], "": []}
    inside, part, last = {"article": 0, "main": 0}, [], 0
    skipped: _Skipped | None = None
    hidden: tuple[int, list[int]] = (0, [])

    def close_block() -> None:
        text = " ".join(html.unescape("".join(part)).split())
        part.clear()
        if text:
            for place in ("article", "main", ""):
                if not place or inside[place]:
                    found[place].append(text)

    for match in _TOKEN.finditer(page):
        if not skipped:
            part.append(page[last : match.start()])
        last = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        closing = bool(match["close"])
        if skipped:
            over = skipped.ends_before(tag, closing, inside)
            if over or closing and (tag in inside or tag == skipped.tags[0]):
                hidden = max(hidden, skipped.article(match.start()))
            if not over:
                if closing:
                    skipped.close(tag)
                elif tag not in _VOID:
                    skipped.tags.append(tag)
                    skipped.begins.append(match.start())
                if not skipped.tags:
                    skipped = None
                continue
            skipped = None
        if tag not in _INLINE:
            if tag == "br":
                part.append(" ")
                continue
            close_block()
        if closing:
            if tag in inside:
                inside[tag] = max(0, inside[tag] - 1)
        elif match.start() not in kept and _unwanted(tag, match["attributes"]):
            skipped = _Skipped(tag, match.start())
        elif tag in inside:
            inside[tag] += 1
    if skipped:
        hidden = max(hidden, skipped.article(len(page)))
    else:
        part.append(page[last:])
    close_block()
    place = next((p for p in ("article", "main") if found[p]), "")
    return found[place], place, hidden[1]


def blocks(page: str) -> list[str]:
    """Text blocks in page order: those of the article or main element, if there is one.

    Unwanted elements are skipped, but not those around the article, which is the one
    that has more text than all that is left without it.
    """
    texts, place, around = _walk(page, [])
    if around:
        more, holder, _ = _walk(page, around)
        size = sum(map(len, texts))
        if holder and sum(map(len, more)) - (size if holder == place else 0) > size:
            return more
    return texts


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [" ".join(blocks(page or "")) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _windows(batch: pa.RecordBatch, run: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, place and hash of each window of ``run`` words, and the hash of its anchor.

    Hashes differ between hosts.
    """
    hosts, size = batch.column("host").to_numpy().view(np.uint64), min(ANCHOR, run)
    for first, _, data, offsets in ta.text_blocks(batch.column("text")):
        starts, ends, firsts = ta.word_bounds(data, offsets, _BLANK)
        sums = ta.prefix_sums(ta.span_hashes(ta.prefix_sums(ta.byte_codes(data)), starts, ends))
        at = np.arange(max(0, len(starts) - size + 1))
        anchors = ta.span_hashes(sums, at, at + size)
        chosen = ta.sliding_argmin(anchors, run - size + 1)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[: len(chosen)]
        at = np.flatnonzero(np.arange(len(chosen)) + run <= firsts[rows + 1])
        rows = rows[at]
        host = hosts[first + rows]
        yield (first + rows, at - firsts[rows], ta.mixed(ta.span_hashes(sums, at, at + run) ^ host),
               ta.mixed(anchors[chosen[at]] ^ host))


def _anchors(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """Each anchor of a page once: 32 bits of its hash, below the binary logarithm of the pages that must have it.

    Rounding that number down and shortening the hash let more windows through, never
    fewer, and the rows shuffle in less space.
    """
    for batch in batches:
        least = np.maximum(FEWEST_PAGES, batch.column("n_pages").to_numpy() // 2 + 1)
        power = np.log2(least).astype(np.uint64) << np.uint64(32)
        for rows, _, _, anchors in _windows(batch, run):
            anchors = anchors & _LOW | power[rows]
            order = np.lexsort((anchors, rows))
            rows, anchors = rows[order], anchors[order]
            new = np.ones(len(rows), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64))], ["anchor"])


def _table_part(bits: pa.Table) -> pa.Table:
    marks = np.zeros(PART_BITS, bool)
    at = bits.column("bit").to_numpy()
    marks[at % PART_BITS] = True
    return pa.table({"part": pa.array([int(at[0]) // PART_BITS], pa.int64()), "marks": pa.array([np.packbits(marks).tobytes()])})


def _candidates(batches: Iterator[pa.RecordBatch], run: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(window, page, at, n_pages)`` for the windows whose anchor the table marks."""
    for batch in batches:
        pages, sizes = batch.column("page").to_numpy(), batch.column("n_pages").to_numpy()
        for rows, at, windows, anchors in _windows(batch, run):
            bit = (anchors % np.uint64(BITS)).astype(np.int64)
            some = (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows[some].view(np.int64)), pa.array(pages[rows[some]]), pa.array(at[some].astype(np.int32)),
                 pa.array(sizes[rows[some]])], ["window", "page", "at", "n_pages"])


def _unique_runs(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            words = text.split(" ")
            cover = np.zeros(len(words) + run + 1, np.int64)
            np.add.at(cover, np.array(places or [], np.int64), 1)
            np.add.at(cover, np.array(places or [], np.int64) + run, -1)
            texts.append(" ".join(w for w, c in zip(words, np.cumsum(cover)) if not c))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``(page_id, url, text)`` with the main text of every row of ``pages``.

    Character references are decoded, white space within a block becomes one blank, and
    blocks are joined by one blank in page order. Null and empty pages, and pages with
    nothing but boilerplate, have an empty text. A run of ``run`` words is boilerplate if
    over half of the host's pages have it, and three at least; pages with equal texts count
    once. Pages without a host are compared with each other.
    """
    number = pages.schema["page_id"].dataType.simpleString()
    parsed = saved(pages.select("page_id", "url", "html").mapInArrow(
        _parsed, f"page_id {number}, url string, text string"), "pages", "zstd")
    host = F.xxhash64(F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1), F.lit(""))))
    parsed = parsed.withColumn("host", host).withColumn("page", F.xxhash64("text", "host"))
    # Stored, so that Spark knows their sizes and moves the texts only where these are large.
    hosts = saved(parsed.groupBy("host").agg(F.count_distinct("page").alias("n_pages"))
                  .where(F.col("n_pages") >= FEWEST_PAGES), "hosts")
    texts = parsed.select("host", "page", "text").join(hosts, "host")
    anchors = (texts.mapInArrow(partial(_anchors, run=run), "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
               .where("n >= shiftleft(1L, CAST(shiftright(anchor, 32) AS INT))"))
    parts = (anchors.select((F.col("anchor") % BITS).alias("bit")).distinct()
             .groupBy(F.floor(F.col("bit") / PART_BITS)).applyInArrow(_table_part, "part long, marks binary").toArrow())
    table = np.zeros((BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, marks in zip(parts.column("part").to_pylist(), parts.column("marks").to_pylist()):
        table[part] = np.frombuffer(marks, np.uint8)
    windows = texts.mapInArrow(partial(_candidates, run=run, table=table.ravel()), "window long, page long, at int, n_pages long")
    common = (windows.select("window", "page", "n_pages").distinct().groupBy("window", "n_pages").count()
              .where((F.col("count") >= FEWEST_PAGES) & (2 * F.col("count") > F.col("n_pages"))).select("window"))
    # Equal pages give equal places, which count once.
    places = saved(windows.join(common, "window", "left_semi").groupBy("page").agg(F.collect_set("at").alias("places")), "places")
    return parsed.join(places, "page", "left").select("page_id", "url", "text", "places").mapInArrow(
        partial(_unique_runs, run=run), f"page_id {number}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_texts(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
