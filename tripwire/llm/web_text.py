"""The main text of web pages.

What a site repeats on many of its pages is its template: menus, footers,
banners, and boxes inside its articles.  Every block is hashed with all that it
holds; Spark counts on how many different pages of a host each hash occurs, and
those that recur are cut from the host's pages.  What is something other than the
article by its tag or its whole name (a menu, a form, an advert, reader
comments) goes as well; a telling word in a longer name needs further evidence.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import result_of, stored

#: An element is part of the template if it is on so many different pages of a host, however large that is.
TEMPLATE_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li
    main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Starting one of these ends an open one of the named elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("table ul ol dl body article section div select".split())
#: Elements that are never part of the text, and words of class, id or role that may tell the same.
NOT_TEXT = RAW | frozenset("""head nav aside form button select datalist dialog menu svg canvas
    object audio video math""".split())
NOT_TEXT_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs
    comment comments complementary consent cookie cookies disqus form gdpr menu modal nav navbar
    navigation newsletter notice popup promo promoted recommended related reply respond search share
    sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split())
#: These are the page's own only outside the article.
FRAME_WORDS = frozenset("alert contentinfo footer header masthead".split())
MAIN = frozenset(("article", "main"))
#: Different articles can have the same heading, cell or item, so these recur only as links or with their box.
PARTS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption legend summary".split())
#: Inside an article, these may also say the same on many pages: a license line, a quotation, an example.
SENTENCES = frozenset("p pre blockquote figure address details table ul ol dl".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTROLS = frozenset("a button select label option".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


def _telling(names: list[tuple[str, str]]) -> tuple[bool, bool]:
    """Whether names (attribute and value) surely, or only maybe, tell that an element isn't text.

    A class or role made of telling words only is sure, and so is a word that
    both the id and a class have.  ``market-share`` or the id ``related`` may
    as well be what a part of the article is about.
    """
    found: dict[str, set[str]] = {"id": set(), "class": set(), "role": set()}
    sure = False
    for attribute, value in names:
        for name in value.lower().strip("\"'").split():
            words = {w for w in re.split(r"[^a-z0-9]+", name) if w}
            found[attribute.lower()] |= words & NOT_TEXT_WORDS
            sure |= attribute.lower() != "id" and bool(words) and words <= NOT_TEXT_WORDS
    return sure or bool(found["id"] & found["class"]), any(found.values())


class Page:
    """The elements of a page and the stretches of text between its tags."""

    def __init__(self, source: str):
        self.source = source
        self.tags, self.parents, self.words, self.starts, self.ends = ["html"], [-1], [frozenset()], [0], [len(source)]
        self.telling = [(False, False)]
        self.texts: list[tuple[int, int, int, int]] = []  # element, start, end, block number
        stack, at, block = [0], 0, 0
        while True:
            m = _MARKUP.search(source, at)
            stop = m.start() if m else len(source)
            if stop > at:
                self.texts.append((stack[-1], at, stop, block))
            if not m:
                break
            at = m.end()
            tag = (m[2] or m[5] or "").lower()
            if not tag:
                continue
            block += tag in BLOCKS
            if m[1] or m[4]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[depth]] == tag:
                        self._close(stack, depth, at)
                        break
                continue
            if tag in BLOCKS:
                self._end_open(stack, {"p"} if tag not in ENDS else ENDS[tag] | {"p"}, m.start())
            if tag == "br":
                self.texts.append((stack[-1], -1, -1, block))
            if tag in VOID:
                continue
            self.tags.append(tag)
            self.parents.append(stack[-1])
            attributes = m[3] or ""
            names = _NAMED.findall(attributes) if attributes else []
            words = frozenset(w for _, v in names for w in re.split(r"[^a-z0-9]+", v.lower()))
            self.telling.append(_telling(names) if words & NOT_TEXT_WORDS else (False, False))
            self.words.append(words | {"-hidden"} if attributes and _HIDDEN.search(attributes) else words)
            self.starts.append(m.start())
            self.ends.append(len(source))
            if tag in RAW:
                end = re.compile(f"</{tag}[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
                self.ends[-1] = at
            else:
                stack.append(len(self.tags) - 1)

    def _close(self, stack: list[int], depth: int, at: int) -> None:
        for element in stack[depth:]:
            self.ends[element] = at
        del stack[depth:]

    def _end_open(self, stack: list[int], tags: set[str], at: int) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.tags[stack[depth]]
            if tag in tags:
                self._close(stack, depth, at)
                return
            if tag in SCOPES:
                return

    def inside(self) -> list[bool]:
        """For each element whether it is in an article or main part, or is one."""
        out = []
        for tag, parent in zip(self.tags, self.parents, strict=True):
            out.append(tag in MAIN or parent >= 0 and out[parent])
        return out

    def linked(self) -> list[bool]:
        """For each element whether most of its text is in links or controls."""
        link = []
        for tag, parent in zip(self.tags, self.parents, strict=True):
            link.append(tag in CONTROLS or parent >= 0 and link[parent])
        every, links = [0] * len(link), [0] * len(link)
        for element, start, end, _ in self.texts:
            n = len(self.source[start:end].strip()) if start >= 0 else 0
            every[element] += n
            links[element] += n * link[element]
        for element in range(len(link) - 1, 0, -1):
            every[self.parents[element]] += every[element]
            links[self.parents[element]] += links[element]
        return [2 * some > n for some, n in zip(links, every, strict=True)]

    def article(self) -> int:
        """A hash of the article and main parts, or of the page if it has none: equal for copies of a page."""
        parts = [self.source[self.starts[e]:self.ends[e]] for e, tag in enumerate(self.tags) if tag in MAIN]
        return xxhash.xxh3_64_intdigest(" ".join(" ".join(parts or [self.source]).split())) >> 1

    def subtrees(self) -> dict[int, int]:
        """Hashes of the elements that may belong to a template, with all they hold.

        Those are blocks that neither are nor hold an article, and in an article
        only boxes, not its paragraphs.
        """
        linked, inside = self.linked(), self.inside()
        holds = set()
        for element, tag in enumerate(self.tags):
            while tag in MAIN and element >= 0 and element not in holds:
                holds.add(element)
                element = self.parents[element]
        return {e: xxhash.xxh3_64_intdigest(" ".join(self.source[self.starts[e]:self.ends[e]].split())) >> 1
                for e, tag in enumerate(self.tags)
                if e and tag in BLOCKS and tag != "body" and e not in holds
                and (linked[e] or tag not in PARTS and not (inside[e] and tag in SENTENCES))}

    def main_text(self, template: frozenset[int]) -> str:
        """The text without the ``template``, a line for each block."""
        cut = {e for e, h in self.subtrees().items() if h in template} if template else set()
        inside = self.inside()
        linked = self.linked() if any(maybe for _, maybe in self.telling) else []
        kept: list[bool] = []
        for e, (tag, parent, words) in enumerate(zip(self.tags, self.parents, self.words, strict=True)):
            framed = not inside[e] and (tag in ("header", "footer") or words & FRAME_WORDS)
            kept.append((parent < 0 or kept[parent]) and e not in cut and tag not in NOT_TEXT
                        and not framed and "-hidden" not in words
                        and (tag in ("html", "body") or not (
                            self.telling[e][0] or self.telling[e][1] and tag not in HEADINGS and linked[e])))
        main = any(k and tag in MAIN for k, tag in zip(kept, self.tags, strict=True))
        blocks: dict[int, list[str]] = {}
        for element, start, end, block in self.texts:
            if kept[element] and (inside[element] or not main):
                blocks.setdefault(block, []).append(self.source[start:end] if start >= 0 else " ")
        lines = (" ".join(entities.unescape("".join(b)).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


def templates(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``page`` and ``template``: the hashes of its elements that recur on its host.

    ``pages`` has ``page, host, html``; equal pages of a host have the same ``page``.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                found = [Page(s or "") for s in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([page.article() for page in found], pa.int64()),
                     pa.array([sorted(set(page.subtrees().values())) for page in found], pa.list_(pa.int64()))],
                    ["page", "host", "article", "hashes"])

    on_page = stored(pages.select("page", "host", "html")
                     .mapInArrow(hashes, "page long, host string, article long, hashes array<long>")
                     .select("page", "host", "article", F.explode("hashes").alias("hash")), "page_subtrees")
    recurring = (on_page.select("host", "hash", "article").distinct().groupBy("host", "hash").count()
                 .where(F.col("count") >= least_pages).select("host", "hash"))
    return (on_page.join(recurring.hint("merge"), ["host", "hash"])
            .groupBy("page").agg(F.collect_set("hash").alias("template")))


def extract(pages: DataFrame, **limits) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space inside a block is one space,
    and blocks are lines.  A null or empty page, or one without an article's
    text, gives an empty text; pages whose url has no host share one template.
    """
    named = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)),
        F.lit("")).alias("host")).withColumn("page", F.xxhash64("host", "html"))
    found = result_of(lambda: templates(named, **limits), "templates")

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([Page(source or "").main_text(frozenset(hashes.tolist() if hashes is not None else ()))
                          for source, hashes in zip(html, template, strict=True)], dtype="object")

    return (named.join(found.hint("merge"), "page", "left")
            .select("page_id", "url", text("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
