"""Main text of web pages, by removing the template that the pages of a site share.

Every element outside a page's article is described by a hash of its subtree.
Spark counts on how many pages of a host each hash occurs; subtrees that recur on
many of them belong to the site's template and are deleted. On a page that marks
its article, the hash leaves out the words, as menus and adverts keep their
shape while their text changes; on other pages it includes them, as there the
article itself has the same shape everywhere. There, an element is never deleted
when it holds most of the page's text, or is only a part of a sentence, list or
table. Copies of a page count once. Elements that never hold main text,
by their name or class, are deleted too, which also serves hosts of a few pages.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.staging import staged
from itinera.sources.tables import read_table

# A subtree is template when it occurs on at least this many pages of its host and this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.1

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|object|textarea|select|title)"
                     r"(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|<[a-zA-Z/!?][^>]*\Z""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
                    "section summary table tbody td tfoot th thead tr ul".split())
# Which open elements a start tag closes, and the elements that this does not reach beyond.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_ARTICLE = frozenset({"article", "main"})
# Blocks whose words may recur in the main text of many pages, such as a heading or a table cell.
_PARTS = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li summary td th tr".split())
# Elements, and whole classes, ids and roles, that mark what is never main text, unless it holds the article.
_NEVER = frozenset("nav footer aside form button menu dialog head svg math".split())
_NEVER_NAMED = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies footer menu nav navbar navigation newsletter notice popup promo related share sidebar "
                         "social sponsored subscribe".split())
# Words that may stand beside those in a hyphenated name, as in site-footer; has-sidebar marks no sidebar.
_BESIDE = frozenset("area bar block bottom box container global left links list main page post primary right secondary "
                    "section site top widget wrapper".split())


def never_text(marks: str) -> bool:
    """Whether one of an element's class names, ids and roles marks what is never main text."""
    for mark in marks.split():
        parts = set(re.split("[-_]+", mark.strip("-_")))
        if parts & _NEVER_NAMED and parts <= _NEVER_NAMED | _BESIDE:
            return True
    return False


class Page:
    """The elements of a page in order, with their parents, and its text in runs between tags."""

    def __init__(self, source: str | None) -> None:
        self.names, self.marks, self.parents = [""], [""], [-1]
        self.runs: list[tuple[int, str | None]] = []  # (element, text); None separates blocks
        text, at = _HIDDEN.sub(" ", source or ""), 0
        stack = [0]
        for tag in _TAG.finditer(text):
            if tag.start() > at:
                self.runs.append((stack[-1], text[at:tag.start()]))
            at = tag.end()
            name = (tag[2] or "").lower()
            if name in _BLOCKS:
                self.runs.append((stack[-1], None))
            elif name == "br":
                self.runs.append((stack[-1], " "))
            if not name or name in _VOID or name in ("svg", "math") and tag[3].endswith("/"):
                continue
            if tag[1]:
                self._close(stack, {name}, frozenset())
                continue
            if name in _BLOCKS:
                self._close(stack, {"p"}, _BLOCKS - {"p"})
            if name in _CLOSES:
                self._close(stack, *_CLOSES[name])
            self.names.append(name)
            self.marks.append(" ".join(a or b or c for a, b, c in _NAMES.findall(tag[3])).lower() if tag[3] else "")
            self.parents.append(stack[-1])
            stack.append(len(self.names) - 1)
        self.runs.append((stack[-1], text[at:]))

    def _close(self, stack: list[int], names: set[str], barriers: frozenset[str] | set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if self.names[stack[k]] in names:
                del stack[k:]
                return
            if self.names[stack[k]] in barriers:
                return

    def articles(self) -> tuple[list[bool], list[bool]]:
        """Which elements lie in an article, and which contain one."""
        inside = [False] * len(self.names)
        around = [False] * len(self.names)
        for k in range(1, len(self.names)):
            inside[k] = inside[self.parents[k]] or self.names[k] in _ARTICLE
            if self.names[k] in _ARTICLE:
                up = self.parents[k]
                while up >= 0 and not around[up]:
                    around[up] = True
                    up = self.parents[up]
        return inside, around

    def sizes(self) -> list[int]:
        """Characters of text in each element."""
        sizes = [0] * len(self.names)
        for k, text in self.runs:
            sizes[k] += len(text.strip()) if text else 0
        for k in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[k]] += sizes[k]
        return sizes

    def _path(self, k: int) -> set[int]:
        """An element and those around it."""
        path = set()
        while k >= 0:
            path.add(k)
            k = self.parents[k]
        return path

    def article_path(self) -> set[int]:
        """The innermost element that holds most of the longest article, and those around it."""
        articles = [k for k, name in enumerate(self.names) if name in _ARTICLE]
        if not articles:
            return set()
        sizes = self.sizes()
        path = self._path(chosen := max(articles, key=lambda k: sizes[k]))
        for k in articles:
            if k > chosen and 2 * sizes[k] > sizes[chosen] and chosen in (inner := self._path(k)):
                chosen, path = k, inner
        return path

    def subtree_hashes(self) -> dict[int, int]:
        """A hash for each element that may be template: outside the article, and not containing it."""
        inside, around = self.articles()
        sizes = self.sizes()
        own: list[set[str]] = [set() for _ in self.names]
        if not around[0]:
            for k, text in self.runs:
                if text and not text.isspace():
                    own[k].add(" ".join(text.split()))
        hashes = {}
        for k in range(len(self.names) - 1, 0, -1):
            if inside[k] or around[k] or self.names[k] in ("html", "body"):
                continue
            shape = "\0".join([self.names[k], re.sub(r"\d+", "0", self.marks[k]), *sorted(own[k])])
            digest = hashlib.blake2b(shape.encode("utf-8", "surrogatepass"), digest_size=8).digest()
            if around[0] or self.names[k] in _BLOCKS - _PARTS and 2 * sizes[k] <= sizes[0]:
                hashes[k] = int.from_bytes(digest, "little", signed=True)
            own[self.parents[k]].add(digest.hex())
        return hashes

    def text(self, template: set[int]) -> str:
        """The text outside deleted subtrees: one line for each block, white space within it as one space."""
        inside, _ = self.articles()
        hashes = self.subtree_hashes() if template else {}
        kept = self.article_path()
        deleted = [False] * len(self.names)
        for k in range(1, len(self.names)):
            if k in kept:
                continue
            name = self.names[k]
            deleted[k] = (deleted[self.parents[k]] or name in _NEVER or hashes.get(k) in template
                          or name == "header" and not inside[k]
                          or bool(self.marks[k]) and name not in ("html", "body", "main")
                          and never_text(self.marks[k]))
        blocks, line = [], []
        for k, text in [*self.runs, (0, None)]:
            if text is None:
                blocks.append(" ".join(html.unescape("".join(line)).split()))
                line = []
            elif not deleted[k]:
                line.append(text)
        return "\n".join(b for b in blocks if b)


def host(url: str = "url") -> Column:
    """The host of a URL in lower case; NULL without one."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """For each host the hashes of subtrees that recur on its pages, as (host, template).

    As each recurs on a tenth of the pages, there are never more than ten times
    the elements of an average page.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(h, x, page) for h, source, page in zip(batch["host"], batch["html"], batch["page"], strict=True)
                    for x in {0, *Page(source).subtree_hashes().values()}]
            yield pd.DataFrame(rows, columns=["host", "hash", "page"])

    # The hash 0 stands for the page itself.
    counts = (pages.where(F.col("html").isNotNull()).select(host().alias("host"), "html", F.xxhash64("html").alias("page"))
              .where("host IS NOT NULL").mapInPandas(describe, "host string, hash long, page long")
              .groupBy("host", "hash").agg(F.count_distinct("page").alias("n")))
    counts = staged(counts, "subtree-counts")
    sizes = counts.where("hash = 0").select("host", F.col("n").alias("pages"))
    return (counts.where((F.col("hash") != 0) & (F.col("n") >= MIN_PAGES)).join(sizes, "host")
            .where(F.col("n") >= MIN_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("hash").alias("template")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page; an empty string where there is none.

    A NULL html counts as empty; pages without a host are cleaned by names and
    classes alone. A column named ``text`` is replaced.
    """
    templates = staged(site_templates(pages), "templates").withColumnsRenamed({"host": "__host"})

    @F.pandas_udf("string")
    def main_text(source: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([Page(s).text(set() if t is None else set(t)) for s, t in zip(source, template, strict=True)],
                         dtype=object)

    kept = [c for c in pages.columns if c != "text"]
    return (pages.withColumn("__host", host()).join(templates, "__host", "left")
            .select(*kept, main_text("html", "template").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
