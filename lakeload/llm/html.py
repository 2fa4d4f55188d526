"""Main text of web pages, by removing what a site repeats on its pages.

Every element of a page is hashed with all that it holds.  Spark counts these
hashes per host over pages with different main text, so that copies of an
article count once whatever menu or advert surrounds them.  Elements that
recur on a large part of a host's pages are its template and are cut out; so
are elements that by their kind or name never hold main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import work_root

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements that never hold main text.
ASIDE = frozenset(
    "applet aside audio button canvas datalist dialog embed footer form head iframe input label map menu nav noscript "
    "object option script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same group, as their end tags may be left out.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Words in a class, id or role that name parts beside the main text.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|"
    r"respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)


class _Element:
    __slots__ = ("tag", "digest", "first_block", "first_text", "aside", "main")

    def __init__(self, tag: str, named: str, first_block: int, first_text: int, aside: bool, main: bool):
        self.tag, self.first_block, self.first_text, self.aside, self.main = tag, first_block, first_text, aside, main
        self.digest = xxhash.xxh64(f"{tag} {named}")


class PageReader(HTMLParser):
    """Collects a page's text blocks and the hash of each of its elements.

    Elements whose hash is in ``template`` are left out of the text, but for those
    that stand in a line with other text, such as a name in a sentence.
    """

    def __init__(self, template: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self._template = template
        self.hashes: list[int] = []
        self._blocks: list[tuple[str, bool]] = []
        self._text: list[str] = []
        # Which parts of the open block's text are not in a template element.
        self._own: list[bool] = []
        self._open = [_Element("", "", 0, 0, False, False)]
        self._open_blocks: list[int] = []
        self._open_tags: Counter[str] = Counter()

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text and any(own and part.strip() for own, part in zip(self._own, self._text)):
                self._blocks.append((text, self._open[-1].main))
            self._text, self._own = [], []

    def _cut(self, element: _Element) -> None:
        """Leave out a template element's text; what came before it in its block stays."""
        if element.tag in BLOCKS:
            del self._blocks[element.first_block :]
        elif len(self._blocks) == element.first_block:
            self._own[element.first_text :] = [False] * (len(self._own) - element.first_text)
        else:
            self._end_block()
            del self._blocks[element.first_block + bool(element.first_text) :]

    def _close(self) -> None:
        element = self._open[-1]
        if element.tag in BLOCKS:
            self._end_block()
            self._open_blocks.pop()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        value = element.digest.intdigest()
        self._open[-1].digest.update(value.to_bytes(8, "little"))
        if not element.aside:
            self.hashes.append(value)
            if value in self._template:
                self._cut(element)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            # A paragraph ends where the next block starts.
            if self._open_blocks and self._open[self._open_blocks[-1]].tag == "p":
                paragraph = self._open_blocks[-1]
                while len(self._open) > paragraph:
                    self._close()
            while self._open[-1].tag in ENDED_BY.get(tag, ()):
                self._close()
            self._end_block()
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
                self._own.append(True)
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        above = self._open[-1]
        # A header inside the article holds its title; elsewhere it is the site's.
        aside = above.aside or tag in ASIDE or (tag == "header" and not above.main) or (
            bool(named) and tag not in ("html", "body", "article", "main") and bool(NAMES.search(named))
        )
        main = above.main or tag in ("article", "main")
        if tag in BLOCKS:
            self._open_blocks.append(len(self._open))
        self._open_tags[tag] += 1
        self._open.append(_Element(tag, named, len(self._blocks), len(self._text), aside, main))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._close()

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            while self._open[-1].tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        element.digest.update(data.encode("utf-8", "replace"))
        if not element.aside:
            self._text.append(data)
            self._own.append(True)

    def read(self, page: str) -> list[str]:
        """Text blocks of the page's articles, or of all of it if it marks none."""
        self.feed(page)
        self.close()
        while len(self._open) > 1:
            self._close()
        self._end_block()
        main = [text for text, in_main in self._blocks if in_main]
        return main or [text for text, _ in self._blocks]


def _hashed(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            pages = batch.slice(start, 500)
            contents, found = [], []
            for page in pages.column("html").to_pylist():
                reader = PageReader()
                text = "\n".join(reader.read(page))
                contents.append(xxhash.xxh64_intdigest(text.encode("utf-8", "replace")))
                found.append(np.unique(np.array(reader.hashes, np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pages.column("host"),
                    pa.array(np.array(contents, np.uint64).view(np.int64)),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                names=["host", "content", "elements"],
            )


def _extracted(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            pages = batch.slice(start, 500)
            texts = [
                "\n".join(PageReader(frozenset(np.array(cut or (), np.int64).view(np.uint64).tolist())).read(page))
                for page, cut in zip(pages.column("html").to_pylist(), pages.column("template").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [pages.column("id"), pages.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"]
            )


def main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_pages: int = 5,
    least_share: float = 0.5,
) -> DataFrame:
    """Extract the main text of each page.

    An element is part of a host's template if it recurs on at least
    ``least_pages`` pages and ``least_share`` of all pages of that host,
    pages with equal main text counting once.  Returns one row per row of
    ``pages``: the id, the URL and ``text``, one line per block.  A null page
    has an empty text; pages without a host form a site together.
    """
    work_root(pages.sparkSession)
    pages = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    ).withColumn("host", F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1))))
    elements = pages.select("host", "html").mapInArrow(
        _hashed, "host long, content long, elements array<long>"
    ).checkpoint()
    sizes = elements.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    template = (
        elements.select("host", "content", F.explode("elements").alias("element"))
        .distinct()
        .groupBy("host", "element")
        .agg(F.count("*").alias("seen"))
        .where(F.col("seen") >= least_pages)
        .join(sizes.where(F.col("pages") >= least_pages), "host")
        .where(F.col("seen") >= least_share * F.col("pages"))
        # A host has few such elements: each is on half of its pages.
        .groupBy("host")
        .agg(F.collect_list("element").alias("template"))
        .checkpoint()
    )
    return (
        pages.join(template, "host", "left")
        .select("id", "url", "html", "template")
        .mapInArrow(_extracted, pages.select("id", "url").schema.simpleString()[7:-1].replace(":", " ") + ", text string")
        .withColumnsRenamed({"id": id_col, "url": url_col})
    )
