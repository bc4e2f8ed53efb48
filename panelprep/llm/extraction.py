"""The main text of web pages, found by how much text each tag path holds.

A tag path leads from the root to an element that holds text, such as
``html/body/div.story/p``.  Articles have long blocks with punctuation on few
paths; menus, adverts and notices have short ones, mostly links.  For each path
of a page the lengths and the punctuation of its blocks are summed up,
smoothed with those of its container, fused into one score, and compared with
the best container's.
"""

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelprep.llm.tables import read_table

#: Elements that have no end.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that open where one of these may not stay open, up to the given container.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that hold paragraphs, lists and headings.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "center", "table", "td"}
#: Elements that are never part of the main text.
LEFT_OUT = set("head title script style nav footer aside form button select textarea noscript template svg iframe object dialog menu".split())
#: Words in class, id or role that mark what surrounds an article, or its readers' comments.
AROUND = set(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies discussion disqus"
    " footer gdpr legal login menu menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related replies"
    " reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks of the article itself.
ARTICLE = {"article", "main"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡]")
#: Part of the best container's score that a path needs.
LEAST = 0.25


class Block(NamedTuple):
    path: str
    container: str
    text: str
    linked: int
    main: bool


class Blocks(HTMLParser):
    """The blocks of text in a page, without those that can't be main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, name in paths, left out, in the article
        self.found: list[Block] = []
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = [(tag, name) for tag, name, _, _ in self.open if tag not in INLINE]
            last = max((i for i, (tag, _) in enumerate(names) if tag in CONTAINERS), default=-1)
            path = [name for _, name in names]
            self.found.append(Block("/".join(path), "/".join(path[: last + 1]), text, self.linked, any(main for *_, main in self.open)))
        self.text, self.linked = [], 0

    def close_to(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags``, unless one of ``within`` was opened in it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.end_block()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.close_to({"p"}, CONTAINERS)
            self.end_block()
        if tag in CLOSES:
            self.close_to(*CLOSES[tag])
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(named.values())).lower()))
        main = tag in ARTICLE or named.get("role") in ARTICLE
        inside = any(m for *_, m in self.open)
        out = bool(self.open and self.open[-1][2]) or tag in LEFT_OUT or tag == "header" and not inside or tag not in ("html", "body") and bool(words & AROUND)
        name = ".".join([tag, *re.sub(r"\d+", "", named.get("class", "")).split()])
        self.open.append((tag, name, out, main and not out))

    def handle_endtag(self, tag: str) -> None:
        if any(t == tag for t, *_ in self.open):
            while True:
                if self.open[-1][0] not in INLINE:
                    self.end_block()
                if self.open.pop()[0] == tag:
                    return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if any(tag == "a" for tag, *_ in self.open):
                self.linked += len("".join(data.split()))


class Ratio:
    """Text and punctuation that a path's blocks have on average, without their links."""

    def __init__(self) -> None:
        self.blocks = self.own = self.marks = 0

    def add(self, b: Block) -> None:
        self.blocks += 1
        self.own += max(0, len(b.text.replace(" ", "")) - b.linked)
        self.marks += len(PUNCTUATION.findall(b.text)) if b.linked < len(b.text) / 2 else 0

    def fused(self) -> float:
        return self.own / self.blocks * (1 + self.marks / self.blocks)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by a space; empty if there is none."""
    page = Blocks()
    page.feed(html or "")
    if not page.rawdata.startswith("<!--"):  # an open comment hides the rest
        page.close()
    page.end_block()
    blocks = page.found
    if any(b.main for b in blocks):
        blocks = [b._replace(container="") for b in blocks if b.main]
    paths, containers = {}, {}
    for b in blocks:
        paths.setdefault(b.path, Ratio()).add(b)
        containers.setdefault(b.container, Ratio()).add(b)
    if not blocks:
        return ""
    best = max(containers.values(), key=lambda r: r.own * (1 + r.marks / r.blocks)).fused()

    def chosen(b: Block) -> bool:
        # Paths with nothing but links are menus, wherever they stand.
        own = paths[b.path]
        return own.own > 0 and (own.fused() + containers[b.container].fused()) / 2 >= LEAST * best

    return " ".join(b.text for b in blocks if chosen(b))


@F.pandas_udf(StringType())
def main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text).astype(object)


def extract_text(df: DataFrame, html: str, text: str = "text") -> DataFrame:
    """``df`` with the main text of each page in column ``text``.

    That is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments.  Character references are decoded and white
    space in a block is one space.  Null, empty and textless pages give an
    empty text; repeated rows are treated alike, and a column that already has
    the name is replaced.
    """
    return df.withColumn(text, main_texts(F.col(html)))


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, "html").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
