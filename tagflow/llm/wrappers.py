"""Main text of web pages, by wrappers learned from all pages of the same host.

Text that most pages of a host have in the same place, by the tags that lead to it, belongs to the
host's template. What is left of a page is its text, without the parts that markup names as
navigation, adverts, comments and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tagflow.llm import arrays
from tagflow.session import ensure_checkpoint_dir

#: Pages of a host that must share a text for it to be template, at least; they must also be more than half.
LEAST_PAGES = 3
#: An article with less than one in so many characters of a page is a teaser beside the text.
SHARE = 4
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
OUTSIDE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg"
    " template textarea title".split()
)
#: Words that say in an element's class, id or role that it is not main text.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that stand beside these in names of such elements, as in `site-nav` or `related-posts`. Others, as
#: in `social-security`, make it the name of a subject.
BESIDE = frozenset(
    "area articles aside bar block bottom box button buttons card cards container content desktop fixed global group header"
    " holder icons inline inner item items js label left link links list local main middle mobile module outer overlay"
    " page panel post posts primary reader region right row secondary section signup site slot sticky story stories"
    " text thread title top unit user wrap wrapper".split()
)
#: Elements that an open paragraph ends at.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav"
    " ol p pre section table ul".split()
)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def labelled(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role of an element, taken whole, names something other than main text."""
    for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & LABELS and words <= LABELS | BESIDE:
            return True
    return False


class Node:
    """An element: its tag, whether its labels exclude it, and its parts, which are nodes and strings."""

    __slots__ = ("tag", "outside", "parts", "_own")

    def __init__(self, tag: str, outside: bool = False):
        self.tag, self.outside, self.parts, self._own = tag, outside, [], None

    @property
    def own(self) -> str:
        """The text directly in this element; for a finished tree."""
        if self._own is None:
            self._own = " ".join(" ".join(x for x in self.parts if isinstance(x, str)).split())
        return self._own

    def elements(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node)]


class _Builder(HTMLParser):
    """Builds a tree from any markup: unclosed elements end with their parent, stray end tags are skipped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = {"p"} if tag in _ENDS_PARAGRAPH else _CLOSES.get(tag, ())
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in ends:
                del self.open[k:]
                break
            if self.open[k].tag not in INLINE and self.open[k].tag != "p":
                break
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        # The id of a heading is made of its words.
        aside = bool(named) and tag not in ("html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6") and labelled(attrs)
        comment = tag == "article" and "comment" in named
        # The header of a page goes; that of an article has its headline.
        page_header = tag == "header" and all(x.tag not in ("article", "main") for x in self.open)
        node = Node(tag, tag in OUTSIDE or aside or hidden or comment or page_header)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def blocks(node: Node, skip: frozenset[int] | set[int] = frozenset()) -> list[str]:
    """The text of each block below `node` in page order, with white space as single spaces.

    Of the elements in `skip`, the text directly in them is left out.
    """
    out, line, todo = [], [], [node]
    while todo:
        x = todo.pop()
        if x is None:
            out.append("".join(line))
            line = []
        elif isinstance(x, str):
            line.append(x)
        elif x.outside:
            line.append(" ")
        elif x.tag == "br":
            line.append(" ")
        else:
            parts = [" " if isinstance(part, str) else part for part in x.parts] if id(x) in skip else x.parts
            todo.extend(reversed(parts) if x.tag in INLINE else (None, *reversed(parts), None))
    out.append("".join(line))
    return [text for text in (" ".join(x.split()) for x in out) if text]


def places(root: Node) -> list[tuple[int, Node]]:
    """The visible elements with text of their own, each with a hash of that text and the tags that lead to it."""
    found, todo = [], [(root, b"")]
    while todo:
        x, above = todo.pop()
        if not x.outside:
            path = blake2b(above + x.tag.encode("utf-8", "replace"), digest_size=8).digest()
            if x.own:
                text = blake2b(path + x.own.encode("utf-8", "replace"), digest_size=8).digest()
                found.append((int.from_bytes(text, "big", signed=True), x))
            todo.extend((part, path) for part in x.elements())
    return found


def _outermost(root: Node, tag: str) -> list[Node]:
    found, todo = [], [root]
    while todo:
        x = todo.pop()
        if x.tag == tag and not x.outside:
            found.append(x)
        elif not x.outside:
            todo.extend(reversed(x.elements()))
    return found


def named_text(root: Node) -> list[str] | None:
    """The blocks that markup names as the page's article, in page order; None if most text stands elsewhere."""
    size = lambda found: sum(map(len, found))
    whole = None
    for tag in ("article", "main"):
        found = [text for x in _outermost(root, tag) for text in blocks(x)]
        if found:
            whole = size(blocks(root)) if whole is None else whole
            if SHARE * size(found) >= whole:
                return found
    return None


def main_text(html: str | None, template: list[int] | None = None) -> str:
    """The main text of a page: its blocks, joined by newlines; empty for a null page.

    A page that is template for the most part keeps all: it may be one of many copies of an article.
    """
    if not html:
        return ""
    root = parse(html)
    named = named_text(root)
    if named is not None:
        return "\n".join(named)
    if template:
        known, found = set(template), places(root)
        same = [x for place, x in found if place in known]
        if 2 * sum(len(x.own) for x in same) < sum(len(x.own) for _, x in found):
            return "\n".join(blocks(root, {id(x) for x in same}))
    return "\n".join(blocks(root))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The columns of `pages` other than `html`, with `text`.

    Pages whose address has no host share a wrapper. `text` replaces a column of that name.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")))
    rows = pages.select(row.alias("row"), F.col(html).cast("string").alias("html"), host.alias("host"))
    first = StructType([
        *rows.schema.fields, StructField("text", StringType()), StructField("places", ArrayType(LongType())), StructField("key", LongType()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of pages that name their article; of others the markup and its places."""
        for batch in batches:
            for part in arrays.slices([batch], "html"):
                texts, found, left = [], [], []
                for html in part["html"].to_pylist():
                    root = parse(html) if html else None
                    named = named_text(root) if html else []
                    texts.append(None if named is None else "\n".join(named))
                    found.append(list({x for x, _ in places(root)}) if named is None else None)
                    left.append(html if named is None else None)
                new = [pa.array(x, kind) for x, kind in ((left, pa.string()), (texts, pa.string()), (found, pa.list_(pa.int64())))]
                columns = [part["row"], new[0], part["host"], *new[1:], part["key"]]
                yield pa.RecordBatch.from_arrays(columns, names=first.names)

    pages = rows.withColumn("key", F.xxhash64("html")).mapInArrow(read, first).checkpoint()
    plain = pages.where("text is null")
    # Copies of a page count once. A null place stands for the page itself.
    found = plain.select(F.col("host").alias("of"), "key", F.explode(F.array_append("places", F.lit(None))).alias("place")).distinct()
    counts = found.groupBy("of", "place").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES).checkpoint()
    pages_of = counts.where("place is null").select("of", F.col("n").alias("pages"))
    # More than half of the pages have each, so a host has at most twice as many as a page has places.
    common = counts.where("place is not null").join(pages_of, "of").where("2 * n > pages")
    wrappers = common.groupBy("of").agg(F.collect_list("place").alias("wrapper"))
    found = plain.join(wrappers, F.col("host") == F.col("of"), "left").select("row", "html", "wrapper")
    schema = StructType([found.schema["row"], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "html"):
            texts = [main_text(*x) for x in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=schema.names)

    return pages.where("text is not null").select("row", "text").union(found.mapInArrow(run, schema)).select("row.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
