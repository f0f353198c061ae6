"""Main text of web pages.

Pages of a site share their surroundings, so each page is compared with the
page of the same host whose URL path is nearest in sorted order: their lines
are aligned by longest common subsequence, and shared lines are deleted.  That
neighbour can be a copy of the article, so a line is deleted only if the first and
the last page of the host hold it too; on a host of two pages none is.

Markup decides first where it is clear: by elements, and by whole names in
class, id or role.  A name, and a form, says nothing about an article or main element or what
holds the page's only ones, and is not believed if no other text is there.  Menus, headers, footers, sidebars,
notices, adverts, forms and reader comments that are marked as such are always
left out, since neighbouring pages often show different ones.  Lines inside an
article or main element always stay, since neighbouring articles may share
passages.  The comparison decides about all other lines.  If it would leave
nothing, the page repeats its neighbour and keeps its lines.

A block of text is one line, white space inside it one space, character
references decoded.  Null, empty and blank pages have empty text.  Repeated
rows give one row each; a page without a URL belongs to the empty host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from shopfloor.llm.columns import unused_name
from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

_SILENT = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "select", "textarea", "button"}
_AROUND = {"nav", "header", "footer", "aside", "menu", "dialog"}
_MAIN = {"article", "main"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = _AROUND | _MAIN | {
    "address", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "tfoot", "thead", "tr", "ul"}
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title", "head", "html"}
# Elements whose end tag may be left out, with the elements whose start then ends them.
_ENDED_BY = {
    "p": _BLOCKS - {"body", "caption", "dd", "dt", "html", "legend", "li", "summary", "tbody", "tfoot", "thead", "tr"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "caption": {"thead", "tbody", "tfoot", "tr"}}
_ENDS = {tag: {opened for opened, by in _ENDED_BY.items() if tag in by} for tag in set().union(*_ENDED_BY.values())}
_WRITING = {"p", "h1", "h2", "h3"}
_STOPS = _BLOCKS - {"address", "div", "p"}
_CELLS = {"td", "th", "tr", "thead", "tbody", "tfoot"}
# Whole names in a class, id or role that mark what surrounds an article.
_AROUND_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|top|primary|secondary)[_-])?(?:"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*)(?:[_-](?:slot|box|banner|unit|block|container|wrapper|content))?|banner|breadcrumbs?|"
    r"comments?(?:[_-](?:list|section|area|form|thread|respond))?|(?:cookies?|consent)(?:[_-]\w+)*|disqus(?:_thread)?|footer|masthead|"
    r"(?:nav|navbar|navigation|menu)(?:[_-](?:bar|menu|links|list|items?))?|newsletter(?:[_-]\w+)?|notice|popup|"
    r"related(?:[_-](?:posts|articles|links|stories|content))?|(?:share|sharing|social)(?:[_-](?:buttons|bar|links|icons|media|share))?|"
    r"sidebar|subscribe(?:[_-]\w+)?)(?!\S)|(?<!\S)site-header(?!\S)", re.IGNORECASE)
# Of the states of a comparison of two pages, every one of so many lines is kept.
_KEPT_EVERY = 256
_MAIN_PART, _OPEN_PART, _AROUND_PART, _SILENT_PART = range(4)


class _Blocks(HTMLParser):
    """Collects the lines of a page and which part of it they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements, each with its part of the page and the elements around it that have a telling name.
        self.parts: list[tuple[str, int, frozenset[int]]] = [("", _OPEN_PART, frozenset())]
        self.text: list[tuple[str, int, frozenset[int]]] = []
        self.raw_lines: list[list[tuple[str, int, frozenset[int]]]] = []
        self.open: Counter[str] = Counter()  # how many of these elements there are, by name
        self.named = 0
        self.forms: set[int] = set()
        self.written_forms: set[int] = set()  # forms with headings or paragraphs, which can hold a whole page
        self.mains: list[frozenset[int]] = []
        self.articles: list[frozenset[int]] = []

    def end_line(self) -> None:
        if self.text:
            self.raw_lines.append(self.text)
            self.text = []

    def lines(self) -> list[tuple[int, str]]:
        """The lines outside elements whose names mark them as surroundings."""
        main = frozenset().union(*self.mains)
        if all(names - main for names in self.articles):  # else those in named elements are comments or teasers
            main = main.union(*self.articles)
        return self._lines_outside(frozenset(range(self.named)) - main) or self._lines_outside(
            frozenset(self.forms - self.written_forms) - main)

    def _lines_outside(self, left_out: frozenset[int]) -> list[tuple[int, str]]:
        found = []
        for pieces in self.raw_lines:
            kept = [(text, part) for text, part, names in pieces if not names or names.isdisjoint(left_out)]
            line = " ".join("".join(text for text, _ in kept).split())
            if line:
                found.append((min(part for _, part in kept), line))
        return found

    def close_from(self, at: int) -> None:
        self.open.subtract(tag for tag, _, _ in self.parts[at:])
        del self.parts[at:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![CDATA[`` are comments in HTML, whatever their name."""
        return self.parse_bogus_comment(i, report)

    def end_page(self) -> None:
        if self.rawdata.startswith("<!"):  # a comment without an end goes on to the end of the page
            self.rawdata = ""
        self.close()
        self.end_line()

    def end_implied(self, tag: str) -> None:
        """Close what the start of this element ends."""
        if self.parts[-1][0] == "head" and tag not in _IN_HEAD:
            self.close_from(-1)
        if not any(self.open[opened] for opened in _ENDS.get(tag, ())):
            return
        for at in range(len(self.parts) - 1, 0, -1):
            opened = self.parts[at][0]
            if tag in _ENDED_BY.get(opened, ()):
                self.close_from(at)
                if tag not in _CELLS:  # a new row ends both the cell and the row before
                    break
            elif opened in _SILENT or opened == "table" or tag not in _CELLS and opened in _STOPS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_implied(tag)
        if tag in _BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in _VOID:
            return
        _, part, around = self.parts[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag in _SILENT:
            part = _SILENT_PART
        elif part < _AROUND_PART:
            # An article's own header holds its headline.
            if tag in _AROUND and not (tag == "header" and part == _MAIN_PART):
                part = _AROUND_PART
            elif tag in _MAIN or names == "main":
                part = _MAIN_PART
                (self.articles if tag == "article" else self.mains).append(around)
            elif tag == "form" or names and tag not in ("html", "body", "header") and _AROUND_NAMES.search(names):
                around |= {self.named}
                if tag == "form":
                    self.forms.add(self.named)
                self.named += 1
            if tag in _WRITING:
                self.written_forms |= around & self.forms
        if (part, around) != self.parts[-1][1:] or tag in _BLOCKS or tag in _SILENT:
            self.parts.append((tag, part, around))
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        if not self.open[tag]:
            return
        for at in range(len(self.parts) - 1, 0, -1):
            if self.parts[at][0] == tag:
                self.close_from(at)
                break
            if self.parts[at][0] in _MAIN | _AROUND and tag not in _MAIN | _AROUND | {"body", "html"}:
                break  # a stray end tag does not close the part around it

    def handle_data(self, data: str) -> None:
        if self.parts[-1][0] == "head" and not data.isspace():
            self.close_from(-1)
        if self.parts[-1][1] < _AROUND_PART:
            self.text.append((data, *self.parts[-1][1:]))


def page_lines(html: str) -> list[tuple[int, str]]:
    """The lines of a page outside its marked surroundings, each with its part of the page."""
    parser = _Blocks()
    parser.feed(html)
    parser.end_page()
    return parser.lines()


def line_hashes(lines: list[tuple[int, str]]) -> list[int]:
    return [xxh64_intdigest(line) - (1 << 63) for _, line in lines]


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Each line of ``other`` updates one long number, which has a bit for every line
    of ``own``: a zero where the common subsequence grows.  To find the places, those
    numbers are gone through backwards; only some are kept and the others worked
    out again.
    """
    common = set(own) & set(other)
    places = [at for at, line in enumerate(own) if line in common]
    rows = [line for line in other if line in common]
    masks: dict[int, int] = {}
    for bit, at in enumerate(places):
        masks[own[at]] = masks.get(own[at], 0) | 1 << bit
    full = (1 << len(places)) - 1

    def following(state: int, lines: list[int]) -> Iterator[int]:
        for line in lines:
            matching = state & masks[line]
            state = (state + matching | state - matching) & full
            yield state

    kept, state = [full], full
    for start in range(0, len(rows), _KEPT_EVERY):
        for state in following(state, rows[start:start + _KEPT_EVERY]):
            pass
        kept.append(state)
    shared, column = set(), len(places)
    for block in reversed(range(len(kept) - 1)):
        start = block * _KEPT_EVERY
        states = [kept[block], *following(kept[block], rows[start:start + _KEPT_EVERY])]
        row = len(states) - 1
        while row and column:
            if states[row] >> column - 1 & 1:
                column -= 1
            elif states[row - 1] >> column - 1 & 1:  # the zero is new: this line matches
                column, row = column - 1, row - 1
                shared.add(places[column])
            else:
                row -= 1
    return shared


def main_text(html: str, neighbour: list[int]) -> str:
    """The main text of a page, given the hashes of lines of the page next to it that may be deleted."""
    lines = page_lines(html)
    shared = shared_lines(line_hashes(lines), neighbour) if neighbour else set()
    kept = [line for at, (part, line) in enumerate(lines) if part == _MAIN_PART or at not in shared]
    return "\n".join(kept or [line for _, line in lines])


@F.arrow_udf(T.ArrayType(T.LongType()))
def _hashes(pages: pa.Array) -> pa.Array:
    return pa.array((line_hashes(page_lines(p or "")) for p in pages.to_pylist()), pa.list_(pa.int64()))


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    return pa.array((main_text(p or "", n or []) for p, n in zip(pages.to_pylist(), neighbours.to_pylist())), pa.string())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _lines_of_all(near: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """The lines of ``near`` that the further pages hold too; none without a further page."""
    def common(lines: list[int] | None, *further: list[int] | None) -> list[int]:
        others = [set(f) for f in further if f is not None]
        return [line for line in lines or () if all(line in o for o in others)] if others else []
    return pa.array(map(common, near.to_pylist(), first.to_pylist(), last.to_pylist()), pa.list_(pa.int64()))


def _page_key() -> Column:
    return F.xxhash64("page_id", "url")


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``page, neighbour, host, first, last``: for each page key the page before it on its host by URL path, or else the one after.

    ``first`` and ``last`` are the ends of the host in that order.
    The pages are sorted as a whole, so a large host spreads over many tasks;
    only the last page of each task is looked at across tasks.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select(_page_key().alias("page"), F.regexp_extract(url, r"^(?:\w+:)?//([^/?#]*)", 1).alias("host"),
                         F.regexp_extract(url, r"^(?:(?:\w+:)?//[^/?#]*)?([^?#]*)", 1).alias("path")).distinct()
    rows = stage_table(parts.orderBy("host", "path", "page").select(
        "page", "host", F.monotonically_increasing_id().alias("row")), "page_order").withColumn("task", F.shiftright("row", 33))
    page = F.struct("host", "page")
    ends = rows.groupBy("task").agg(F.min_by(page, "row").alias("first"), F.max_by(page, "row").alias("last"))
    tasks = Window.orderBy("task")
    ends = ends.select(F.col("task").alias("_task"), F.lag("last").over(tasks).alias("before"), F.lead("first").over(tasks).alias("after"))
    inside = Window.partitionBy("task").orderBy("row")
    near = rows.withColumns({"previous": F.lag(page).over(inside), "next": F.lead(page).over(inside)}).join(
        ends, F.col("task") == F.col("_task"))
    previous, following = F.coalesce("previous", "before"), F.coalesce("next", "after")
    hosts = rows.groupBy(F.col("host").alias("of")).agg(F.min_by("page", "row").alias("first"), F.max_by("page", "row").alias("last"))
    return near.join(hosts, F.col("host") == F.col("of")).select("page", "host", "first", "last", F.when(previous["host"] == F.col("host"), previous["page"]).when(
        following["host"] == F.col("host"), following["page"]).alias("neighbour"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Pages with their main text in the column ``text``, which replaces one of that name."""
    hashes = stage_table(pages.select(_page_key().alias("of"), _hashes("html").alias("lines")).groupBy("of").agg(
        F.min("lines").alias("lines")), "page_lines")
    near = stage_table(nearest_pages(pages), "near_pages")
    ends = near.select("host", "first", "last").distinct()
    for end in ("first", "last"):
        ends = ends.join(hashes.select(F.col("of").alias(end), F.col("lines").alias(f"{end}_lines")), end)

    def further(end: str) -> Column:
        return F.when((F.col(end) != F.col("page")) & (F.col(end) != F.col("neighbour")), F.col(f"{end}_lines"))

    key, lines = unused_name(pages, "page_key"), unused_name(pages, "shared_lines")
    beside = near.join(hashes, F.col("neighbour") == F.col("of")).join(ends.drop("first", "last"), "host").select(
        F.col("page").alias(key), _lines_of_all("lines", further("first"), further("last")).alias(lines))
    return pages.join(beside, _page_key() == F.col(key), "left").select(
        *[F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"], _main_text("html", lines).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
