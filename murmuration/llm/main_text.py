"""Main text of web pages by consensus of each host's pages.

1. Every page's containers are scored by the prose they hold, and the best one
   votes for its path of tags and classes, digits removed.
2. Spark adds the votes up by host; the paths with a fair share of them are where
   the templates of the host keep their article.
3. Every page is read again and gives the text at the path that holds its prose,
   or of its own best container if all of them hold clearly less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm.workspace import stored

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that may hold an article.
CONTAINERS = {"article", "body", "center", "div", "main", "section", "table", "tbody", "td", "tr"}
# Elements whose content is never article text.
OUTSIDE = {
    "aside", "button", "canvas", "dialog", "embed", "footer", "form", "head", "iframe", "input", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
# Words in a class, id or role of furniture around an article, or of a layout that holds both.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pager", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets",
}
# Those that name what readers wrote, which may be longer than the article.
REPLIES = {"comment", "comments", "disqus", "replies", "reply", "respond"}
# Those that name what frames a whole page, unless a word of POSTS stands beside them, as in entry-footer.
FRAME = {"contentinfo", "footer", "masthead", "menu", "nav", "navbar", "navigation"}
POSTS = {"article", "entry", "post", "story"}
# First words of labels that tell what a page has or lacks, as in has-sidebar and no-ads.
STATES = {"has", "no", "with", "without"}
# Open elements that a new element of the key's kind ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# The least share of a host's votes that makes a path one of its templates.
FAIR_SHARE = 0.05
_WORDS = re.compile(r"[A-Za-z]+")
# Camel case splits into words, as in adBox and cookieNotice.
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _words(labels: str) -> set[str]:
    """The words of a class, id or role, without those of states."""
    found: set[str] = set()
    for label in labels.split():
        words = [w.lower() for w in _WORDS.findall(_HUMP.sub(" ", label))]
        if words and words[0] not in STATES:
            found.update(words)
    return found


class Region:
    """The page, or an element in it whose labels may mark furniture.

    ``own`` and ``held`` are its prose without and with the regions in it, ``own_tags``
    and ``tags`` the articles, mains and first headings there.
    """

    __slots__ = ("held", "in_article", "outer", "own", "own_tags", "readable", "tags", "words")

    def __init__(self, outer: Region | None, words: set[str], in_article: bool):
        self.outer, self.words, self.in_article, self.readable = outer, words, in_article, outer is None
        self.own, self.held = 0, 0
        self.own_tags: set[str] = set()
        self.tags: set[str] = set()


class Element:
    """An open or closed element: its generalised path, whether its text is left out, its region, and where its blocks lie.

    ``above`` is the element around it, ``framed`` tells whether it holds a page's navigation or footer.
    """

    __slots__ = ("above", "begin", "depth", "end", "framed", "mark", "outside", "region", "step", "tag")

    def __init__(self, tag: str, step: str, outside: bool, region: Region, begin: int, above: Element | None = None):
        self.above, self.framed, self.step = above, False, step
        self.tag, self.outside, self.region, self.begin, self.end = tag, outside, region, begin, -1
        self.depth = (above.depth if above else 0) + bool(step)
        self.mark = hash((above.mark, step)) if above and step else above.mark if above else 0

    @property
    def path(self) -> str:
        """The steps from the page down to this element. It is put together on demand: kept everywhere, paths of deep pages fill the memory."""
        steps, at = [], self
        while at:
            steps.append(at.step)
            at = at.above
        return "".join(reversed(steps))


def _mark_of(path: str) -> int:
    """The mark that elements at this path carry."""
    mark = 0
    for step in path.split(">")[1:]:
        mark = hash((mark, ">" + step))
    return mark


class PageReader(HTMLParser):
    """Collects a page's text blocks in order and its containers as ranges of blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        page = Region(None, set(), False)
        root = Element("", "", False, page, 0)
        self.open, self.containers = [root], [root]
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.regions = [page]
        self.region = page
        self.of: list[Region] = []
        self.text: list[str] = []
        self.link_chars = 0
        self.feed(html)
        self.close()
        self._leave(1)
        self._flush()
        root.end = len(self.blocks)
        self.prose = [max(0, len(block) - 2 * links) for block, links in zip(self.blocks, self.linked, strict=True)]
        if len(self.regions) > 1:
            self._find_layout()
            self._drop_furniture()
        self.sums = [0]
        for n in self.prose:
            self.sums.append(self.sums[-1] + n)

    def _find_layout(self) -> None:
        """Mark the regions as readable that are a layout around the article.

        Such a region holds the page's main element, its only articles, or most of
        its prose with little beside it. What readers wrote is never taken for the
        article for its length.
        """
        for region, prose in zip(self.of, self.prose, strict=True):
            region.own += prose
        for region in reversed(self.regions):  # inner ones first
            region.held += region.own
            if region.outer and (not region.words & REPLIES or region.tags & {"article", "main"}):
                region.outer.held += region.held
        page = self.regions[0]
        free, tags = page.own, set(page.own_tags)
        for region in self.regions[1:]:
            if not region.outer.readable:
                continue
            only = "article" in region.tags and "article" not in tags and region.held >= free
            most = not region.words & REPLIES and 2 * region.held >= page.held and region.held > 4 * free
            # A title outside stands with its article, unless both are in one.
            titled = region.in_article or "h1" in region.tags or "h1" not in tags
            if "main" in region.tags or only or (most and titled):
                region.readable = True
                free += region.own
                tags |= region.own_tags

    def _drop_furniture(self) -> None:
        kept = [region.readable for region in self.of]
        places = [0]
        for keep in kept:
            places.append(places[-1] + keep)
        self.containers = [c for c in self.containers if c.region.readable]
        for c in self.containers:
            c.begin, c.end = places[c.begin], places[c.end]
        self.blocks, self.linked, self.prose = ([x for x, keep in zip(xs, kept, strict=True) if keep] for xs in (self.blocks, self.linked, self.prose))

    def _flush(self) -> None:
        block = " ".join("".join(self.text).split())
        if block:
            self.blocks.append(block)
            self.linked.append(self.link_chars)
            self.of.append(self.region)
        self.text.clear()
        self.link_chars = 0

    def _leave(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(self.open) > depth:
            element = self.open.pop()
            if element.tag in BLOCKS:
                self._flush()
            element.end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._flush()
            # A block ends an open paragraph, with whatever is still open in it.
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == "p":
                    self._leave(depth)
                    break
                if self.open[depth].tag in BLOCKS:
                    break
        for depth in range(len(self.open) - 1, 0, -1) if tag in CLOSES else ():
            if self.open[depth].tag in CLOSES[tag]:
                self._leave(depth)
                break
            if self.open[depth].tag in {"ul", "ol", "dl", "table", "select"}:
                break
        if tag in VOID:
            if tag in {"br", "hr", "img"}:
                self.text.append(" ")
            return
        above = self.open[-1]
        named = dict(attrs)
        labels = " ".join(named.get(name) or "" for name in ("class", "id", "role"))
        named_by = _words(labels) if labels.strip() else set()
        words = named_by & (FURNITURE | {"header"})
        outside = above.outside or tag in OUTSIDE or "hidden" in named or named.get("aria-hidden") == "true"
        region = above.region
        if not outside and (words or tag in {"article", "main", "h1", "header"}):
            in_article = any(e.tag in {"article", "main"} for e in self.open)
            if in_article:
                # An article's own header holds its title; a page's header is furniture.
                words.discard("header")
            elif tag == "header":
                outside = True
            if tag in {"article", "main", "h1"} and not words:
                region.own_tags.add(tag)
                around: Region | None = region
                while around:
                    around.tags.add(tag)
                    around = around.outer
            elif words and tag not in {"html", "body", "article", "main"}:
                if tag in BLOCKS:
                    region = Region(region, words, in_article)
                    self.regions.append(region)
                else:
                    outside = True
        classes = ".".join(sorted(set(re.sub(r"[\d>]+", "", named.get("class") or "").lower().split())))
        step = f">{tag}{'.' + classes if classes else ''}" if tag in CONTAINERS else ""
        element = Element(tag, step, outside, region, len(self.blocks), above)
        if not above.outside and (tag in {"nav", "footer"} or tag == "header" and outside or words & FRAME) and not named_by & POSTS:
            for e in self.open:
                e.framed = True
        self.open.append(element)
        if tag in CONTAINERS and not outside:
            self.containers.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._leave(depth)
                return
            # A stray inline end tag closes nothing beyond its block.
            if tag not in BLOCKS and self.open[depth].tag in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.text.append(data)
            if not data.isspace():
                self.region = self.open[-1].region
            if any(e.tag == "a" for e in self.open[-3:]):
                self.link_chars += len(data)

    def best(self) -> Element | None:
        """The container of the page's article.

        It is the smallest one with nearly all of the prose, where articles and mains
        come first, or the widest one around it that adds more of the article.
        """
        held = [(self.held(c), c) for c in self.containers if c.end > c.begin]
        named = [x for x in held if x[1].tag in {"article", "main"}]
        held = named or held
        if not held:
            return None
        most = max(score for score, _ in held)
        # Among containers that hold nearly as much, the innermost one has the least around the article.
        return self._widened(max((x for x in held if x[0] >= 0.9 * most), key=lambda x: (x[1].depth, x[0]))[1])

    def _widened(self, chosen: Element) -> Element:
        """The widest container around the chosen one that adds blocks, but no frame of the page and no list of links."""
        around = chosen.above
        while around and not around.framed:
            if around.tag in CONTAINERS or not around.tag:
                added = [*range(around.begin, chosen.begin), *range(chosen.end, around.end)]
                if sum(2 * self.linked[i] > len(self.blocks[i]) for i in added) > 2:
                    break
                if added:
                    chosen = around
            around = around.above
        return chosen

    def held(self, *containers: Element) -> int:
        """The prose in containers given in text order, counted once where they overlap."""
        total = done = 0
        for c in containers:
            total += max(0, self.sums[c.end] - self.sums[max(c.begin, done)])
            done = max(done, c.end)
        return total

    def at(self, paths: list[str] | None) -> str:
        """The text at the first of the paths that holds nearly as much prose as any of them.

        If the page's best container holds more than twice as much, it is taken instead.
        Where it lies around those at the path, its other blocks belong to the article
        too, unless they are mostly links.
        """
        best = self.best()
        chosen = [best] if best else []
        marks = [_mark_of(path) for path in paths or ()]
        found = [[c for c in self.containers if c.mark == mark and c.end > c.begin] for mark in marks]
        scores = [self.held(*containers) for containers in found]
        most = max(scores, default=0)
        if any(found) and 2 * most >= self.held(*chosen):
            chosen = next(containers for containers, score in zip(found, scores, strict=True) if containers and score >= 0.9 * most)
            if best and all(best.begin <= c.begin and c.end <= best.end for c in chosen):
                within = {i for c in chosen for i in range(c.begin, c.end)}
                return "\n\n".join(self.blocks[i] for i in range(best.begin, best.end) if i in within or 2 * self.linked[i] <= len(self.blocks[i]))
        out: list[str] = []
        done = 0
        for c in chosen:
            out += self.blocks[max(c.begin, done) : c.end]
            done = max(done, c.end)
        return "\n\n".join(out)


def host(url: str) -> Column:
    """The lower-case host of a URL without ``www.``; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths = [], []
        for name, html in zip(*batch.columns, strict=True):
            best = PageReader(html.as_py() or "").best()
            if best:
                hosts.append(name.as_py())
                paths.append(best.path)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string())], names=["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [PageReader(html.as_py() or "").at(paths.as_py()) for html, paths in zip(batch.column(0), batch.column(1), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string())], names=[*batch.schema.names[2:], "text"])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """All columns of ``pages`` but the HTML, with the main ``text`` of each page.

    Blocks are joined by blank lines, white space inside a block is one space.
    A null, empty or textless page has an empty text. Pages without a host vote
    together. Paths with equal votes are tried in alphabetical order.
    """
    named = pages.withColumn("__host", host(url))
    votes = named.select("__host", html).mapInArrow(_vote, "host string, path string").groupBy("host", "path").agg(F.count("*").alias("n"))
    votes = votes.withColumn("of", F.sum("n").over(Window.partitionBy("host"))).where(F.col("n") >= FAIR_SHARE * F.col("of"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    winners = stored(votes.groupBy(F.col("host").alias("__host")).agg(ranked["path"].alias("__paths")), "host-paths")
    others = [c for c in pages.columns if c not in (html, "text")]
    joined = named.join(winners, "__host", "left").select(F.col(html).alias("__html"), "__paths", *[F.col(f"`{c}`") for c in others])
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in joined.schema.fields[2:])
    return joined.mapInArrow(_extract, f"{fields}text string")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))
