"""Main text of web pages, with each site's template deduced from its pages.

A page is a sequence of tokens: its tags, each with the tags around it, and its text blocks. Tokens
that occur equally often on the same pages of a host share an occurrence vector and form a class. A
class of several tokens that stands on most of the host's pages belongs to the template if the parts
that hold its texts do too; a text counts as many tokens as it has words. Everything else on a page
fills the template's slots.

Slots inside menus, headers, footers, sidebars, notices, adverts, forms and comments are dropped. If
the page marks its main part, the text is the slots of that part; otherwise it is all remaining slots.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.keys import broadcast_if_counted_small, stored
from cratedigger.sources.tables import read_table

# Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas",
          "audio", "video", "select", "textarea", "button", "datalist", "map"}
# Elements and roles that frame a page.
FRAME = {"nav", "footer", "aside", "form", "dialog", "menu", "fieldset"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog",
               "menu", "menubar", "toolbar"}
# Words in a class or id that mark a part as foreign to the article, wherever it stands.
FOREIGN = ("ads?|advert\\w*|banner|sponsor\\w*|promo\\w*|related|recommend\\w*|share|sharing|social|comments?|replies|respond|disqus|"
           "discussion|cookies?|consent|gdpr|notices?|alerts?|popup|modal|newsletter|subscribe|subscription|signup|login")
# Words that name the frame, but also stand in the class of a layout around everything ("with-sidebar").
LAYOUT = "nav\\w*|menu\\w*|breadcrumbs?|header|masthead|topbar|footer|sidebar|widget\\w*|search|toolbar|pagination|copyright|legal"
# Those of them that also name sections of an article. Many tools make a section's id from its heading.
TOPICS = "related|recommend\\w*|social|sharing|discussion|notices?|alerts?"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
         "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
         "tr", "ul"}
# Open elements whose end tag may be missing, and the opening tags that end them.
ENDED_BY = {"head": BLOCK, "p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
SPACE = re.compile(r"\s+")
# A class belongs to the template if it stands on this share of a host's pages and on this many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 3


def _words(names: str) -> re.Pattern:
    return re.compile(rf"(?:^|[-_\s])(?:{names})(?:$|[-_\s\d])", re.I)


FOREIGN_WORDS, LAYOUT_WORDS, TOPIC_WORDS = _words(FOREIGN), _words(LAYOUT), _words(TOPICS)


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) - (1 << 63)


@dataclass(eq=False)
class Place:
    """Where text stands: the tags around it, and what they say about it."""

    tag: str = ""
    path: int = 0  # identifies the tags from the root to here
    around: Place | None = None
    silent: bool = False
    framed: bool = False  # by a tag or role, here or further out
    named: bool = False  # the element's own class or id has a foreign word
    arranged: bool = False  # the element itself is a header or has a layout word
    in_article: bool = False
    names_around: int = 0  # named elements from here outwards
    topic: bool = False  # a section whose id may come from its heading
    heading: bool = False  # a heading, or inside one
    prose: bool = False  # has a paragraph of its own
    foreign: bool = False
    layout: bool = False
    main: bool = False

    def inside(self, tag: str, attrs: dict[str, str]) -> Place:
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".strip()
        style = attrs.get("style", "").replace(" ", "").lower()
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style
        outer = tag not in ("html", "body")
        # Blog systems write categories, tags and the page's number into the class of these elements.
        own_article = tag in MAIN and not self.in_article
        named = outer and not own_article and tag not in HEADINGS and bool(FOREIGN_WORDS.search(names))
        topic = (named and tag == "section" and not FOREIGN_WORDS.search(attrs.get("class", ""))
                 and not FOREIGN_WORDS.search(TOPIC_WORDS.sub(" ", attrs["id"])))
        self.prose |= tag == "p"
        return Place(
            tag, _token(str(self.path), tag, names if outer and not own_article else ""), self, self.silent or tag in SILENT or hidden,
            self.framed or outer and (tag in FRAME or attrs.get("role", "").lower() in FRAME_ROLES), named,
            outer and tag not in HEADINGS and (tag == "header" or bool(LAYOUT_WORDS.search(names))), self.in_article or tag == "article",
            self.names_around + named, topic, self.heading or tag in HEADINGS)

    def judge(self, wrappers: set[Place]) -> None:
        """Set ``foreign``, ``layout`` and ``main`` from the element around; names of ``wrappers`` say nothing."""
        out = self.around
        self.foreign = out.foreign or self.framed or self.named and self not in wrappers and not (self.topic and self.prose and out.main)
        self.main = out.main or self.tag in MAIN and not out.foreign
        self.layout = not self.main and (out.layout or self.arranged)


class PageReader(HTMLParser):
    """Reads a page into ``blocks``, pairs of text and place, and ``places``, one per tag."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.places, self.blocks, self.text = [Place()], [Place()], [], []
        self.feed(html or "")
        self.close()
        self.end_block()
        self.judge()

    def judge(self) -> None:
        """Tell the main part from the rest.

        A foreign word may also stand in the class of a wrapper around the page's article or main
        element ("page no-comments"). It is ignored if no such element stands outside such parts and
        they hold more text than everything outside. That text is kept as well.
        """
        for place in self.places[1:]:
            place.judge(set())
        wrappers = set()
        for tag in ("main", "article"):
            marks = [p for p in self.places if p.tag == tag and not (p.framed or p.silent)]
            least = min((p.names_around for p in marks), default=0)
            if not least:
                continue
            held, named, passed = {p for p in marks if p.names_around == least}, set(), set()
            for place in list(held):
                while (place := place.around) and place not in passed:
                    passed.add(place)
                    if place.named:
                        named.add(place)
            for place in self.places:
                if place.around in held:
                    held.add(place)
            outside = self.slots()
            if sum(len(text) for text, place in self.blocks if place in held) > sum(len(text) for text, _ in outside):
                wrappers |= named
                for place in self.places[1:]:
                    place.judge(wrappers)
                for _, place in outside:
                    place.main = True

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        if text:
            self.blocks.append((text, self.open[-1]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK:
            self.end_block()
            for k in range(len(self.open) - 1, 0, -1):
                if tag in ENDED_BY.get(self.open[k].tag, ()):
                    del self.open[k:]
                elif self.open[k].tag in BLOCK and self.open[k].tag not in ENDED_BY:
                    break
        if tag not in VOID:
            self.open.append(self.open[-1].inside(tag, {k: v or "" for k, v in attrs}))
            self.places.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in BLOCK and tag not in BLOCK:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.text.append(data)

    def slots(self) -> list[tuple[str, Place]]:
        """Text blocks outside the frame of the page."""
        return [(text, place) for text, place in self.blocks if not (place.foreign or place.layout)]


def page_tokens(html: str | None) -> tuple[int, Counter]:
    """A key of the page's text, and how often each (token, part that holds it, words) occurs outside the frame.

    Tags have no words. Pages that differ only in their frame have one key.
    """
    page = PageReader(html)
    slots = page.slots()
    tags = [(p.path, 0, 0) for p in page.places if not (p.foreign or p.layout)]
    texts = [(_token(str(p.path), text), p.around.path if p.around else 0, text.count(" ") + 1) for text, p in slots]
    return _token(*([text for text, p in slots if p.main] or [html or ""])), Counter(tags + texts)


def page_text(html: str | None, template: set[int]) -> str:
    """The page's main text, blocks in order with an empty line between them.

    Headings that many of a site's articles share ("Ingredients") are no template. A marked main part in
    which everything is repeated is a repeated article, and is kept.
    """
    slots = PageReader(html).slots()
    marked = [(text, place) for text, place in slots if place.main]
    own = [text for text, place in marked or slots if place.main and place.heading or _token(str(place.path), text) not in template]
    return "\n\n".join(own or [text for text, _ in marked])


def host_templates(pages: DataFrame) -> DataFrame:
    """Per ``host`` the tokens of its template ``texts``, from columns ``host`` and ``html``.

    Copies of a page count once, so an article published many times is no template.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in batch[["host", "html"]].itertuples(index=False):
                page, found = page_tokens(html)
                rows += [(host, page, *token, n) for token, n in found.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "around", "words", "n"])

    seen = (pages.select("host", "html")
            .mapInPandas(tokens, "host string, page long, token long, around long, words long, n long").distinct())
    vectors = stored(seen.groupBy("host", "token", "around", "words").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages")), "page-tokens")
    root = vectors.where(F.col("token") == Place().path).select("host", F.col("pages").alias("all_pages"))
    frequent = (vectors.join(root, "host").where(
        F.col("pages") >= F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("all_pages"))))
    classes = (frequent.groupBy("host", "vector", "pages").agg(F.sum(F.greatest("words", F.lit(1))).alias("size"))
               .where("size > 1").select("host", "vector", "pages"))
    valid = frequent.join(classes, ["host", "vector", "pages"])
    nested = valid.where("words > 0").join(valid.where("words = 0").select("host", F.col("token").alias("around")), ["host", "around"])
    return nested.groupBy("host").agg(F.collect_set("token").alias("texts"))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with their main ``text``; a column of that name is replaced, all others are kept.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line. Missing and empty pages, and pages of markup only, have an empty text.
    Pages without a host in their address are treated as pages of one host. Repeated rows stay.
    """
    address = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)"
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), address, 1), F.lit("")))
    templates = stored(host_templates(pages.select(host.alias("host"), F.col(html).alias("html"))), "site-templates")
    size = templates.agg(F.count("*"), F.coalesce(F.max(F.size("texts")), F.lit(0))).first()
    known = broadcast_if_counted_small(templates.select(F.col("host").alias("site"), "texts"), size[0], 100 + 8 * size[1])

    @F.pandas_udf("string")
    def read(bodies: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([page_text(b, set() if t is None else set(t)) for b, t in zip(bodies, texts)], dtype=object)

    rows = pages.select(F.struct("*").alias("row"), host.alias("host")).join(known, F.col("host") == F.col("site"), "left")
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c != "text"]
    return rows.select(*kept, read(F.col("row")[html], F.col("texts")).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
