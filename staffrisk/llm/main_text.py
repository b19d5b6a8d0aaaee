"""The main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from staffrisk.llm.rows import map_rows

# Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
DROPPED = frozenset("aside button canvas dialog footer head iframe math menu nav noscript object script select "
                    "style svg template textarea title".split())
# Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment "
                         "comments complementary consent contentinfo cookie cookies disqus footer gdpr login masthead "
                         "menu modal nav navbar navigation newsletter notice notification overlay pager pagination "
                         "popup promo promoted promotion related replies respond search share sharing sidebar signup "
                         "skip social sponsor sponsored subscribe toolbar widget".split())
# Names such as has-sidebar or no-comments tell of the page's layout, not of the element's own text.
LAYOUT = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S*", re.IGNORECASE)
WORDS = re.compile(r"[A-Za-z][a-z]*")
CONTAINERS = frozenset("div section article main body html".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# A start of the first closes an open element of the others, up to the nearest of the last.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Element:
    """An open or closed element. What depends on the elements around it is kept as running values."""

    __slots__ = ("tag", "label", "parent", "dropped", "aside", "open", "links", "holder", "score", "letters", "linked", "chosen")

    def __init__(self, tag: str, label: str = "", parent: Element | None = None):
        self.tag, self.label, self.parent = tag, label, parent
        self.dropped = parent is not None and parent.dropped
        self.aside = parent.aside if parent else None  # number of the innermost element around that seems no article
        around = parent.open if parent else frozenset()
        self.open = around if tag in around else around | {tag}
        self.links = (parent.links if parent else 0) + (tag == "a")
        self.holder = self if tag in BLOCKS or parent is None else parent.holder
        self.score = 0.0
        self.letters = self.linked = 0
        self.chosen = False


class Page(HTMLParser):
    """The blocks of text of a page, each with the element that holds it.

    Elements that seem to surround the article are numbered in page order and left out,
    with the length of their own text in ``left_out``, unless their number is in ``kept``.
    """

    def __init__(self, html: str, kept: frozenset = frozenset()):
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.at = Element("html")
        self.elements = [self.at]  # each after its parent
        self.blocks: list[tuple[str, Element]] = []
        self.left_out: list[list] = []  # tag, length of text, number of the next such element around
        self.pieces: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
        if tag in EMPTY and tag != "hr":
            return
        if tag in BLOCKS:
            self.end_block()
            self.leave({"p"}, {"td", "th", "li", "div", "article", "section", "body"})
            if tag in CLOSES:
                self.leave(*CLOSES[tag])
        if tag == "hr":
            return
        attrs = dict(attrs)
        label = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        around, self.at = self.at, Element(tag, label, self.at)
        self.elements.append(self.at)
        if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(
                r"display\s*:\s*none", attrs.get("style") or ""):
            self.at.dropped = True
        elif self.surrounds(tag, label, around):
            if len(self.left_out) not in self.kept:
                self.at.aside = len(self.left_out)
            self.left_out.append([tag, 0, around.aside])

    def surrounds(self, tag: str, label: str, around: Element) -> bool:
        """Whether an element and all it holds seem to be outside an article."""
        if tag in ("html", "body", "main"):
            return False
        words = {word.lower() for word in WORDS.findall(LAYOUT.sub("", label))}
        return tag == "form" or bool(words & SURROUNDINGS) or not around.open & {"article", "main"} and (
            tag == "header" or "header" in words)

    def leave(self, tags: set, bounds: set) -> None:
        """Close the outermost open element of ``tags`` below the nearest of ``bounds``."""
        if not tags & self.at.open:
            return
        found, e = None, self.at.holder
        while e.parent is not None and e.tag not in bounds:
            found = e if e.tag in tags else found
            e = e.parent.holder
        if found is not None:
            self.at = found.parent

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag in self.at.open:
            e = self.at
            while e.tag != tag:
                e = e.parent
            self.at = e.parent or e

    def handle_data(self, data):
        if self.at.aside is not None and not self.at.dropped:
            self.left_out[self.at.aside][1] += len(data.strip())
        elif not self.at.dropped:
            self.pieces.append(data)
            if self.at.links:
                self.linked += len(data)

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                holder = self.at.holder
                self.blocks.append((text, holder))
                holder.letters += len(text)
                holder.linked += min(self.linked, len(text))
        self.pieces, self.linked = [], 0


def read_page(html: str) -> Page:
    """The page without what surrounds its article.

    Some pages wrap the article in a form or in an element named after what it also holds.
    Such an element is read after all if the page has no other text, or if it is a form with
    more text than the rest.
    """
    page = Page(html)
    rest = sum(len(text) for text, _ in page.blocks)
    most = max(range(len(page.left_out)), key=lambda i: page.left_out[i][1], default=None)
    if most is None or page.left_out[most][1] <= rest or rest and page.left_out[most][0] != "form":
        return page
    kept = set()
    while most is not None:
        kept.add(most)
        most = page.left_out[most][2]
    return Page(html, frozenset(kept))


def main_text(html: str | None) -> str:
    """The article of a page, one line per block of text.

    Every block outside menus, headers, footers, adverts and the like earns points for its
    length and its commas, less for links. They count for the element that holds it, and
    half as much with each step outward. The element with the most points is the article,
    up to the article element around it. Its siblings are kept if they score a fifth as
    much, look the same or are headings. Time grows with the length of the page, however
    deep its elements are nested.
    """
    page = read_page(html or "")
    if not page.blocks:
        return ""
    for e in reversed(page.elements[1:]):
        e.parent.letters += e.letters
        e.parent.linked += e.linked
    for text, holder in page.blocks:
        at = holder if holder.tag in CONTAINERS else holder.parent
        at.score += (len(text) / 100 + text.count(",")) * (1 - holder.linked / holder.letters)
    for e in reversed(page.elements[1:]):
        e.parent.score += e.score / 2
    scored = [e for e in page.elements if e.letters]
    best = e = max(reversed(scored), key=lambda e: e.score * (1 - e.linked / e.letters))
    while e is not None:
        best = e if e.tag in ("article", "main") else best
        e = e.parent
    for e in scored:  # parents first
        alike = e.parent is best.parent and e.linked < 0.5 * e.letters and (
            e.score >= 0.2 * best.score or e.tag in HEADINGS or (e.tag, e.label) == (best.tag, best.label))
        e.chosen = e is best or alike or e.parent is not None and e.parent.chosen
    return "\n".join(text for text, holder in page.blocks if holder.chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Each page is read whole, where it lies. A null or empty page, or one without an
    article, gives an empty text.
    """

    def rows(source):
        for page_id, url, html in source:
            text = main_text(html)
            yield page_id, url, text, len(text)

    return map_rows(pages.select("page_id", "url", "html"), rows, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
